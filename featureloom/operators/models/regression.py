"""Least-squares and ridge regression from sufficient statistics.

A linear fit depends on the data only through its means and covariances. One pass therefore yields
the models for any number of regularisation strengths together with their errors, and a grouped
pass yields a model for every group.

With regularisation strength ``reg_param``, a fit minimises

    mean squared error + reg_param / sd(label) * sum((coefficient * sd(feature)) ** 2)

with an unpenalised intercept, which is the objective of ``pyspark.ml``'s ``LinearRegression``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.polynomial import Polynomial
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.operators.prepare import check_label_leakage
from featureloom.operators.stats.moments import Moments, column_moments
from featureloom.operators.storable import Storable
from featureloom.plans.joins import lookup_join
from featureloom.plans.storage import gather

LINE_COLUMNS = (
    "reg_param double, n_rows bigint, slope double, intercept double, rmse double"
)

# Computing the MSE from moments subtracts terms on the order of the label's variance. Below this
# fraction of the variance, rounding error is significant, so the residuals are used instead.
_NEAR_PERFECT_FIT_TOLERANCE = 1e-6

# Relative singular value cutoff below which standardised features are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-13


@dataclass(frozen=True)
class LinearModel(Storable):
    """A linear model that predicts ``intercept + sum(coefficient * feature)`` on unscaled data."""

    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float
    reg_param: float = 0.0

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], label: str, reg_param: float = 0.0
    ) -> "LinearModel":
        """Fit a single model. Feature and label values must be finite."""
        return fit_ridge_path(df, features, label, [reg_param])[0]

    @classmethod
    def solve(
        cls, moments: Moments, features: Sequence[str], reg_param: float = 0.0
    ) -> "LinearModel":
        """Fit a model from precomputed moments, ordered with the features first and the label last.

        A constant feature gets coefficient 0, and collinear features share their weight.
        """
        if reg_param < 0:
            raise ValueError(f"reg_param must not be negative, got {reg_param}.")
        feature_std = moments.deviation[:-1]
        label_std = moments.deviation[-1]
        non_constant = np.flatnonzero(feature_std)
        coefficients = np.zeros(len(features))
        if label_std > 0 and non_constant.size:
            penalty = np.eye(non_constant.size) * reg_param / label_std
            lhs = moments.of(non_constant).correlation() + penalty
            rhs = moments.covariance[non_constant, -1] / feature_std[non_constant]
            scaled_coefficients, *_ = np.linalg.lstsq(
                lhs, rhs, rcond=_COLLINEARITY_TOLERANCE
            )
            coefficients[non_constant] = scaled_coefficients / feature_std[non_constant]
        intercept = float(moments.mean[-1] - coefficients @ moments.mean[:-1])
        return cls(
            tuple(features), tuple(coefficients.tolist()), intercept, float(reg_param)
        )

    def prediction(self) -> Column:
        """Return the prediction as a column expression. Needs no label and supports streaming."""
        terms = (
            F.col(name) * weight
            for name, weight in zip(self.features, self.coefficients)
        )
        return sum(terms, F.lit(self.intercept))

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Add the prediction for each row."""
        return df.withColumn(output, self.prediction())

    def rmse(self, moments: Moments, df: DataFrame, label: str) -> float:
        """Return the root mean squared error on ``df``, given its feature and label moments.

        ``df`` is only scanned if the fit is nearly perfect.
        """
        residual_weights = np.append(np.negative(self.coefficients), 1.0)
        bias = residual_weights @ moments.mean - self.intercept
        mse = residual_weights @ moments.covariance @ residual_weights + bias**2
        if mse < _NEAR_PERFECT_FIT_TOLERANCE * moments.covariance[-1, -1]:
            (mse,) = df.agg(F.avg((F.col(label) - self.prediction()) ** 2)).first()
        return math.sqrt(mse)


def fit_ridge_path(
    df: DataFrame, features: Sequence[str], label: str, reg_params: Sequence[float]
) -> list[LinearModel]:
    """Fit one model per regularisation strength in a single pass. Values must be finite."""
    check_label_leakage(label, features)
    moments = column_moments(df, [*features, label])
    return [LinearModel.solve(moments, features, reg_param) for reg_param in reg_params]


def fit_lines(
    df: DataFrame, x: str, y: str, reg_params: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Regress ``y`` on the single feature ``x`` for each group and regularisation strength.

    Returns the grouping columns with ``reg_param``, ``n_rows``, ``slope``, ``intercept`` and
    ``rmse``. Takes one pass, plus a second to compute the residuals of any nearly perfect fits.
    """
    fits = gather(_lines_from_moments(df, x, y, reg_params, by), "lines")
    is_near_perfect = F.col("rmse") ** 2 < _NEAR_PERFECT_FIT_TOLERANCE * F.col("_var_y")
    if fits.df.filter(is_near_perfect).isEmpty():
        return fits.df.drop("_var_y")

    # Wrap the grouping columns in a struct to make the join key null-safe.
    group_key = F.struct(F.lit(0), *by).alias("_group")
    fit_params = F.struct("reg_param", "slope", "intercept")
    near_perfect_fits = (
        fits.df.filter(is_near_perfect)
        .groupBy(group_key)
        .agg(F.collect_set(fit_params).alias("_lines"))
    )
    residual = F.col("_y") - F.col("intercept") - F.col("slope") * F.col("_x")
    observations = df.select(*by, group_key, F.col(x).alias("_x"), F.col(y).alias("_y"))
    rescored_fits = (
        lookup_join(observations, fits.narrowed(near_perfect_fits), ["_group"], "inner")
        .select(*by, "_x", "_y", F.inline("_lines"))
        .groupBy(*by, "reg_param", "slope", "intercept")
        .agg(
            F.count("*").alias("n_rows"),
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
        )
    )
    return fits.df.filter(~is_near_perfect).drop("_var_y").unionByName(rescored_fits)


def fit_running_lines(
    stream: DataFrame, x: str, y: str, reg_params: Sequence[float]
) -> DataFrame:
    """Fit like ``fit_lines`` in a single aggregation, for streams that cannot be rescanned.

    The RMSE of a nearly perfect fit is only accurate to about 1e-7 times the standard deviation
    of ``y``.
    """
    return _lines_from_moments(stream, x, y, reg_params, by=()).drop("_var_y")


def _lines_from_moments(
    df: DataFrame, x: str, y: str, reg_params: Sequence[float], by: Sequence[str]
) -> DataFrame:
    check_label_leakage(y, [x])
    if min(reg_params) < 0:
        raise ValueError(f"Penalty strengths must not be negative, got {reg_params}.")

    def variance(name: str) -> Column:
        return F.when(F.min(name) < F.max(name), F.var_pop(name)).otherwise(0.0)

    moments = df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.avg(x).alias("_mean_x"),
        F.avg(y).alias("_mean_y"),
        variance(x).alias("_var_x"),
        variance(y).alias("_var_y"),
        F.covar_pop(x, y).alias("_cov"),
    )
    var_x, var_y, cov, slope = map(F.col, ("_var_x", "_var_y", "_cov", "slope"))
    ridge_slope = cov / (var_x * (1 + F.col("reg_param") / F.sqrt(var_y)))
    mse = var_y - slope * (2 * cov - slope * var_x)
    return (
        moments.filter("n_rows > 0")
        .withColumn(
            "reg_param", F.explode(F.lit([float(value) for value in reg_params]))
        )
        .withColumn(
            "slope", F.when((var_x > 0) & (var_y > 0), ridge_slope).otherwise(0.0)
        )
        .withColumn("intercept", F.col("_mean_y") - slope * F.col("_mean_x"))
        .withColumn("rmse", F.sqrt(F.greatest(mse, F.lit(0.0))))
        .select(*by, "reg_param", "n_rows", "slope", "intercept", "rmse", "_var_y")
    )


class PolynomialFit(NamedTuple):
    """A least-squares polynomial fit; ``coefficients[i]`` is the coefficient of ``x ** i``."""

    degree: int
    n_rows: int
    coefficients: tuple[float, ...]
    rmse: float


def fit_polynomials(
    df: DataFrame, x: str, y: str, max_degree: int
) -> list[PolynomialFit]:
    """Fit ``y`` as a polynomial in ``x`` for each identifiable degree from 1 to ``max_degree``.

    ``x`` is mean-centred to reduce collinearity between its powers, and the coefficients are
    converted back to powers of the original ``x``.
    """
    mean_x, n_distinct = df.agg(F.avg(x), F.approx_count_distinct(x)).first()
    if n_distinct <= 2 * max_degree + 10:
        # The estimate is too close to the degree to rely on, and an exact count is cheap at
        # this cardinality.
        n_distinct = df.select(x).distinct().count()
    degree_limit = min(max_degree, n_distinct - 1)
    if degree_limit < 1:
        return []

    centred_x = F.col(x) - mean_x
    powers = {
        f"_power_{n}": math.prod([centred_x] * n) for n in range(1, degree_limit + 1)
    }
    expanded_df = df.withColumns(powers)
    all_moments = column_moments(expanded_df, [*powers, y])
    fits = []
    for degree in range(1, degree_limit + 1):
        moments = all_moments.of([*range(degree), degree_limit])
        model = LinearModel.solve(moments, list(powers)[:degree])
        coefs = Polynomial([model.intercept, *model.coefficients])(
            Polynomial([-mean_x, 1.0])
        ).coef
        padded_coefs = tuple(np.pad(coefs, (0, degree + 1 - len(coefs))).tolist())
        rmse = model.rmse(moments, expanded_df, y)
        fits.append(PolynomialFit(degree, moments.n_rows, padded_coefs, rmse))
    return fits
