"""Regression jobs that predict solar power from sensor readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.errors import NotEnoughRows
from featureloom.jobs.base import job
from featureloom.jobs.inputs import OLS_AND_RIDGE_REG_PARAMS, load_finite_readings
from featureloom.operators.models.evaluation import regression_errors
from featureloom.operators.models.regression import (
    LINE_COLUMNS,
    LinearModel,
    fit_lines,
    fit_polynomials,
    fit_ridge_path,
)
from featureloom.operators.split import TEST, TRAIN, assign_split, filter_split
from featureloom.operators.stats.moments import column_moments, column_moments_by
from featureloom.plans.storage import local_frame

LABEL = "solarpower"
REG_PARAM_GRID = (0.0, 1.0, 10.0, 100.0)
MAX_DEGREE = 3


@job(
    "n_rows bigint, intercept double, coef_temperature double, coef_rawdata double, "
    "coef_pk double, rmse double"
)
def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an OLS regression of power on the other three numeric sensor columns."""
    columns = ["temperature", "rawdata", "pk", LABEL]
    readings = load_finite_readings(spark, data_dir, columns)
    moments = column_moments(readings, columns)
    model = LinearModel.solve(moments, columns[:-1])
    rmse = model.rmse(moments, readings, LABEL)
    summary_row = (moments.n_rows, model.intercept, *model.coefficients, rmse)
    return local_frame(spark, [summary_row], linear_regression.columns)


@job(
    "reg_param double, n_train bigint, n_test bigint, intercept double, coef_temperature double, "
    "coef_rawdata double, train_rmse double, test_rmse double"
)
def ridge_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four regularization strengths on the test split. All fits and RMSEs take one pass."""
    columns = ["temperature", "rawdata", LABEL]
    readings = assign_split(
        load_finite_readings(spark, data_dir, columns), "reading_id"
    )
    split_moments = column_moments_by(readings, columns, "split")
    if TRAIN not in split_moments:
        raise NotEnoughRows("There are no readings to train on.")
    row_counts = split_moments[TRAIN].n_rows, (
        split_moments[TEST].n_rows if TEST in split_moments else 0
    )

    def fit_and_evaluate(reg_param: float) -> tuple:
        model = LinearModel.solve(split_moments[TRAIN], columns[:-1], reg_param)
        rmse = {
            split: model.rmse(
                split_moments[split], filter_split(readings, split), LABEL
            )
            for split in split_moments
        }
        model_params = model.intercept, *model.coefficients
        return reg_param, *row_counts, *model_params, rmse[TRAIN], rmse.get(TEST)

    return local_frame(
        spark, map(fit_and_evaluate, REG_PARAM_GRID), ridge_sweep.columns
    )


@job(
    "degree int, n_rows bigint, intercept double, coef_1 double, coef_2 double, coef_3 double, "
    "rmse double"
)
def polynomial_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare linear, quadratic and cubic regressions of power on temperature."""
    readings = load_finite_readings(spark, data_dir, ["temperature", LABEL])
    summary_rows = (
        (
            fit.degree,
            fit.n_rows,
            *fit.coefficients,
            *[None] * (MAX_DEGREE - fit.degree),
            fit.rmse,
        )
        for fit in fit_polynomials(readings, "temperature", LABEL, MAX_DEGREE)
    )
    return local_frame(spark, summary_rows, polynomial_regression.columns)


@job(f"station_id bigint, {LINE_COLUMNS}")
def station_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit OLS and ridge regressions of power on temperature for each station."""
    readings = load_finite_readings(spark, data_dir, ["temperature", LABEL])
    return fit_lines(
        readings, "temperature", LABEL, OLS_AND_RIDGE_REG_PARAMS, by=["station_id"]
    )


def _score_fleet_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit fleet-wide models and return one ``prediction`` per valid reading and ``reg_param``."""
    readings = load_finite_readings(spark, data_dir, ["temperature", LABEL])
    predictions = (
        F.struct(
            F.lit(model.reg_param).alias("reg_param"),
            model.prediction().alias("prediction"),
        )
        for model in fit_ridge_path(
            readings, ["temperature"], LABEL, OLS_AND_RIDGE_REG_PARAMS
        )
    )
    return readings.select("*", F.inline(F.array(*predictions)))


@job("reg_param double, n_rows bigint, rmse double")
def fleet_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of the OLS and ridge models across all stations."""
    scored = _score_fleet_models(spark, data_dir)
    return regression_errors(scored, LABEL, "prediction", by=["reg_param"])


@job(
    "station_id bigint, reg_param double, n_rows bigint, mean_residual double, rmse double"
)
def rmse_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-station mean residual and RMSE of both fleet-wide models."""
    scored = _score_fleet_models(spark, data_dir)
    return regression_errors(
        scored, LABEL, "prediction", by=["station_id", "reg_param"]
    )
