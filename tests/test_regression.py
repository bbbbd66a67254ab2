"""Test moment-based regression models against direct solvers."""

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression

from featureloom.jobs import regression as jobs
from featureloom.jobs.inputs_sql import train_test_split_sql
from featureloom.operators.features.vectors import assemble
from featureloom.operators.models.regression import (
    LinearModel,
    fit_lines,
    fit_polynomials,
    fit_ridge_path,
)
from tests.brute_force import with_intercept
from tests.support import assert_same_rows, rows, run_sql, values

parametrize_datasets = pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])


def load_finite_columns(data_dir, columns, condition="true"):
    all_finite = " AND ".join(f"isfinite({name})" for name in columns)
    query = f"SELECT {', '.join(columns)} FROM sensor_readings WHERE {all_finite} AND {condition}"
    matrix = np.array(run_sql(data_dir, query).fetchall())
    return matrix[:, :-1], matrix[:, -1]


def rmse(weights, features, labels):
    return float(np.sqrt(np.mean((labels - with_intercept(features) @ weights) ** 2)))


@parametrize_datasets
def test_least_squares_matches_numpy(spark, request, data):
    data_dir = request.getfixturevalue(data)
    x, y = load_finite_columns(data_dir, ["temperature", "rawdata", "pk", "solarpower"])
    weights = np.linalg.lstsq(with_intercept(x), y)[0]
    expected = (len(y), *weights.tolist(), rmse(weights, x, y))
    assert_same_rows(rows(jobs.linear_regression(spark, data_dir)), [expected])


@parametrize_datasets
def test_ridge_sweep_matches_penalised_normal_equations(spark, request, data):
    data_dir = request.getfixturevalue(data)
    columns = ["temperature", "rawdata", "solarpower"]
    x, y = load_finite_columns(
        data_dir, columns, f"{train_test_split_sql('reading_id')} = 'train'"
    )
    test = load_finite_columns(
        data_dir, columns, f"{train_test_split_sql('reading_id')} = 'test'"
    )
    expected = []
    for reg_param in jobs.REG_PARAM_GRID:
        design = with_intercept(x)
        penalty = np.diag([0, *x.var(axis=0)]) * reg_param / y.std()
        weights = np.linalg.solve(
            design.T @ design / len(y) + penalty, design.T @ y / len(y)
        )
        errors = rmse(weights, x, y), rmse(weights, *test)
        expected.append((reg_param, len(y), len(test[1]), *weights.tolist(), *errors))
    assert_same_rows(rows(jobs.ridge_sweep(spark, data_dir)), expected)


@parametrize_datasets
def test_polynomials_match_numpy(spark, request, data):
    data_dir = request.getfixturevalue(data)
    x, y = load_finite_columns(data_dir, ["temperature", "solarpower"])
    expected = []
    for degree in (1, 2, 3):
        weights = np.polynomial.polynomial.polyfit(x[:, 0], y, degree)
        error = rmse(weights, x ** np.arange(1, degree + 1), y)
        expected.append(
            (degree, len(y), *weights.tolist(), *[None] * (3 - degree), error)
        )
    assert_same_rows(rows(jobs.polynomial_regression(spark, data_dir)), expected)


def test_ridge_path_matches_spark_ml(spark):
    matrix = np.random.default_rng(0).normal(size=(50, 3)) @ [
        [1, 2, 9],
        [0, 30, 4],
        [0, 0, 2],
    ]
    df = spark.createDataFrame(matrix.tolist(), "a double, b double, label double")
    for model in fit_ridge_path(df, ["a", "b"], "label", [0.0, 100.0]):
        expected = LinearRegression(regParam=model.reg_param).fit(
            assemble(df, ["a", "b"])
        )
        assert model.coefficients == pytest.approx(tuple(expected.coefficients))
        assert model.intercept == pytest.approx(expected.intercept)


def test_fit_handles_constant_and_collinear_features(spark):
    df = spark.range(30).selectExpr(
        "0.1D AS flat", "1D * id AS a", "2D * id AS b", "4D * id AS y"
    )
    model = LinearModel.fit(df, ["flat", "a", "b"], "y")
    assert model.coefficients == pytest.approx((0.0, 2.0, 1.0))
    assert LinearModel.fit(df, ["a"], "flat") == LinearModel(("a",), (0.0,), 0.1)


def test_fit_lines_is_numerically_stable_with_large_offset(spark):
    df = spark.range(100).selectExpr("1e9 + id AS x", "3D * id AS y")
    (line,) = fit_lines(df, "x", "y", [0]).collect()
    assert (line.slope, line.rmse) == pytest.approx((3.0, 0.0), abs=1e-6)


@pytest.mark.parametrize(
    ("n_distinct", "degrees"), [(1, []), (2, [1]), (3, [1, 2]), (9, [1, 2, 3])]
)
def test_fit_polynomials_skips_underdetermined_degrees(spark, n_distinct, degrees):
    df = spark.range(40).selectExpr(f"1D * id % {n_distinct} AS x", "5D AS y")
    fits = fit_polynomials(df, "x", "y", max_degree=3)
    assert [fit.coefficients for fit in fits] == [
        (5.0, *[0.0] * degree) for degree in degrees
    ]


def test_saved_model_scores_unlabelled_rows(spark, tmp_path):
    model = LinearModel(("id",), (2.0,), 1.0)
    model.save(spark, str(tmp_path))
    loaded = LinearModel.load(spark, str(tmp_path))
    assert loaded == model
    assert values(loaded.transform(spark.range(3)), "prediction") == [1.0, 3.0, 5.0]
    with pytest.raises(FileExistsError):
        model.save(spark, str(tmp_path))


def test_fit_rejects_label_used_as_feature(spark):
    with pytest.raises(ValueError, match="must not also be a feature"):
        LinearModel.fit(spark.range(3), ["id"], "id")


@pytest.mark.parametrize("error", [0, 2e-5, 3])
def test_rmse_is_accurate_for_small_residuals_and_large_labels(spark, error):
    y = f"1000 * (id DIV 4) + {error}D * IF(id % 2 = 0, 1, -1) AS y"
    df = spark.range(4000).selectExpr(
        "IF(id % 4 < 2, 1, NULL) AS g", "double(id DIV 4) AS x", y
    )
    expected = pytest.approx(error, abs=1e-8)
    assert values(fit_lines(df, "x", "y", [0], ["g"]), "rmse") == [expected] * 2
    assert fit_polynomials(df, "x", "y", 1)[0].rmse == expected
