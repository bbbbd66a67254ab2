"""Tests for fitted encoders and scalers, with a focus on data unseen during fitting."""

import math
from collections import Counter
from tempfile import TemporaryDirectory

import numpy as np
import pytest
from pyspark.ml.feature import IndexToString, RFormula
from pyspark.ml.linalg import DenseVector, SparseVector, Vectors
from pyspark.sql import functions as F

from featureloom.functions import vectors as vector_functions
from featureloom.functions.numeric import bucketize
from featureloom.jobs import encoding, preparation
from featureloom.jobs.vectors import vector_slice
from featureloom.operators.features import vectors
from featureloom.operators.features.categories import CategoryIndex, restore_labels
from featureloom.operators.features.discretize import QuantileBuckets
from featureloom.operators.features.impute import Imputer
from featureloom.operators.features.one_hot import OneHot
from featureloom.operators.features.scale import MaxAbsScale, MinMaxScale
from featureloom.operators.features.tabular import FormulaEncoder, TabularEncoder
from featureloom.operators.stats.summaries import summarize_slots
from featureloom.plans import storage
from tests.brute_force import hash_bucket
from tests.support import assert_same_rows, rows, run_sql, values, write_tables

parametrize_datasets = pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])


def make_vector_df(spark, *items):
    return spark.createDataFrame([(vector,) for vector in items], ["v"])


def entries(df, column):
    return [vector.toArray().tolist() for vector in values(df, column)]


def assert_near_quantile(value, column, quantile):
    finite = np.sort(column[np.isfinite(column)])
    min_rank = np.searchsorted(finite, value) + 1
    max_rank = np.searchsorted(finite, value, "right")
    tolerance = 0.001 * len(finite) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(finite) <= max_rank + tolerance


@parametrize_datasets
def test_imputes_missing_values_with_approximate_median(spark, request, data):
    imputed = preparation.impute_median(spark, request.getfixturevalue(data)).toPandas()
    for name in ("temperature", "solarpower"):
        is_missing = imputed[name].isna()
        output = imputed[f"out_{name}"]
        (fill_value,) = output[is_missing].unique()
        assert (output[~is_missing] == imputed[name][~is_missing]).all()
        assert_near_quantile(fill_value, imputed[name].values, 1 / 2)


@parametrize_datasets
def test_discretizes_temperature_at_approximate_tertiles(spark, request, data):
    bucketed = preparation.quantile_discretize(
        spark, request.getfixturevalue(data)
    ).toPandas()
    (low,), (high,) = bucketed.edge_low.unique(), bucketed.edge_high.unique()
    assert_near_quantile(low, bucketed.temperature.values, 1 / 3)
    assert_near_quantile(high, bucketed.temperature.values, 2 / 3)
    expected = sum(bucketed.temperature >= edge for edge in {low, high}).where(
        bucketed.temperature.notna()
    )
    assert np.array_equal(bucketed.bucket, expected, equal_nan=True)


def test_column_without_finite_values_has_no_fill_value_or_bucket_edges(spark):
    df = spark.createDataFrame([math.nan, math.inf, None], "double")
    assert values(Imputer.fit(df, ["value"]).transform(df), "value") == [
        None,
        math.inf,
        None,
    ]
    assert values(df, QuantileBuckets.fit(df, "value", 3).bucket("value")) == [
        None,
        0,
        None,
    ]


def test_bucketize_includes_bounds_and_rejects_invalid_input(spark):
    assert values(spark.range(3), bucketize("id", [0, 1, 2])) == [0, 1, 1]
    with pytest.raises(Exception, match="3 lies outside"):
        values(spark.range(4), bucketize("id", [0, 1, 2]))
    with pytest.raises(ValueError, match="strictly rising"):
        bucketize("id", [0, 0, 1])


@parametrize_datasets
def test_mixed_type_columns_are_hashed_by_name(spark, request, data):
    data_dir = request.getfixturevalue(data)
    query = """
        SELECT impression_id, IF(isfinite(bid), bid, 0),
               ['logged_in=' || logged_in, 'placement=' || placement, 'publisher=' || publisher]
        FROM impressions"""
    expected = []
    for impression_id, bid, names in run_sql(data_dir, query).fetchall():
        slots = Counter(hash_bucket(name, 2**18) for name in names if name)
        slots[hash_bucket("bid", 2**18)] += bid
        expected += [
            (impression_id, slot, float(total))
            for slot, total in slots.items()
            if total
        ]
    assert_same_rows(rows(encoding.feature_hash(spark, data_dir)), expected)


def test_make_vector_supports_dense_and_sparse_rows_in_one_column(spark):
    df = spark.createDataFrame(
        [(2, None, [0.0, 0.1]), (2**31 - 1, [7], [1 / 3])],
        "width int, slots array<int>, vals array<double>",
    )
    dense, sparse = values(df, vector_functions.make_vector("width", "slots", "vals"))
    assert isinstance(dense, DenseVector) and dense == Vectors.dense(0.0, 0.1)
    assert isinstance(sparse, SparseVector) and sparse == Vectors.sparse(
        2**31 - 1, {7: 1 / 3}
    )


def test_inverse_cosine_transform_restores_vectors_of_any_width(spark):
    df = make_vector_df(spark, Vectors.dense(3.0), Vectors.sparse(7, {2: -1.0, 6: 5.0}))
    spectra = vectors.cosine_transform(df, "v", "spectrum")
    restored = vectors.cosine_transform(spectra, "spectrum", "back", inverse=True)
    for actual, original in zip(
        entries(restored, "back"), entries(df, "v"), strict=True
    ):
        assert np.allclose(actual, original)


def test_slice_vectors_preserves_requested_order(spark):
    df = make_vector_df(
        spark, Vectors.dense(1.0, 0.0, 3.0), Vectors.sparse(3, {0: 1.0, 2: 3.0})
    )
    assert (
        entries(vectors.slice_vectors(df, "v", "out", [2, 1]), "out")
        == [[3.0, 0.0]] * 2
    )


def test_scalers_transform_unseen_data_without_clipping(spark):
    train_df = make_vector_df(
        spark, Vectors.dense(49.0, 5.0, 0.0), Vectors.sparse(3, {1: 5.0})
    )
    test_df = make_vector_df(
        spark, Vectors.sparse(3, {0: 49.0}), Vectors.dense(-98.0, 10.0, 2.0)
    )
    min_max_scaled = MinMaxScale.fit(train_df, "v").transform(test_df, "v", "out")
    max_abs_scaled = MaxAbsScale.fit(train_df, "v").transform(test_df, "v", "out")
    assert entries(min_max_scaled, "out") == [[1.0, 0.5, 0.5], [-2.0, 0.5, 0.5]]
    assert entries(max_abs_scaled, "out") == [[1.0, 0.0, 0.0], [-2.0, 2.0, 2.0]]
    assert isinstance(values(max_abs_scaled, "out")[0], SparseVector)


def test_slot_summary_includes_implicit_zeros(spark):
    df = make_vector_df(
        spark, Vectors.dense(2.0, -1.0, 0.0), Vectors.sparse(3, {0: 5.0}), None
    )
    summary = summarize_slots(df, "v")
    assert (summary.n_rows, list(summary.n_nonzero)) == (2, [2, 1, 0])
    assert (list(summary.minimum), list(summary.maximum)) == ([2, -1, 0], [5, 0, 0])
    with pytest.raises(ValueError, match="limited to a width"):
        summarize_slots(make_vector_df(spark, Vectors.sparse(2**30, {2**29: 1.0})), "v")


def test_filter_by_width_keeps_only_matching_vectors(spark):
    expected = [Vectors.dense(1.0, 2.0), Vectors.sparse(2, {})]
    df = make_vector_df(
        spark, *expected, Vectors.dense(1.0), Vectors.sparse(3, {0: 1.0, 1: 1.0}), None
    )
    filtered = vectors.filter_by_width(df, "v", 2)
    assert (
        values(filtered, "v") == expected and vectors.declared_width(filtered, "v") == 2
    )


def test_scaler_rejects_mixed_vector_widths(spark):
    with pytest.raises(ValueError, match="mixes the widths"):
        MinMaxScale.fit(
            make_vector_df(spark, Vectors.dense(1.0), Vectors.dense(1.0, 2.0)), "v"
        )


@pytest.mark.usefixtures("any_limits")
def test_indexed_column_labels_survive_parquet_round_trip(spark, tmp_path):
    index = CategoryIndex.fit(
        spark.createDataFrame(["b", "a", "c", "c", None], "string"), "value"
    )
    test_df = spark.createDataFrame(
        enumerate(["a", "b", "c", "new", None]), "id int, name string"
    )
    index.transform(test_df, "name", "number").drop("name").write.parquet(
        f"{tmp_path}/indexed"
    )
    restored = restore_labels(
        spark.read.parquet(f"{tmp_path}/indexed"), "number", "name"
    )
    expected = [(1, "a"), (2, "b"), (0, "c"), (None, None), (None, None)]
    assert rows(restored.orderBy("id").select("number", "name")) == expected
    with_unseen = index.transform(test_df, "name", "number", keep_unseen=True)
    assert values(with_unseen.orderBy("id"), "number") == [1, 2, 0, 3, 3]


@pytest.mark.parametrize("n_labels", [2000, 2001])
def test_indexed_column_labels_survive_scratch_dir_cleanup(spark, tmp_path, n_labels):
    df = spark.range(n_labels).selectExpr("string(id) AS value")
    with TemporaryDirectory(
        dir=tmp_path
    ) as scratch_dir, pytest.MonkeyPatch.context() as patch:
        patch.setattr(storage, "_shared_folder", lambda _: scratch_dir)
        index = CategoryIndex.fit(df, "value")
        index.transform(df, "value", "number").write.parquet(f"{tmp_path}/indexed")
    indexed = spark.read.parquet(f"{tmp_path}/indexed")
    assert indexed.schema["number"].metadata["ml_attr"] == {
        "type": "nominal",
        "num_vals": n_labels,
    }
    labels = CategoryIndex.of_column(indexed, "number").labels()
    spark_ml_df = IndexToString(
        inputCol="number", outputCol="name", labels=labels
    ).transform(indexed)
    for restored in (restore_labels(indexed, "number", "name"), spark_ml_df):
        assert restored.where("name = value").count() == n_labels


def test_schema_stays_small_for_high_cardinality_categories(spark):
    df = spark.range(1_000_000).selectExpr(
        "lpad(id, 6, '0') kind", "string(id % 2) y", "2D x"
    )
    for encoder in (
        TabularEncoder.fit(df, "y", ["kind"], ["x"]),
        FormulaEncoder.fit(df, "y ~ ."),
    ):
        encoded = encoder.transform(df.where("kind = '123456'"))
        assert len(encoded.schema.json()) < 10_000
        assert values(encoded, "features") == [
            Vectors.sparse(10**6, {123_456: 1.0, 999_999: 2.0})
        ]


def test_vector_slice_returns_one_column_per_slot(spark, tmp_path):
    vector_struct = {"width": 4, "slots": [1, 3], "vals": [5.0, 7.0]}
    data_dir = write_tables(tmp_path, feature_vectors=[(9, vector_struct, None)])
    (row,) = vector_slice(spark, data_dir, slots=(3, 0, 1)).collect()
    assert row.asDict() == {
        "vector_id": 9,
        "value_3": 7.0,
        "value_0": 0.0,
        "value_1": 5.0,
    }


@pytest.mark.parametrize("largest", [2, 10**9])
def test_one_hot_encodes_last_and_unknown_categories_as_zero_vectors(spark, largest):
    one_hot = OneHot.fit(spark.createDataFrame([0, largest], "bigint"), ["value"])
    test_df = spark.createDataFrame([1, largest, largest + 1, -1, None], "bigint")
    expected = [Vectors.sparse(largest, {1: 1.0}), *[Vectors.sparse(largest, {})] * 4]
    assert values(one_hot.transform(test_df), "value") == expected


@pytest.fixture
def weather(spark):
    dry = [("dry", "N", 1.0, 0.0), ("dry", "S", 2.0, 1.0)]
    wet = [("wet", "S", 3.0, 1.0), ("wet", "W", 4.0, 0.0)]
    return spark.createDataFrame(
        dry + wet, "sky string, wind string, speed double, y double"
    )


def test_tabular_encoder_handles_unlabelled_rows_with_unseen_categories(spark, weather):
    encoder = TabularEncoder.fit(weather, "sky", ["wind"], ["speed"])
    test_df = spark.createDataFrame(
        [("N", 5.0), ("E", 6.0)], "wind string, speed double"
    )
    assert values(encoder.transform(weather), "label") == [0, 0, 1, 1]
    assert entries(encoder.transform(test_df), "features") == [[0, 1, 5], [0, 0, 6]]
    with pytest.raises(ValueError, match="must not also be a feature"):
        TabularEncoder.fit(weather, "sky", ["sky"], ["speed"])


@pytest.mark.parametrize(
    "formula",
    ["y ~ wind + speed", "y ~ . - sky", "sky ~ wind + speed:y", "sky ~ speed * y"],
)
def test_formula_encoder_matches_spark_ml_rformula(weather, formula):
    actual = FormulaEncoder.fit(weather, formula).transform(weather)
    expected = RFormula(formula=formula).fit(weather).transform(weather)
    assert entries(actual, "features") == entries(expected, "features")
    assert rows(actual.select(*weather.columns, "label")) == rows(
        expected.drop("features")
    )


def test_single_category_column_adds_no_features(weather):
    constant_wind = weather.withColumn("wind", F.lit(""))
    formula_df = FormulaEncoder.fit(constant_wind, "y ~ wind + speed").transform(
        weather.drop("y")
    )
    tabular_df = TabularEncoder.fit(
        constant_wind, "sky", ["wind"], ["speed"]
    ).transform(weather)
    assert (
        entries(formula_df, "features")
        == entries(tabular_df, "features")
        == [[1], [2], [3], [4]]
    )


def test_interaction_term_multiplies_indicators_and_numeric_features(weather):
    encoded = FormulaEncoder.fit(weather, "y ~ sky:wind:speed").transform(weather)
    assert entries(encoded, "features") == [[0, 1], [2, 0], [0, 0], [0, 0]]
