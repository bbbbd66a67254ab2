"""Test data cleaning and dataset splitting."""

import hashlib
import math

import pytest

from featureloom.operators import prepare
from featureloom.operators.split import assign_split, split_sizes
from tests.support import assert_same_rows, rows


def test_sanitize_column_names_replaces_spaces_and_rejects_collisions(spark):
    df = spark.sql("SELECT 1, 2")
    assert prepare.sanitize_column_names(df.toDF(" a  b", "c.d")).columns == [
        "_a__b",
        "c.d",
    ]
    with pytest.raises(ValueError, match="collide"):
        prepare.sanitize_column_names(df.toDF("a b", "A_B"))


def test_drop_missing_supports_column_subset(spark):
    records = [(math.inf, "NaN"), (1.0, None), (math.nan, "")]
    df = spark.createDataFrame(records, "`in.mm` double, note string")
    assert rows(prepare.drop_missing(df)) == records[:1]
    assert rows(prepare.drop_missing(df, ["in.mm"])) == records[:2]
    assert prepare.drop_nulls(df).count() == 2


def test_sql_transform_requires_input_placeholder(spark):
    assert rows(
        prepare.sql_transform(spark.range(3), "SELECT sum(id) FROM __THIS__")
    ) == [(3,)]
    with pytest.raises(ValueError, match="__THIS__"):
        prepare.sql_transform(spark.range(3), "SELECT 1")


def test_split_depends_only_on_key_and_seed(spark):
    def get_expected_split(key):
        hash_fraction = (
            int(hashlib.md5(f"5:{key}".encode()).hexdigest()[:8], 16) / 2**32
        )
        return "train" if hash_fraction < 0.7 else "test"

    shuffled = spark.range(-500, 500).repartition(7)
    expected = [(key, get_expected_split(key)) for key in range(-500, 500)]
    assert_same_rows(rows(assign_split(shuffled, "id", seed=5)), expected)


def test_split_sizes_are_proportional_to_weights(spark):
    split_df = assign_split(spark.range(10_000), "id", {"a": 5, "b": 3, "c": 2})
    sizes = dict(rows(split_sizes(split_df)))
    assert sizes == pytest.approx({"a": 5000, "b": 3000, "c": 2000}, abs=200)
    assert sum(sizes.values()) == 10_000
