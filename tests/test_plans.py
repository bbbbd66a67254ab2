"""Test the distributed primitives for correct results and hot-key skew handling."""

from collections import Counter
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from featureloom.plans.copies import repartition_by_content, number_duplicates
from featureloom.plans.files import SharedPath
from featureloom.plans.joins import lookup_join, pair_join, tiled_join
from featureloom.plans.ordering import number_rows, running_totals, top_k
from featureloom.plans.partitions import spread
from featureloom.plans.storage import (
    CHECKPOINT_SETTING,
    gather,
    measure,
    scratch_path,
    scratch_scope,
    store,
)
from featureloom.settings import BROADCAST_BYTES
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    rows,
    session_settings,
    values,
)


def get_max_task_fraction(df):
    sizes = Counter(values(df, F.spark_partition_id()))
    return max(sizes.values()) / sum(sizes.values())


def make_stub_session(settings, master):
    """Return a stub SparkSession with the given config and master."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where 80% of the rows are duplicates with key 0 and some keys are null."""
    key_expr = "CASE WHEN id % 5 > 0 THEN 0 WHEN id % 4 > 0 THEN int(id) END"
    return spark.range(0, 400, numPartitions=8).selectExpr(f"{key_expr} AS key")


@pytest.mark.usefixtures("any_limits")
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_builtin_join(spark, skewed, how):
    lookup_df = spark.range(200).selectExpr("id AS key", "-id AS found")
    joined = lookup_join(skewed, measure(lookup_df), ["key"], how)
    assert_same_rows(rows(joined), rows(skewed.join(lookup_df, "key", how)))


@pytest.mark.usefixtures("tiny_limits")
def test_large_lookup_join_skips_broadcast_and_splits_hot_key(spark, skewed):
    joined = lookup_join(
        skewed, measure(spark.range(200).selectExpr("id AS key", "id")), ["key"]
    )
    assert "Broadcast" not in get_physical_plan(joined)
    assert get_max_task_fraction(joined) < 0.5


@pytest.mark.usefixtures("tiny_limits")
def test_tiled_join_splits_hot_key_without_losing_pairs(spark):
    left, right = (
        spark.range(90).selectExpr("IF(id < 80, 0, id) key", f"id {s}") for s in "ab"
    )
    joined = tiled_join(left, measure(right), "key")
    assert_same_rows(rows(joined), rows(left.join(right, "key")))
    assert get_max_task_fraction(joined) < 0.3


def test_pair_join_broadcasts_small_left_side(spark):
    left = spark.range(3).toDF("key")
    right = spark.range(1000).selectExpr("id % 9 AS key", "id")
    with session_settings(spark, {BROADCAST_BYTES.key: 1000}):
        joined = pair_join(left, measure(right), "key")
    assert "hashpartitioning" not in get_physical_plan(joined)
    assert_same_rows(rows(joined), rows(left.join(right, "key")))


@pytest.mark.usefixtures("any_limits")
def test_running_totals_carry_across_blocks_and_reset_per_group(spark):
    groups = {None: range(0, 3), "hot": range(3, 190), "small": range(190, 200)}
    df = spark.createDataFrame(
        [(g, n) for g, ns in groups.items() for n in ns], "g string, n int"
    )
    expected = [
        (g, *p) for g, ns in groups.items() for p in zip(ns[::-1], accumulate(ns[::-1]))
    ]
    assert_same_rows(
        rows(running_totals(df, [F.desc("n")], {"total": "n"}, ["g"])), expected
    )


@pytest.mark.usefixtures("tiny_limits")
def test_number_rows_avoids_single_partition_for_large_input(spark):
    numbered = number_rows(spark.range(500), ["id"], "number")
    assert_same_rows(rows(numbered), [(n, n) for n in range(500)])
    assert "SinglePartition" not in get_physical_plan(numbered)
    assert get_max_task_fraction(numbered.filter("number >= 0")) < 0.6


def test_top_k_limits_each_group_before_shuffle(spark):
    top_df = top_k(
        spark.range(100).selectExpr("id % 2 AS g", "id"), ["g"], ["id"], 2, "rank"
    )
    assert_same_rows(rows(top_df), [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)])
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


@pytest.mark.parametrize("keep", [store, gather])
def test_table_size_includes_string_and_array_contents(spark, keep):
    df = spark.range(10).selectExpr(
        "struct(array(repeat('x', 1000))) a", "sequence(1L, 125L) b"
    )
    table = keep(df, "test")
    assert table.n_rows == 10 and 20_000 <= table.n_bytes <= 22_000
    assert rows(table.df) == rows(df)


def test_scratch_paths_are_unique_and_use_configured_checkpoint_dir():
    session = make_stub_session({CHECKPOINT_SETTING: "hdfs:///shared/"}, "yarn")
    assert scratch_path(session, "test").startswith("hdfs:///shared/featureloom/test-")
    assert scratch_path(session, "test") != scratch_path(session, "test")


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_path(make_stub_session({}, "yarn"), "test")


def test_spread_repartitions_only_inputs_with_few_files(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    spark.range(0, 1000, numPartitions=n_cores + 1).write.parquet(f"{tmp_path}/many")
    df = spark.read.parquet(f"{tmp_path}/many")
    assert spread(df) is df
    assert (
        spread(spark.read.parquet(df.inputFiles()[0])).rdd.getNumPartitions() == n_cores
    )


@pytest.mark.usefixtures("any_limits")
def test_duplicates_are_numbered_from_zero(spark):
    counts = {None: 2, "hot": 95, "even": 20, "single": 1}
    df = spark.createDataFrame(
        [(name,) for name, n in counts.items() for _ in range(n)], "x string"
    )
    expected = [(name, index) for name, n in counts.items() for index in range(n)]
    assert_same_rows(rows(number_duplicates(df, "copy")), expected)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outside = store(spark.range(3), "outside")
    with scratch_scope(spark):
        inside = store(spark.range(3), "inside")
        assert_same_rows(rows(inside.df), rows(outside.df))
    assert (
        SharedPath(spark, outside.path).exists()
        and not SharedPath(spark, inside.path).exists()
    )


def test_repartition_by_content_preserves_rows_and_splits_hot_value(spark):
    def count_by_partition(n_splits):
        df = spark.range(0, 1_000_000, 1, n_splits).selectExpr(
            "IF(id < 50, id, NULL) AS `a.b`"
        )
        repartitioned = repartition_by_content(df, 8)
        return repartitioned.groupBy(F.spark_partition_id(), "`a.b`").count().collect()

    counts = count_by_partition(1)
    assert Counter(counts) == Counter(count_by_partition(5))
    assert sorted(value for _, value, n in counts if n == 1) == list(range(50))
    null_counts = [n for _, value, n in counts if value is None]
    assert sum(null_counts) == 999_950 and max(null_counts) <= 400_000
