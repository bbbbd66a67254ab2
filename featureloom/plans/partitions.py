"""Helpers for controlling DataFrame parallelism and avoiding recomputation."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.plans.files import SharedPath, count_input_files

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20

# Approximate maximum size of a row group produced by Parquet writers.
_MAX_ROW_GROUP_BYTES = 128 * 2**20


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores ahead of expensive per-row work.

    Parquet row groups are not splittable, so their number limits scan parallelism. An input that
    already uses half the cores is returned unchanged, so large inputs are never shuffled. ``df``
    should be a file scan with no intervening shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if _has_enough_parallelism(df, (n_cores + 1) // 2)
        else df.repartition(n_cores)
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Lost partitions are recomputed from its lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that a downstream filter on it does not recompute it.

    Spark pushes a filter below a projection by inlining the projected expression. Wrapping the
    expression in a generator blocks that predicate pushdown.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def _has_enough_parallelism(df: DataFrame, n_tasks: int) -> bool:
    """Return whether a file scan is expected to have at least ``n_tasks`` non-empty partitions."""
    if count_input_files(df) >= n_tasks:
        return True
    spark, files = df.sparkSession, df.inputFiles()
    n_bytes = sum(SharedPath.from_uri(spark, file).n_bytes() for file in files)
    if n_bytes >= n_tasks * _MAX_ROW_GROUP_BYTES:
        return True
    if n_bytes < n_tasks * _MIN_SPLIT_BYTES:
        return False
    if not all(file.endswith(".parquet") for file in files):
        return True
    # Between these bounds, parallelism depends on the row groups. A scan that requests no existing
    # columns reads only the footers.
    partition_ids = (
        spark.read.schema("unread int").parquet(*files).select(F.spark_partition_id())
    )
    return partition_ids.distinct().count() >= n_tasks
