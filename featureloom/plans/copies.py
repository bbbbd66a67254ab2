"""Numbering and repartitioning of duplicate rows, independent of the input partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.functions.names import quoted
from featureloom.plans.partitions import shuffle_partitions
from featureloom.plans.storage import materialize
from featureloom.settings import ROWS_PER_TASK

# Not configurable: it determines which rows share a partition, and settings must not affect results.
_DUPLICATES_PER_CHUNK = 100_000


def number_duplicates(df: DataFrame, output: str) -> DataFrame:
    """Add a zero-based index within each group of identical rows.

    Duplicates are collapsed to counts before the shuffle and expanded after it. Counts too large
    for one task are first split into chunks, so even a row that makes up a third of the table does
    not become a hot key.
    """
    spark = df.sparkSession
    columns = [quoted(name) for name in df.columns]
    chunk_size = ROWS_PER_TASK.of(spark)
    counts = materialize(
        df.groupBy(*columns).agg(F.count("*").alias("_n_copies")), "copies"
    )
    n_copies = F.col("_n_copies")
    start = F.col("_first_copy")

    chunks = counts.withColumn("_first_copy", F.lit(0).cast("bigint"))
    large_groups = counts.filter(n_copies > chunk_size)
    if not large_groups.isEmpty():
        offsets = F.sequence(
            F.lit(chunk_size).cast("bigint"), n_copies - 1, F.lit(chunk_size)
        )
        extra_chunks = large_groups.withColumn("_first_copy", F.explode(offsets))
        chunks = chunks.union(
            extra_chunks.repartition(shuffle_partitions(spark), *columns, start)
        )
    indices = F.sequence(start, F.least(start + chunk_size, n_copies) - 1)
    return chunks.select(*columns, F.explode(indices).alias(output))


def repartition_by_content(df: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition and sort rows so that partition contents depend only on row values.

    Duplicates are shuffled as counts, and large counts are split across partitions.
    """
    columns = [quoted(name) for name in df.columns]
    chunk_size = F.lit(_DUPLICATES_PER_CHUNK)
    n_copies = F.col("_n_copies")
    start = F.col("_first_copy")
    offsets = F.sequence(F.lit(0).cast("bigint"), n_copies - 1, chunk_size)
    return (
        df.groupBy(*columns)
        .agg(F.count("*").alias("_n_copies"))
        .withColumn("_first_copy", F.explode(offsets))
        .repartition(n_partitions, *columns, start)
        .sortWithinPartitions(*columns)
        .withColumn(
            "_copy",
            F.explode(F.sequence(start, F.least(start + chunk_size, n_copies) - 1)),
        )
        .select(*columns)
    )
