"""Running totals, row numbers and top-k over ordered data that may not fit in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureloom.plans.partitions import shuffle_partitions
from featureloom.plans.storage import materialize, store
from featureloom.settings import ROWS_PER_TASK

Ordering = Sequence[Column | str]


def running_totals(
    df: DataFrame, order_by: Ordering, totals: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add cumulative sums, including the current row, within each ``by`` group.

    ``totals`` maps each output column to the non-null column that it sums. ``order_by`` must be
    unique within a group. A plain window would sort a whole group in one task. Instead, a large
    input is range-partitioned into blocks that are summed in parallel, and each block is then
    offset by the total of the preceding blocks.
    """
    spark = df.sparkSession
    table = store(df.withColumn("_block", F.lit(0)), "totals")
    cumulative_window = (
        Window.partitionBy(*by, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_sums = {
        name: F.sum(source).over(cumulative_window) for name, source in totals.items()
    }
    if table.n_rows <= ROWS_PER_TASK.of(spark):
        return table.df.withColumns(local_sums).select(*df.columns, *totals)

    # Range boundaries are sampled, so materialize the blocks to keep them consistent across reads.
    n_blocks = shuffle_partitions(spark)
    partitioned = table.df.repartitionByRange(n_blocks, *by, *order_by)
    # Wrap the group columns in a struct to make the join null-safe.
    block_columns = {
        "_block": F.spark_partition_id(),
        "_group": F.struct(F.lit(0), *by),
    }
    blocks = materialize(partitioned.withColumns(block_columns), "blocks")
    global_sums = {
        name: F.col(name) + F.coalesce(f"_before_{name}", F.lit(0)) for name in totals
    }
    return (
        blocks.repartitionById(n_blocks, "_block")
        .withColumns(local_sums)
        .join(
            F.broadcast(_compute_block_offsets(blocks, totals)),
            ["_group", "_block"],
            "left",
        )
        .withColumns(global_sums)
        .select(*df.columns, *totals)
    )


def number_rows(df: DataFrame, order_by: Ordering, output: str) -> DataFrame:
    """Add consecutive, zero-based row numbers. ``order_by`` must be unique."""
    numbered = running_totals(
        df.withColumn("_one", F.lit(1)), order_by, {output: "_one"}
    )
    return numbered.withColumn(output, F.col(output) - 1).drop("_one")


def top_k(
    df: DataFrame, by: Sequence[str], order_by: Ordering, k: int, output: str
) -> DataFrame:
    """Keep the first ``k`` rows of each group and rank them from 1.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the limit
    before the shuffle, so even a very large group shuffles only ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(output, rank).filter(F.col(output) <= k)


def global_top_k(df: DataFrame, k: int, output: str) -> DataFrame:
    """Return the first ``k`` rows in ascending order of all columns, ranked from 1."""
    sorted_rows = F.sort_array(F.collect_list(F.struct(*df.columns)))
    top_rows = df.orderBy(*df.columns).limit(k).agg(sorted_rows.alias("rows"))
    ranked = top_rows.select(F.posexplode("rows").alias("place", "row"))
    return ranked.select("row.*", (F.col("place") + 1).alias(output))


def _compute_block_offsets(blocks: DataFrame, totals: Mapping[str, str]) -> DataFrame:
    """For each group and block, compute the group's totals over all preceding blocks.

    Only a block's first group can start in an earlier block, so there is at most one row per block.
    """
    preceding = (
        Window.partitionBy("_group")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = blocks.groupBy("_group", "_block").agg(
        *(F.sum(source).alias(name) for name, source in totals.items())
    )
    offsets = (F.sum(name).over(preceding).alias(f"_before_{name}") for name in totals)
    first_col = next(iter(totals))
    return sums.select("_group", "_block", *offsets).filter(
        F.col(f"_before_{first_col}").isNotNull()
    )
