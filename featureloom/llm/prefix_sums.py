"""Distributed prefix sums over randomly ordered rows, for groups of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureloom.plans.partitions import shuffle_partitions

_BLOCKS_PER_TASK = 8


def add_exclusive_prefix_sum(
    df: DataFrame, group_key: str, position: str, amount: Column, output: str
) -> DataFrame:
    """Add the sum of ``amount`` over the rows in the same group with a smaller ``position``.

    Positions must be roughly uniform over an interval of length one or more. Equal-width ranges
    then split each group into blocks for separate tasks, without sampling or materializing the
    input; the block width does not affect the result. Ties are summed in arbitrary order.
    ``df`` is read twice, and the ``group_key`` column must not contain nulls.
    """

    def exclusive_sum(value: Column, order_by: str, *partition_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        total = F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
        return F.coalesce(total, F.lit(0))

    blocks_per_unit = _BLOCKS_PER_TASK * shuffle_partitions(df.sparkSession)
    with_block = df.withColumn("_block", F.floor(F.col(position) * blocks_per_unit))
    offsets = (
        with_block.groupBy(group_key, "_block")
        .agg(F.sum(amount).alias("_total"))
        .select(
            group_key,
            "_block",
            exclusive_sum(F.col("_total"), "_block", group_key).alias("_offset"),
        )
    )
    return (
        with_block.join(offsets, [group_key, "_block"])
        .withColumn(
            output,
            F.col("_offset") + exclusive_sum(amount, position, group_key, "_block"),
        )
        .drop("_block", "_offset")
    )
