"""Pearson and Spearman correlation, between vector slots and within groups."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureloom.errors import NotEnoughRows
from featureloom.functions.arrays import posexplode_once
from featureloom.operators.features.vectors import as_array
from featureloom.operators.stats.moments import vector_moments
from featureloom.operators.stats.ranks import mean_ranks
from featureloom.plans.joins import lookup_join
from featureloom.plans.storage import gather, local_frame, materialize
from featureloom.settings import ROWS_PER_TASK


def pearson_matrix(df: DataFrame, column: str, width: int) -> DataFrame:
    """Compute Pearson correlation for every ordered pair of slots in a vector or array column.

    The diagonal is 1. Off-diagonal entries involving a constant slot are NaN.
    """
    moments = vector_moments(df, column, width)
    if moments.n_rows < 2:
        raise NotEnoughRows("A correlation needs at least two vectors.")
    cells = ((a, b, value) for (a, b), value in np.ndenumerate(moments.correlation()))
    return local_frame(
        df.sparkSession, cells, "slot_a int, slot_b int, correlation double"
    )


def spearman_matrix(df: DataFrame, key: str, column: str, width: int) -> DataFrame:
    """Compute ``pearson_matrix`` on each slot's exact ranks. ``key`` must be unique per row."""
    exploded_df = df.select(
        F.col(key).alias("key"),
        posexplode_once(as_array(df, column)).alias("slot", "value"),
    )
    ranked_df = mean_ranks(exploded_df, "value", "rank", by=["slot"])
    pivot_sql = ", ".join(
        f"max(IF(slot = {slot}, rank, NULL))" for slot in range(width)
    )
    rank_arrays_df = ranked_df.groupBy("key").agg(
        F.expr(f"array({pivot_sql})").alias("ranks")
    )
    return pearson_matrix(rank_arrays_df, "ranks", width)


def correlation_by(df: DataFrame, group: str, x: str, y: str) -> DataFrame:
    """Compute ``n_rows``, ``pearson`` and ``spearman`` for two finite columns per non-null group.

    Both coefficients are NaN if either column is constant. Groups that fit in one task are ranked
    and aggregated with a single shuffle; larger groups use distributed ranking.
    """
    xy_df = df.filter(F.isnotnull(group)).select(
        group, F.col(x).alias("_x"), F.col(y).alias("_y")
    )
    sizes_df = xy_df.groupBy(group).agg(F.count("*").alias("_size"))
    is_large = F.col("_size") > ROWS_PER_TASK.of(df.sparkSession)
    large_groups = gather(sizes_df.filter(is_large).select(group), "large-groups")
    if large_groups.n_rows == 0:
        return _correlate(_rank_within_partitions(xy_df, group), group)

    small_df = _rank_within_partitions(
        lookup_join(xy_df, large_groups, [group], "anti"), group
    )
    large_df = materialize(
        lookup_join(xy_df, large_groups, [group], "semi"), "large-group-rows"
    )
    large_df = mean_ranks(
        mean_ranks(large_df, "_x", "_rank_x", [group]), "_y", "_rank_y", [group]
    )
    return _correlate(small_df, group).union(_correlate(large_df, group))


def _rank_within_partitions(df: DataFrame, group: str) -> DataFrame:
    def mean_rank(column: str) -> Column:
        window = Window.partitionBy(group).orderBy(column)
        return (F.rank().over(window) + F.count("*").over(window)) / 2

    return df.withColumns({"_rank_x": mean_rank("_x"), "_rank_y": mean_rank("_y")})


def _correlate(ranked_df: DataFrame, group: str) -> DataFrame:
    has_variance = (F.min("_x") < F.max("_x")) & (F.min("_y") < F.max("_y"))

    def safe_corr(a: str, b: str) -> Column:
        corr = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
        clipped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr))
        return F.when(has_variance, clipped).otherwise(math.nan)

    return ranked_df.groupBy(group).agg(
        F.count("*").alias("n_rows"),
        safe_corr("_x", "_y").alias("pearson"),
        safe_corr("_rank_x", "_rank_y").alias("spearman"),
    )
