"""Exact ranks and quantiles.

Rows are aggregated into value counts before sorting, so even a heavily skewed value becomes a
single row. The distinct values are then sorted across the cluster.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.numeric import finite_or_null
from featureloom.operators.stats.summaries import (
    DEFAULT_RANK_ERROR,
    approximate_quantiles,
)
from featureloom.plans.joins import lookup_join
from featureloom.plans.ordering import running_totals
from featureloom.plans.storage import gather, store
from featureloom.settings import ROWS_PER_TASK

# Approximate quantiles at this margin on either side are guaranteed to bracket the exact one.
_MARGIN = 10 * DEFAULT_RANK_ERROR


def mean_ranks(
    df: DataFrame, column: str, output: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based rank of each value within its group. Ties get their average rank."""
    counts_df = df.groupBy(*by, column).agg(F.count("*").alias("_ties"))
    cumulative_df = running_totals(counts_df, [column], {"_last_rank": "_ties"}, by)
    rank = F.col("_last_rank") - (F.col("_ties") - 1) / 2
    rank_lookup = store(cumulative_df.select(*by, column, rank.alias(output)), "ranks")
    return lookup_join(df, rank_lookup, [*by, column])


def exact_quantiles(counts_df: DataFrame, n_bins: int) -> dict[str, tuple[float, ...]]:
    """Return the cut points of ``n_bins`` equal-frequency bins for a small number of features.

    ``counts_df`` has columns ``feature``, ``value`` and ``n`` (the row count for that value). For
    a feature's N rows sorted ascending, cut point i is at position ``ceil(i * N / n_bins)``.
    """
    sizes_df = counts_df.groupBy("feature").agg(F.sum("n").alias("size"))
    value_counts_df = counts_df.groupBy("feature", "value").agg(
        F.sum("n").alias("ties")
    )
    cumulative_df = running_totals(
        value_counts_df, ["value"], {"last": "ties"}, ["feature"]
    )
    position = F.expr(f"(cut * size + {n_bins - 1}) DIV {n_bins}")
    cut_points_df = (
        lookup_join(cumulative_df, gather(sizes_df, "sizes"), ["feature"])
        .withColumn("cut", F.explode(F.lit(list(range(1, n_bins)))))
        .filter(position.between(F.col("last") - F.col("ties") + 1, F.col("last")))
        .select("feature", "value")
    )
    quantiles: dict[str, tuple[float, ...]] = {}
    for feature, value in sorted(cut_points_df.collect()):
        quantiles[feature] = (*quantiles.get(feature, ()), value)
    return quantiles


def coarsen_for_quantiles(
    df: DataFrame, columns: Sequence[str], n_bins: int
) -> DataFrame:
    """Coarsen high-cardinality columns so that ``exact_quantiles`` has fewer values to sort.

    A quantile sketch brackets each cut point in a narrow range. All values between adjacent ranges
    are replaced with one placeholder, which preserves the cut points and every row's bin.
    """
    n_distinct = df.agg(*map(F.approx_count_distinct, columns)).first()
    if max(n_distinct) <= ROWS_PER_TASK.of(df.sparkSession):
        return df

    def coarsen(name: str, bounds: Sequence[float]) -> Column:
        value = result = finite_or_null(name)
        edges = [-math.inf, *bounds, math.inf]
        for lower, upper in zip(edges[::2], edges[1::2]):
            placeholder = math.nextafter(lower, math.inf)
            result = F.when((value > lower) & (value < upper), placeholder).otherwise(
                result
            )
        return result

    probabilities = [
        min(max(cut / n_bins + margin, 0.0), 1.0)
        for cut in range(1, n_bins)
        for margin in (-_MARGIN, _MARGIN)
    ]
    ranges = approximate_quantiles(df, columns, probabilities, DEFAULT_RANK_ERROR)
    return df.withColumns(
        {name: coarsen(name, bounds) for name, bounds in zip(columns, ranges)}
    )
