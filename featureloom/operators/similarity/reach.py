"""Per-query search radius and grid resolution for nearest-neighbor search.

In dense data, all points can be within the maximum distance of each other. Comparing all pairs
would be quadratic, although each query needs only its ``k`` nearest neighbors. Each query is
therefore looked up in a hierarchy of progressively finer grids to determine two things:

* Search radius: each cell stores a few of its points as candidates. The k-th nearest candidate in
  any cell gives an upper bound on the distance to the k-th neighbor, and the finest occupied cell
  gives a tight bound.
* Cell width: the coarsest grid is the cheapest to probe, except in dense regions, where a grid with
  only a few points per cell is cheaper.

Results remain exact: the neighbors are always within the bound, and any grid finds them.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.vectors import constant_array
from featureloom.operators.similarity.grid import Grid
from featureloom.plans.joins import estimate_counts, lookup_join
from featureloom.plans.ordering import top_k
from featureloom.plans.partitions import spread
from featureloom.plans.storage import SizedTable, store

# A cell is dense if a query in it would be compared with more than this many points.
DENSE_CELL_THRESHOLD = 500

# Ratio of cell volumes between consecutive grid levels.
_VOLUME_STEP = 16

# Maximum ratio of the coarsest cell width to the finest.
_MAX_REFINEMENT_FACTOR = 2.0**32

# Minimum cell width in search radii. Below this, extra probes outweigh the comparisons saved.
_MIN_WIDTH_IN_RADII = 1.2


def narrow_search_radius(
    grid: Grid,
    points: SizedTable,
    queries: DataFrame,
    k: int,
    max_radius: float,
    max_width: float,
) -> DataFrame:
    """Add each query's ``cell_width`` and a ``radius`` guaranteed to contain its neighbors."""
    width_ratio = _VOLUME_STEP ** (1 / grid.n_axes)
    level_widths = [
        max_width / width_ratio**level
        for level in range(round(math.log(_MAX_REFINEMENT_FACTOR, width_ratio)))
    ]
    n_occupied = sum(
        occupancy > k
        for occupancy in grid.occupancy(points.df, points.n_rows, level_widths)
    )
    widths = level_widths[: n_occupied + 1]

    # The radius is exclusive, so pad it slightly to include the k-th candidate.
    bound = F.min(_kth_candidate_distance(k)) * (1 + 1e-9) + math.ulp(0)
    min_dense_width = F.min(
        F.when(F.col("n") > DENSE_CELL_THRESHOLD, F.col("cell_width"))
    )
    keyed_queries = spread(queries).withColumn(
        "search", F.struct("id", F.xxhash64("point"))
    )
    bounds = (
        lookup_join(
            grid.file(keyed_queries, widths),
            _cells(grid, points, widths, k),
            ["cell"],
            "inner",
        )
        .groupBy("search")
        .agg(bound.alias("radius"), min_dense_width.alias("crowded"))
    )
    bounded_queries = (
        keyed_queries.join(bounds.hint("merge"), "search", "left")
        .distinct()
        .withColumn("radius", F.least("radius", F.lit(max_radius)))
        .drop("search")
    )
    # Go two levels finer than the finest dense grid; the extra half level absorbs rounding errors.
    target_width = F.coalesce(F.col("crowded") / width_ratio**2.5, F.lit(max_width))
    min_width = F.greatest(target_width, F.col("radius") * _MIN_WIDTH_IN_RADII)
    cell_width = F.array_min(
        F.filter(constant_array(widths), lambda width: width >= min_width)
    )
    return bounded_queries.withColumn(
        "cell_width", F.coalesce(cell_width, F.lit(max_width))
    ).drop("crowded")


def _cells(grid: Grid, points: SizedTable, widths: list[float], k: int) -> SizedTable:
    """Return candidates (``witnesses``) and estimated sizes of cells with at least ``k`` points."""
    indexed_points = grid.file(spread(points.df), widths).select("cell", "id", "point")
    candidates = (
        top_k(indexed_points, ["cell"], ["id"], k * grid.n_axes, "_place")
        .groupBy("cell")
        .agg(F.collect_list("point").alias("witnesses"))
        .filter(F.array_size("witnesses") >= k)
    )
    cell_counts = estimate_counts(indexed_points, ["cell"], DENSE_CELL_THRESHOLD)
    return store(candidates.join(cell_counts.hint("merge"), "cell", "left"), "cells")


def _kth_candidate_distance(k: int) -> Column:
    squared_diffs = "zip_with(point, witness, (a, b) -> (a - b) * (a - b))"
    distance = (
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
    )
    return F.expr(
        f"get(sort_array(transform(witnesses, witness -> {distance})), {k - 1})"
    )
