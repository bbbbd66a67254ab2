"""Pruning and splitting of dense grid cells for nearest-neighbour search.

All points in a dense cluster are roughly equidistant from a distant query, so a search radius
cannot prune them. However, a point cannot be among the ``k`` nearest if ``k`` others are closer to
every location in the queries' bounding box (Kanungo et al., 2002). These dominated points are
dropped and the queries are split into smaller boxes, repeating until each cell has few points or
few queries. The results remain exact.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.plans.joins import lookup_join
from featureloom.plans.ordering import top_k
from featureloom.plans.storage import SizedTable, gather, materialize, store

# A cell is split only if both its point count and its query count exceed this threshold.
CELL_SIZE_THRESHOLD = 500

# Number of dimensions, widest first, along which a cell's queries are split in each iteration.
_SPLITS_PER_STEP = 3

_SQUARED_DISTANCE_TO_CENTRE_SQL = (
    "aggregate(zip_with({point}, box, (x, side) -> x - (side.low + side.high) / 2), "
    "0D, (total, offset) -> total + offset * offset)"
)


def split_dense_cells(
    points: DataFrame, probes: DataFrame, width: int, k: int
) -> tuple[DataFrame, DataFrame]:
    """Reassign points and probes to smaller cells to reduce the number of candidate pairs.

    Both tables must have ``cell``, ``id`` and ``point``. Every probe still shares a cell with the
    ``k`` nearest points from its original cell, including ties.
    """
    completed, is_first_step = [], True
    while (
        dense_cells := _find_dense_cells(points, probes, width, is_first_step)
    ).n_rows:
        cells = dense_cells.narrowed(dense_cells.df.select("cell"))
        completed.append(
            [lookup_join(side, cells, ["cell"], "anti") for side in (points, probes)]
        )
        dense_probes = lookup_join(probes, dense_cells, ["cell"], "inner")
        probes = materialize(
            dense_probes.withColumn("part", _subcell_id()).drop("box"), "probes"
        )
        subcells = probes.groupBy("cell").agg(F.collect_set("part").alias("parts"))
        candidates = _prune_dominated_points(points, dense_cells, subcells, k)
        subcell_points = candidates.withColumn("cell", F.explode("parts")).select(
            *points.columns
        )
        points = materialize(subcell_points, "points")
        probes, is_first_step = (
            probes.withColumn("cell", F.col("part")).drop("part"),
            False,
        )
    all_points, all_probes = zip(*completed, (points, probes))
    return reduce(DataFrame.unionByName, all_points), reduce(
        DataFrame.unionByName, all_probes
    )


def full_cells(points: DataFrame) -> SizedTable:
    """Return each ``cell`` with more than ``CELL_SIZE_THRESHOLD`` points."""
    return gather(
        points.groupBy("cell").count().filter(F.col("count") > CELL_SIZE_THRESHOLD),
        "full-cells",
    )


def _find_dense_cells(
    points: DataFrame, probes: DataFrame, width: int, allow_zero_extent: bool
) -> SizedTable:
    """Return each ``cell`` with too many points and probes, and its probes' bounding ``box``.

    Cells whose box is a single point are excluded unless ``allow_zero_extent`` is set.
    """
    large_cells = full_cells(points)
    if not large_cells.n_rows:
        return large_cells
    coordinates = (F.col("point")[dim] for dim in range(width))
    axis_stats = (
        F.struct(F.min(x).alias("low"), F.max(x).alias("high"), F.avg(x).alias("mean"))
        for x in coordinates
    )
    probes_by_cell = lookup_join(probes, large_cells, ["cell"], "semi").groupBy("cell")
    boxes = probes_by_cell.agg(
        F.array(*axis_stats).alias("box"), F.count("*").alias("n")
    ).filter(F.col("n") > CELL_SIZE_THRESHOLD)
    has_extent = F.exists("box", lambda bounds: bounds.low < bounds.high)
    return gather(
        boxes.filter(has_extent | F.lit(allow_zero_extent)).drop("n"), "crowded-cells"
    )


def _subcell_id() -> Column:
    """Compute a probe's subcell id by splitting its box at the mean of the widest dimensions."""
    sorted_dims = (
        "sort_array(transform(box, (side, n) -> struct(side.low - side.high, n))).n"
    )
    # Rounding can put the mean on or outside a bound, but the bounds must fall in different halves.
    is_upper = (
        "point[n] > box[n].low AND (point[n] > box[n].mean OR point[n] = box[n].high)"
    )
    split_flags = (
        f"transform(slice({sorted_dims}, 1, {_SPLITS_PER_STEP}), n -> {is_upper})"
    )
    return F.xxhash64("cell", F.expr(split_flags))


def _prune_dominated_points(
    points: DataFrame, dense_cells: SizedTable, subcells: DataFrame, k: int
) -> DataFrame:
    """Return the points in dense cells not dominated by the ``k`` nearest to the box centre."""
    sq_dist = F.expr(_SQUARED_DISTANCE_TO_CENTRE_SQL.format(point="point"))
    distances = lookup_join(points, dense_cells, ["cell"], "inner").withColumn(
        "square", sq_dist
    )
    nearest_by_cell = top_k(distances, ["cell"], ["square", "id"], k, "_place").groupBy(
        "cell"
    )
    neighbours = nearest_by_cell.agg(
        F.collect_list(F.struct("point", "square")).alias("rivals")
    )
    cell_lookup = store(
        dense_cells.df.join(neighbours, "cell").join(subcells, "cell"), "rivals"
    )

    # The difference of two squared distances is linear in the query point, so this is its maximum
    # deviation within the box from its value at the centre.
    max_delta = (
        "aggregate(transform(box, (side, n) -> (side.high - side.low) * abs(point[n] - "
        "rival.point[n])), 0D, (total, term) -> total + term)"
    )
    is_candidate = f"exists(rivals, rival -> square * (1 - 1e-9) - rival.square <= {max_delta} * (1 + 1e-9))"
    joined_df = lookup_join(points, cell_lookup, ["cell"], "inner").withColumn(
        "square", sq_dist
    )
    return joined_df.filter(is_candidate)
