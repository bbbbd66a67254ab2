"""Exact similarity joins and nearest-neighbour search by Euclidean distance.

Points are vectors or arrays of ``width`` finite numbers. Existing ``RandomProjections`` hashes are
reused; otherwise they are computed on the fly. Each hash table is one axis of the grid, so use
eight hash tables when pre-hashing data for large joins.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.functions.geometry import Point
from featureloom.operators.features.vectors import as_array
from featureloom.operators.similarity.copies import DuplicateGroups, collapse_duplicates
from featureloom.operators.similarity.descent import full_cells, split_dense_cells
from featureloom.operators.similarity.grid import MAX_AXES, WIDTHS_IN_RADII, Grid
from featureloom.operators.similarity.projections import HASHES, RandomProjections
from featureloom.operators.similarity.reach import (
    DENSE_CELL_THRESHOLD,
    narrow_search_radius,
)
from featureloom.operators.storable import Storable
from featureloom.plans.buckets import BucketedTable
from featureloom.plans.joins import lookup_join, pair_join, zoned_join
from featureloom.plans.ordering import global_top_k, top_k
from featureloom.plans.partitions import spread
from featureloom.plans.storage import SizedTable, materialize, measure, store
from featureloom.settings import ROWS_PER_TASK

_CELL_POINT_COLUMNS = ("cell", "id", "point")


@dataclass(frozen=True)
class PointIndex(Storable):
    """A reusable grid index of points, keyed by ``cell``, for joins within ``max_distance``."""

    hasher: RandomProjections
    filed: SizedTable
    copies: DuplicateGroups
    max_distance: float
    cell_width: float

    @classmethod
    def build(
        cls, df: DataFrame, key: str, column: str, width: int, max_distance: float
    ) -> "PointIndex":
        """Collapse large duplicate groups, tune the cell width and store the points by cell."""
        if not 0 < max_distance < math.inf:
            raise ValueError(
                f"max_distance must be positive and finite, got {max_distance}."
            )
        hasher = _hasher_for(df, width)
        deduped_df, duplicates = collapse_duplicates(
            _select_points(df, key, column), ["point"]
        )
        points = _project_points(deduped_df, hasher)
        grid = _build_grid(hasher)
        cell_width, _ = grid.tune(points, deduped_df.count(), max_distance)
        indexed = store(
            grid.file(points, [cell_width]).select("cell", "id", "point"), "points"
        )
        return cls(hasher, indexed, duplicates, max_distance, cell_width)

    def join(self, df: DataFrame, key: str, column: str) -> DataFrame:
        """Join each point in ``df`` to all indexed points strictly closer than ``max_distance``."""
        return self._join(
            partial(pair_join, right=self._stored(), on="cell"), df, key, column
        )

    def for_many_joins(self) -> Callable[[DataFrame, str, str], DataFrame]:
        """Return a variant of ``join`` that never shuffles the indexed points.

        An index too large to broadcast is bucketed by cell up front and reused across calls.
        """
        if self.filed.fits_broadcast:
            return self.join
        return partial(
            self._join, BucketedTable.lay_out(self._stored().df, "cell").join
        )

    def _stored(self) -> SizedTable:
        return self.filed.narrowed(
            _unpack_coordinates(self.filed.df, "a", self.hasher.width)
        )

    def _join(
        self,
        join_fn: Callable[[DataFrame], DataFrame],
        df: DataFrame,
        key: str,
        column: str,
    ) -> DataFrame:
        width = self.hasher.width
        deduped_df, duplicates = collapse_duplicates(
            _select_points(df, key, column), ["point"]
        )
        queries = _with_search_radius(
            _project_points(deduped_df, self.hasher), self.max_distance, self.cell_width
        )
        pairs = _filter_within_radius(
            join_fn(_unpack_coordinates(_probes(queries, self.hasher), "b", width)),
            width,
        )
        return duplicates.expand(self.copies.expand(pairs, "id_a"), "id_b")


def euclidean_join(
    a: DataFrame, b: DataFrame, key: str, column: str, width: int, max_distance: float
) -> DataFrame:
    """Return all pairs of points from ``a`` and ``b`` strictly closer than ``max_distance``."""
    return PointIndex.build(a, key, column, width, max_distance).join(b, key, column)


def nearest_points(
    a: DataFrame,
    b: DataFrame,
    key: str,
    column: str,
    width: int,
    k: int,
    max_distance: float = math.inf,
) -> DataFrame:
    """Find the ``k`` nearest neighbours in ``a`` for each query point in ``b``.

    Neighbours must be strictly closer than ``max_distance``. Among duplicate points in ``a``, only
    the ``k`` lowest ids can be returned, so only those are indexed. For dense data, queries are
    deduplicated and each search radius is reduced to one known to contain ``k`` points. Cells that
    still have many queries and many points are pruned and split.
    """
    if k < 1 or not max_distance > 0:
        raise ValueError(
            f"k and max_distance must be positive, got {k} and {max_distance}."
        )
    hasher = _hasher_for(a, width)
    grid = _build_grid(hasher)
    eligible_points = top_k(
        _select_points(a, key, column), ["point"], ["id"], k, "_copy"
    )
    points = store(_project_points(eligible_points, hasher), "points")
    queries, duplicates = _select_points(b, key, column), DuplicateGroups()

    if math.isfinite(max_distance):
        radius = float(max_distance)
        max_cell_width = max_distance * max(WIDTHS_IN_RADII)
    else:
        radius = _distance_upper_bound(points.df, queries, width)
        max_cell_width = radius * min(WIDTHS_IN_RADII)
    cell_width, n_comparisons = grid.tune(points.df, points.n_rows, radius)
    if n_comparisons <= DENSE_CELL_THRESHOLD:
        queries = _with_search_radius(
            _project_points(queries, hasher), radius, cell_width
        )
        cell_widths = [cell_width]
    else:
        queries, duplicates = collapse_duplicates(queries, ["point"])
        bounded_queries = narrow_search_radius(
            grid, points, _project_points(queries, hasher), k, radius, max_cell_width
        )
        queries = materialize(bounded_queries, "searches")
        cell_widths = [
            row.cell_width for row in queries.select("cell_width").distinct().collect()
        ]

    n_grids = len(cell_widths)
    indexed, probes = grid.file(points.df, cell_widths), _probes(queries, hasher)
    index_table = SizedTable(indexed, points.n_rows * n_grids, points.n_bytes * n_grids)
    sparse_pairs = []
    if (
        n_grids
        and not measure(
            _unpack_coordinates(indexed.select(*_CELL_POINT_COLUMNS), "a", width)
        ).fits_broadcast
    ):
        large_cells = full_cells(indexed)
        sparse_points = index_table.narrowed(
            lookup_join(indexed, large_cells, ["cell"], "anti")
        )
        sparse_pairs.append(
            _filter_within_radius(
                _join_by_zone(grid, sparse_points, queries, width), width
            )
        )
        indexed, probes = (
            materialize(lookup_join(side, large_cells, ["cell"], "semi"), "full-cells")
            for side in (indexed.select(*_CELL_POINT_COLUMNS), probes)
        )

    indexed, probes = split_dense_cells(
        indexed.select(*_CELL_POINT_COLUMNS), probes, width, k
    )
    candidates = pair_join(
        _unpack_coordinates(probes, "b", width),
        measure(_unpack_coordinates(indexed, "a", width)),
        "cell",
    )
    pairs = reduce(
        DataFrame.union, sparse_pairs, _filter_within_radius(candidates, width)
    )
    return duplicates.expand(
        top_k(pairs, ["id_b"], ["distance", "id_a"], k, "neighbor_rank"), "id_b"
    )


def nearest_to_point(
    df: DataFrame, key: str, column: str, target: Sequence[float], k: int
) -> DataFrame:
    """Return ``distance``, ``key`` and ``neighbor_rank`` for the ``k`` rows nearest to ``target``.

    The result is exact and takes a single scan, with no hashing or shuffle.
    """
    point = Point("_at", len(target))
    points = df.select(key, as_array(df, column).alias("_point"))
    distance = point.distance_to(target).alias("distance")
    distances = points.withColumns(point.unpack("_point")).select(distance, key)
    return global_top_k(distances, k, "neighbor_rank")


def _hasher_for(df: DataFrame, width: int) -> RandomProjections:
    return RandomProjections.of_table(df) or RandomProjections(
        width, min(width, MAX_AXES)
    )


def _build_grid(hasher: RandomProjections) -> Grid:
    return Grid(min(hasher.n_orthogonal, MAX_AXES))


def _select_points(df: DataFrame, key: str, column: str) -> DataFrame:
    """Select ``id`` and ``point``, plus the hash column if present."""
    hash_columns = [HASHES] if RandomProjections.of_table(df) else []
    return df.select(
        F.col(key).alias("id"), as_array(df, column).alias("point"), *hash_columns
    )


def _project_points(points: DataFrame, hasher: RandomProjections) -> DataFrame:
    axes = _build_grid(hasher).axes
    return hasher.project(points, "point", axes).select("id", "point", *axes)


def _with_search_radius(
    queries: DataFrame, radius: float, cell_width: float
) -> DataFrame:
    return queries.withColumns(
        {"radius": F.lit(float(radius)), "cell_width": F.lit(cell_width)}
    )


def _probes(queries: DataFrame, hasher: RandomProjections) -> DataFrame:
    return (
        _build_grid(hasher)
        .probe(spread(queries))
        .select("cell", "id", "point", "radius")
    )


def _join_by_zone(
    grid: Grid, indexed: SizedTable, queries: DataFrame, width: int
) -> DataFrame:
    """Join queries to the points in the cells they probe, without shuffling the probes.

    A query probes hundreds of cells that span only a few zones, so it is shuffled once per zone.
    """
    spark = queries.sparkSession
    target_zone_rows = indexed.n_rows // (2 * spark.sparkContext.defaultParallelism) + 1
    zones = grid.zones(indexed.df, min(target_zone_rows, ROWS_PER_TASK.of(spark)))
    zoned_queries = zones.probe(spread(queries)).withColumnRenamed("cell", "zone")
    zoned_points = _unpack_coordinates(
        indexed.df.select(*_CELL_POINT_COLUMNS, zones.home.alias("zone")), "a", width
    )

    def generate_probes(shuffled_queries: DataFrame) -> DataFrame:
        return _unpack_coordinates(grid.probe(shuffled_queries, zones), "b", width)

    return zoned_join(
        zoned_queries, generate_probes, indexed.narrowed(zoned_points), "cell"
    )


def _unpack_coordinates(df: DataFrame, side: str, width: int) -> DataFrame:
    """Unpack ``point`` into coordinate columns, naming them and ``id`` for the given join side."""
    unpacked_df = df.withColumns(Point(side, width).unpack("point")).drop("point")
    return unpacked_df.withColumnRenamed("id", f"id_{side}")


def _filter_within_radius(pairs: DataFrame, width: int) -> DataFrame:
    """Keep pairs strictly within the query's ``radius``. Expects ``_unpack_coordinates`` output."""
    return (
        pairs.withColumn("distance", Point("a", width).distance_to(Point("b", width)))
        .filter("distance < radius")
        .select("id_a", "id_b", "distance")
    )


def _distance_upper_bound(points: DataFrame, queries: DataFrame, width: int) -> float:
    """Return a strict upper bound on the distance between any two points or queries."""
    all_points = points.select("point").union(queries.select("point"))
    extent = all_points.agg(
        F.max(F.array_max("point")) - F.min(F.array_min("point"))
    ).first()[0]
    return 1.01 * math.sqrt(width) * (extent or 1.0)
