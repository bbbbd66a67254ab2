"""Spatial grid index over the orthogonal projections of points.

Each indexed point is assigned to exactly one cell. A query probes every cell within its search
radius (multi-probe hashing; Lv et al., 2007). An equi-join on the cell then produces each close
pair exactly once, so no pairs are missed and no deduplication is needed.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.vectors import constant_array
from featureloom.plans.joins import estimate_counts

# Additional axes increase the probe count with little gain in selectivity.
MAX_AXES = 8

# Candidate cell widths, as multiples of the search radius.
WIDTHS_IN_RADII = (2.5, 4.0, 8.0, 16.0)

# Approximate cost of joining one probe, measured in pair comparisons.
_PROBE_COST = 30

# Extend the probe radius by this fraction of a cell to cover rounding errors in the projections.
_ROUNDING_MARGIN = 1e-6

_LARGEST_CELL_NUMBER = 4e18

# Cell offsets along one axis when neither boundary, the lower, the upper or both are in range.
_STEP_CHOICES = "array(array(0), array(-1, 0), array(0, 1), array(-1, 0, 1))"


@dataclass(frozen=True)
class Grid:
    """Grid index for DataFrames with one coordinate column for each of the ``axes``."""

    n_axes: int

    @property
    def axes(self) -> list[str]:
        """The coordinate column names."""
        return [f"axis_{i}" for i in range(self.n_axes)]

    @property
    def home(self) -> Column:
        """The ID of the cell containing a point, at the row's ``cell_width``."""
        return _cell_id(f"floor({_cell_coordinate_sql(axis)})" for axis in self.axes)

    def file(self, points: DataFrame, cell_widths: Sequence[float]) -> DataFrame:
        """Return one row per point and ``cell_width``, with the ``cell`` containing the point."""
        exploded = points.withColumn(
            "cell_width", F.explode(constant_array(cell_widths))
        )
        return exploded.withColumn("cell", self.home)

    def probe(self, queries: DataFrame, zone_grid: "Grid | None" = None) -> DataFrame:
        """Return one row per query and ``cell`` within its ``radius``, at its ``cell_width``.

        The radius must be smaller than the width, so each axis needs an offset of at most one cell.
        The squared distance of each offset is subtracted from the squared radius, which prunes
        out-of-range corner cells. If ``zone_grid`` is given, each query is restricted to its
        ``zone``, a cell of that grid.
        """
        scaled_radius = f"coalesce(radius / cell_width + {_ROUNDING_MARGIN}, 0)"
        coords = [_cell_coordinate_sql(axis) for axis in self.axes]
        probes = queries.selectExpr(
            "*",
            f"{scaled_radius} * {scaled_radius} AS room_0",
            *(f"floor({coord}) AS home_{i}" for i, coord in enumerate(coords)),
            *(
                f"{coord} - floor({coord}) AS inside_{i}"
                for i, coord in enumerate(coords)
            ),
        )
        for i in range(self.n_axes):
            lower_sq = f"(inside_{i} * inside_{i})"
            upper_sq = f"((1 - inside_{i}) * (1 - inside_{i}))"
            mask = (
                f"IF({lower_sq} <= room_{i}, 1, 0) | IF({upper_sq} <= room_{i}, 2, 0)"
            )
            step_sq = f"IF(step_{i} = 0, 0D, IF(step_{i} < 0, {lower_sq}, {upper_sq}))"
            exploded = probes.selectExpr(
                "*", f"explode(get({_STEP_CHOICES}, {mask})) AS step_{i}"
            )
            probes = exploded.selectExpr("*", f"room_{i} - {step_sq} AS room_{i + 1}")
            cell = _cell_id(f"home_{axis} + step_{axis}" for axis in range(i + 1))
            if zone_grid and zone_grid.n_axes == i + 1:
                probes = probes.filter(cell == F.col("zone"))
        return probes.select(*queries.columns, cell.alias("cell"))

    def zones(self, indexed_points: DataFrame, max_rows: int) -> "Grid":
        """Return the grid on the fewest leading axes that limits cells to about ``max_rows``."""
        grids = [Grid(i + 1) for i in range(self.n_axes)]
        cells = indexed_points.select(
            F.posexplode(F.array(*(grid.home for grid in grids)))
        )
        oversized = estimate_counts(cells, cells.columns, max_rows).filter(
            F.col("n") > max_rows
        )
        (n_too_coarse,) = oversized.agg(F.zeroifnull(F.max("pos") + 1)).first()
        return grids[min(n_too_coarse, self.n_axes - 1)]

    def occupancy(
        self, points: DataFrame, n_points: int, cell_widths: Sequence[float]
    ) -> list[float]:
        """Estimate the mean number of other points in a point's cell, for each cell width.

        The result only affects search performance, so a sample is sufficient.
        """
        fraction = min(1.0, (10_000 + 10 * math.sqrt(n_points)) / max(n_points, 1))
        cells = self.file(points.sample(fraction, seed=0), cell_widths)
        n = F.col("count")
        occupancy = F.sum(n * (n - 1.0)) / F.sum(n) / fraction
        by_width = (
            cells.groupBy("cell_width", "cell")
            .count()
            .groupBy("cell_width")
            .agg(occupancy)
        )
        estimates = dict(by_width.collect())
        return [estimates.get(width, 0.0) for width in cell_widths]

    def tune(
        self, points: DataFrame, n_points: int, radius: float
    ) -> tuple[float, float]:
        """Return the lowest-cost cell width for a radius and the estimated comparisons per query.

        Wide cells need few probes but contain many distant points, so the optimal width decreases
        as density increases.
        """
        widths = [radius * multiple for multiple in WIDTHS_IN_RADII]
        plans = []
        for width, occupancy in zip(widths, self.occupancy(points, n_points, widths)):
            n_probes = (1 + 2 * radius / width) ** self.n_axes
            plans.append(
                (n_probes * (_PROBE_COST + occupancy), width, n_probes * occupancy)
            )
        _, width, n_comparisons = min(plans)
        return width, n_comparisons


def _cell_coordinate_sql(axis: str) -> str:
    """Build SQL for a point's coordinate in units of cell width, clamped to the 64-bit range.

    Data tends to cluster around the origin, so the origin is a cell center rather than a corner.
    """
    coord = f"try_divide({axis}, cell_width) + 0.5D"
    return f"greatest(least({coord}, {_LARGEST_CELL_NUMBER}), -{_LARGEST_CELL_NUMBER})"


def _cell_id(index_exprs: Iterable[str]) -> Column:
    return F.expr(f"xxhash64(cell_width, {', '.join(index_exprs)})")
