"""Dot products and distances for points represented as fixed-length arrays of doubles."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from featureloom.functions.names import double_literal_sql, quoted

# Up to this width, arithmetic is unrolled per coordinate so Spark can use code generation.
# Above it, the generated method would be too large for the JVM to JIT-compile.
_MAX_UNROLLED_WIDTH = 16


@dataclass(frozen=True)
class Point:
    """A point stored in the columns produced by ``unpack``.

    Low-dimensional points use one non-null column per coordinate, which is much faster than an
    array for pairwise comparisons in joins. High-dimensional points use a single array column.
    """

    name: str
    width: int

    @property
    def columns(self) -> list[str]:
        """The names of the columns that store the point."""
        return (
            [f"{self.name}_{i}" for i in range(self.width)]
            if self._is_narrow
            else [self.name]
        )

    def unpack(self, array_col: str) -> dict[str, Column]:
        """Extract the point's columns from ``array_col``. Missing unrolled coordinates are NaN."""
        if not self._is_narrow:
            return {self.name: F.col(quoted(array_col))}
        template = f"coalesce(get({quoted(array_col)}, {{}}), {double_literal_sql(float('nan'))})"
        return {name: F.expr(template.format(i)) for i, name in enumerate(self.columns)}

    def dot(self, weights: Sequence[float]) -> Column:
        """Return the dot product with constant ``weights`` of the same width."""
        return self._sum_over(self._constant(weights), "{0} * {1}")

    def distance_to(self, other: "Point | Sequence[float]") -> Column:
        """Return the Euclidean distance to another point or to constant coordinates."""
        other_exprs = (
            other.columns if isinstance(other, Point) else self._constant(other)
        )
        return F.sqrt(self._sum_over(other_exprs, "({0} - {1}) * ({0} - {1})"))

    @property
    def _is_narrow(self) -> bool:
        return self.width <= _MAX_UNROLLED_WIDTH

    def _constant(self, values: Sequence[float]) -> list[str]:
        if len(values) != self.width:
            raise ValueError(f"Expected {self.width} numbers, got {len(values)}.")
        literals = [double_literal_sql(value) for value in values]
        return literals if self._is_narrow else [f"array({', '.join(literals)})"]

    def _sum_over(self, other_exprs: Sequence[str], term_template: str) -> Column:
        pairs = list(zip(self.columns, other_exprs, strict=True))
        if self._is_narrow:
            return F.expr(" + ".join(term_template.format(*pair) for pair in pairs))
        terms = f"zip_with({', '.join(pairs[0])}, (a, b) -> {term_template.format('a', 'b')})"
        return F.expr(f"aggregate({terms}, 0D, (total, term) -> total + term)")
