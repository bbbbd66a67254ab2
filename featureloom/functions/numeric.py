"""Expressions over scalar numeric columns."""

import math
import sys
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from featureloom.functions.names import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is not NaN or infinite, using a range to allow predicate pushdown."""
    return as_column(value).between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def is_missing(value: ColumnOrName) -> Column:
    """Check whether the value is null or NaN."""
    return F.isnull(value) | F.isnan(value)


def is_binary(label: ColumnOrName) -> Column:
    """Check whether the label is 0 or 1."""
    return as_column(label).isin(0, 1)


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a string like ``12``, ``12.0`` or ``1.2e1`` as an exact bigint; null if invalid."""
    as_decimal = as_column(text).try_cast("decimal(38, 19)")
    return F.coalesce(
        as_column(text).try_cast("bigint"),
        F.when(as_decimal % 1 == 0, as_decimal.try_cast("bigint")),
    )


def rescale(value: ColumnOrName, low: Column, high: Column) -> Column:
    """Min-max scale from ``[low, high]`` to [0, 1] without clipping; 0.5 if ``low == high``."""
    return F.when(low == high, 0.5).otherwise((as_column(value) - low) / (high - low))


def binarize(value: ColumnOrName, threshold: float) -> Column:
    """Return 1.0 if the value exceeds ``threshold``, otherwise 0.0 (including null and NaN)."""
    return F.when((as_column(value) > threshold) & ~F.isnan(value), 1.0).otherwise(0.0)


def bucketize(value: ColumnOrName, splits: Sequence[float]) -> Column:
    """Return the value's zero-based bucket index, using ``splits`` as bucket boundaries.

    Buckets include their lower bound; the last also includes its upper bound. NaN goes to an extra
    bucket and null stays null. Out-of-range values fail the query; use infinite outer splits to
    accept any number.
    """
    if len(splits) < 2 or not all(low < high for low, high in pairwise(splits)):
        raise ValueError(
            f"Splits must be two or more strictly rising numbers, got {splits}."
        )
    value = as_column(value)

    def build_binary_search(first: int, last: int) -> Column:
        if first == last:
            return F.lit(first)
        mid = (first + last + 1) // 2
        left_branch = build_binary_search(first, mid - 1)
        return F.when(value < splits[mid], left_branch).otherwise(
            build_binary_search(mid, last)
        )

    bucket = F.when(value.isNull(), None).when(F.isnan(value), len(splits) - 1)
    if splits[0] > -math.inf or splits[-1] < math.inf:
        message = F.format_string(
            f"%s lies outside [{splits[0]}, {splits[-1]}].", value
        )
        bucket = bucket.when(
            ~value.between(splits[0], splits[-1]), F.raise_error(message)
        )
    return bucket.otherwise(build_binary_search(0, len(splits) - 2))
