"""Expressions over sets, represented as arrays of distinct, non-null elements."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from featureloom.functions.names import ColumnOrName, as_column


def as_set(array: ColumnOrName) -> Column:
    """Remove duplicates and nulls from an array."""
    return F.array_except(array, F.array(F.lit(None)))


def jaccard_distance(
    n_shared: ColumnOrName, size_a: ColumnOrName, size_b: ColumnOrName
) -> Column:
    """Compute the Jaccard distance from the sizes of two sets and their intersection.

    Uses a single division of integer counts, so a distance of 3/5 equals the literal 0.6.
    """
    n_union = as_column(size_a) + as_column(size_b) - as_column(n_shared)
    return F.try_divide(n_union - as_column(n_shared), n_union)
