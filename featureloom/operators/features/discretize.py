"""Quantile discretization of a continuous column into approximately equal-frequency buckets."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.numeric import bucketize
from featureloom.operators.stats.summaries import (
    DEFAULT_RANK_ERROR,
    approximate_quantiles,
)
from featureloom.operators.storable import Storable


@dataclass(frozen=True)
class QuantileBuckets(Storable):
    """Inner bucket edges in ascending order. Data with many ties can produce duplicate edges."""

    edges: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        column: str,
        n_buckets: int,
        rank_error: float = DEFAULT_RANK_ERROR,
    ) -> "QuantileBuckets":
        """Compute bucket edges from approximate quantiles of the finite values in one pass.

        Each edge is a value from the column, with a relative rank error of at most ``rank_error``.
        A column with no finite values produces no edges.
        """
        if n_buckets < 2:
            raise ValueError(f"There must be at least two buckets, got {n_buckets}.")
        probabilities = [i / n_buckets for i in range(1, n_buckets)]
        (edges,) = approximate_quantiles(df, [column], probabilities, rank_error)
        return cls(tuple(edges))

    def bucket(self, column: str) -> Column:
        """Return the bucket index (count of distinct edges <= value), or null for null and NaN."""
        splits = [-math.inf, *sorted(set(self.edges)), math.inf]
        return F.when(~F.isnan(column), bucketize(column, splits))

    def transform(self, df: DataFrame, column: str, output: str) -> DataFrame:
        """Add a column with each row's bucket index."""
        return df.withColumn(output, self.bucket(column))
