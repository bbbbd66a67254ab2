"""Min-max and max-abs scaling of feature vectors.

Both scalers divide by the range instead of multiplying by its reciprocal, so the extremes of the
training data map to exactly 0, 1 or -1. Values outside the fitted range are not clipped.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.functions.numeric import rescale
from featureloom.functions.vectors import constant_array, map_entries
from featureloom.operators.features.vectors import width_metadata
from featureloom.operators.stats.summaries import summarize_slots
from featureloom.operators.storable import Storable


@dataclass(frozen=True)
class MinMaxScale(Storable):
    """Scales each feature's fitted range to [0, 1]. Constant features map to 0.5."""

    minimum: tuple[float, ...]
    maximum: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> "MinMaxScale":
        """Compute the range of each feature, including the implicit zeros of sparse vectors."""
        summary = summarize_slots(df, column)
        return cls(tuple(summary.minimum), tuple(summary.maximum))

    def transform(self, df: DataFrame, column: str, output: str) -> DataFrame:
        """Add the scaled vectors, which are dense because zeros may map to non-zero values."""
        mins = constant_array(self.minimum)
        maxs = constant_array(self.maximum)
        scaled = F.transform(
            vector_to_array(F.col(column)),
            lambda value, i: rescale(value, mins[i], maxs[i]),
        )
        metadata = width_metadata(len(self.minimum))
        return df.withColumn(output, array_to_vector(scaled)).withMetadata(
            output, metadata
        )


@dataclass(frozen=True)
class MaxAbsScale(Storable):
    """Scales each feature to [-1, 1] without centering it, which preserves sparsity."""

    largest: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> "MaxAbsScale":
        """Compute the maximum absolute value of each feature."""
        bounds = MinMaxScale.fit(df, column)
        return cls(tuple(np.maximum(np.abs(bounds.minimum), np.abs(bounds.maximum))))

    def transform(self, df: DataFrame, column: str, output: str) -> DataFrame:
        """Add the scaled vectors. Features that were all zero during fitting are left unchanged."""
        divisors = constant_array([max_abs or 1.0 for max_abs in self.largest])
        scaled = map_entries(column, lambda i, value: value / divisors[i])
        return df.withColumn(output, scaled).withMetadata(
            output, width_metadata(len(self.largest))
        )
