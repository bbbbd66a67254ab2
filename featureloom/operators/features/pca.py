"""Principal component analysis."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.errors import NotEnoughRows
from featureloom.operators.features.vectors import width_metadata, with_dot_products
from featureloom.operators.stats.moments import vector_moments
from featureloom.operators.storable import Storable
from featureloom.plans.storage import local_frame

# Treat loadings this close in magnitude as tied, to allow for floating-point error.
_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True, eq=False)
class PrincipalComponents(Storable):
    """A fitted PCA model with one component per row of ``components``, by descending variance."""

    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, df: DataFrame, column: str, width: int, k: int
    ) -> "PrincipalComponents":
        """Compute a vector or array column's covariance matrix in one pass and eigendecompose it.

        For reproducibility, each component's sign is chosen so that its largest-magnitude loading
        is positive.
        """
        if not 1 <= k <= width:
            raise ValueError(f"k must lie between 1 and the width {width}, got {k}.")
        moments = vector_moments(df, column, width)
        if moments.n_rows < 2:
            raise NotEnoughRows("Principal components need at least two vectors.")
        eigenvalues, eigenvectors = np.linalg.eigh(moments.covariance)
        components = eigenvectors.T[::-1][:k]
        abs_vals = np.abs(components)
        max_idx = np.argmax(
            abs_vals >= abs_vals.max(axis=1, keepdims=True) - _TIE_TOLERANCE, axis=1
        )
        signs = np.sign(components[np.arange(k), max_idx])
        variances = np.maximum(eigenvalues[::-1][:k], 0.0)
        return cls(
            components * signs[:, None], variances, float(np.trace(moments.covariance))
        )

    def transform(self, df: DataFrame, column: str, output: str) -> DataFrame:
        """Project each vector onto the principal components, without mean-centering it first."""
        weights = {
            f"_along_{i}": component for i, component in enumerate(self.components)
        }
        vector = array_to_vector(F.array(*weights))
        projection = vector.alias(output, metadata=width_metadata(len(weights)))
        return (
            with_dot_products(df, column, weights)
            .withColumn(output, projection)
            .drop(*weights)
        )

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return each component's feature loadings and explained variance ratio."""
        if self.total_variance == 0:
            raise NotEnoughRows(
                "All vectors are equal, so there is no variance to explain."
            )
        variance_ratios = self.variances / self.total_variance
        rows = (
            (component_idx + 1, feature_idx, loading, variance_ratios[component_idx])
            for (component_idx, feature_idx), loading in np.ndenumerate(self.components)
        )
        schema = "component int, slot int, loading double, explained_share double"
        return local_frame(spark, rows, schema)
