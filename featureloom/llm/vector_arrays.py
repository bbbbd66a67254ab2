"""Validation of embedding columns and their conversion to NumPy matrices within a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from featureloom.functions.numeric import is_finite


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and contains no null, NaN or infinite values."""
    return F.coalesce(F.forall(vector, is_finite), F.lit(False))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as the rows of a matrix, zero-padding the shorter ones."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise dot products of rows, treating the narrower matrix as zero-padded."""
    width = min(left.shape[1], right.shape[1])
    return left[:, :width] @ right[:, :width].T
