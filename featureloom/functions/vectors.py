"""Expressions that build and read ``pyspark.ml`` vectors and arrays of doubles.

A vector column may mix dense and sparse rows. Sparse rows are only densified where the function
name says so, so the cost of very wide hashed vectors scales with their stored entries.
"""

import json
import math
from collections.abc import Callable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from featureloom.functions.names import ColumnOrName, as_column

# Up to this width, all possible one-hot vectors are precomputed and looked up by index.
_MAX_PREBUILT_WIDTH = 256


def all_finite(values: ColumnOrName) -> Column:
    """Check that an array has no null, NaN or infinite elements.

    ``array_contains`` returns null when there is no match and the array contains a null.
    """
    has_nan, has_inf, has_neg_inf = (
        F.array_contains(values, x) for x in (math.nan, math.inf, -math.inf)
    )
    return ~(has_nan | has_inf | has_neg_inf)


def is_finite_array(values: ColumnOrName, width: int) -> Column:
    """Check that an array has exactly ``width`` elements, all finite."""
    return (F.array_size(values) == width) & all_finite(values)


def is_valid_vector(
    width: ColumnOrName, indices: ColumnOrName, values: ColumnOrName
) -> Column:
    """Check that ``make_vector`` would build a vector with finite values and positive width.

    Dense vectors have null ``indices`` and ``width`` values. Sparse vectors have one value per
    index, and the indices must be strictly increasing and in bounds.
    """
    width = as_column(width)
    indices = as_column(indices)
    is_increasing = indices == F.sort_array(F.array_distinct(indices))
    in_range = (F.array_size(indices) == 0) | (
        (F.get(indices, 0) >= 0) & (F.array_max(indices) < width)
    )
    n_expected = F.coalesce(F.array_size(indices), width)
    return (
        (width >= 1)
        & (F.array_size(values) == n_expected)
        & all_finite(values)
        & (indices.isNull() | (is_increasing & in_range))
    )


def make_vector(
    width: ColumnOrName, indices: ColumnOrName, values: ColumnOrName
) -> Column:
    """Build a dense vector if ``indices`` is null, otherwise a sparse vector."""
    sparse = sparse_vector(width, indices, values)
    return F.when(F.isnull(indices), dense_vector(values)).otherwise(sparse)


def dense_vector(values: ColumnOrName) -> Column:
    """Build a dense vector, or return null if the array is null or contains null or NaN."""
    return F.when(
        ~F.array_contains(values, math.nan), array_to_vector(as_column(values))
    )


def sparse_vector(
    width: ColumnOrName, indices: ColumnOrName, values: ColumnOrName
) -> Column:
    """A sparse vector from strictly rising ``slots`` and their ``values``.

    Spark has no expression that builds one, but its JSON reader does, without a Python worker.
    """
    fields = F.struct(
        F.lit(0).alias("type"),
        as_column(width).alias("size"),
        as_column(indices).alias("indices"),
        as_column(values).alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(F.to_json(F.struct(fields.alias("vector"))), schema)["vector"]


def indicator_vector(index: ColumnOrName, width: int) -> Column:
    """One-hot encode ``index`` as a sparse vector; all zeros if it is null or out of range."""
    index = as_column(index)
    in_range = index.between(0, width - 1)
    if width <= _MAX_PREBUILT_WIDTH:
        vectors = [{"indices": [i], "values": [1.0]} for i in range(width)]
        vectors.append({"indices": [], "values": []})
        lookup_json = json.dumps(
            [{"type": 0, "size": width, **fields} for fields in vectors]
        )
        lookup_index = F.when(in_range, index).otherwise(width).cast("int")
        return F.get(
            F.from_json(F.lit(lookup_json), ArrayType(VectorUDT())), lookup_index
        )
    indices = F.when(in_range, F.array(index.cast("int"))).otherwise(F.array())
    return sparse_vector(
        F.lit(width), indices, F.array_repeat(F.lit(1.0), F.array_size(indices))
    )


def constant_array(values: Sequence[float]) -> Column:
    """Build a constant array of doubles, serialized as one JSON literal to support large arrays."""
    return F.from_json(
        F.lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def dense_array(
    width: ColumnOrName, indices: ColumnOrName, values: ColumnOrName
) -> Column:
    """Convert the fields of a dense or sparse vector to a dense array of length ``width``."""
    indices, values = as_column(indices), as_column(values)

    def zeros_before(index: Column, position: Column) -> Column:
        return F.array_repeat(
            F.lit(0.0), index - F.coalesce(F.get(indices, position - 1) + 1, F.lit(0))
        )

    segments = F.transform(
        indices,
        lambda index, i: F.array_append(zeros_before(index, i), F.get(values, i)),
    )
    densified = F.concat(
        F.flatten(segments), zeros_before(as_column(width), F.array_size(indices))
    )
    return F.when(indices.isNull(), values).otherwise(densified)


def vector_element_from_parts(
    width: ColumnOrName, indices: ColumnOrName, values: ColumnOrName, index: int
) -> Column:
    """Like ``vector_element``, but read dense or sparse fields without building the vector."""
    position = (F.array_position(indices, index) - 1).cast("int")
    return F.when(F.isnull(indices), F.get(values, index)).when(
        as_column(width) > index, F.coalesce(F.get(values, position), F.lit(0.0))
    )


def vector_width(vector: ColumnOrName) -> Column:
    """Return the number of dimensions of a vector."""
    fields = F.unwrap_udt(vector)
    return F.coalesce(fields["size"], F.array_size(fields["values"]))


def vector_element(vector: ColumnOrName, index: int) -> Column:
    """Return the element at the zero-based ``index``, or null if the vector is too short."""
    fields = F.unwrap_udt(vector)
    return vector_element_from_parts(
        fields["size"], fields["indices"], fields["values"], index
    )


def vector_entries(vector: ColumnOrName) -> Column:
    """Return a vector's stored entries as an array of ``(slot, value)``, for use with ``inline``.

    Dense vectors yield every index; sparse vectors yield only their active indices.
    """
    fields = F.unwrap_udt(vector)
    n_values = F.array_size(fields["values"])
    dense_indices = F.slice(F.sequence(F.lit(0), n_values), 1, n_values)
    indices = F.coalesce(fields["indices"], dense_indices)
    return F.arrays_zip(indices.alias("slot"), fields["values"].alias("value"))


def map_entries(
    vector: ColumnOrName, func: Callable[[Column, Column], Column]
) -> Column:
    """Replace each stored entry with ``func(index, value)``; sparse vectors stay sparse."""
    fields = F.unwrap_udt(vector)
    values = F.transform(vector_entries(vector), lambda e: func(e["slot"], e["value"]))
    sparse = sparse_vector(fields["size"], fields["indices"], values)
    return F.when(fields["type"] == 0, sparse).when(
        fields["type"] == 1, array_to_vector(values)
    )


def nonzero_slots(vector: ColumnOrName) -> Column:
    """Return the indices of a vector's nonzero elements, i.e. its set representation."""
    return F.filter(vector_entries(vector), lambda entry: entry["value"] != 0)["slot"]
