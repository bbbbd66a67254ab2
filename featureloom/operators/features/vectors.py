"""Row-wise transforms of ``pyspark.ml`` vector columns. None of them requires a shuffle."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml import feature
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.geometry import Point
from featureloom.functions.vectors import sparse_vector, vector_entries, vector_width


def is_vector(df: DataFrame, column: str) -> bool:
    """Return whether a column contains ``pyspark.ml`` vectors rather than arrays."""
    return isinstance(df.schema[column].dataType, VectorUDT)


def as_array(df: DataFrame, column: str) -> Column:
    """Convert a vector or array column of ``df`` to an array of doubles."""
    if is_vector(df, column):
        return vector_to_array(df[column])
    return df[column].cast("array<double>")


def width_metadata(width: int) -> dict:
    """Build the column metadata that declares a vector's width to ``pyspark.ml``."""
    return {"ml_attr": {"num_attrs": width}}


def declared_width(df: DataFrame, column: str) -> int | None:
    """Return the width from a vector column's metadata, or ``None`` if it is not set."""
    return df.schema[column].metadata.get("ml_attr", {}).get("num_attrs")


def filter_by_width(df: DataFrame, column: str, width: int) -> DataFrame:
    """Keep rows whose vector has exactly ``width`` elements and set the width metadata.

    Array columns are validated and then converted to vectors. Arrays containing null or NaN are
    filtered out.
    """
    if is_vector(df, column):
        filtered_df = df.filter(vector_width(column) == width)
    else:
        is_valid = (F.array_size(column) == width) & ~F.array_contains(column, math.nan)
        filtered_df = df.filter(is_valid).withColumn(
            column, array_to_vector(F.col(column))
        )
    return filtered_df.withMetadata(column, width_metadata(width))


def assemble(
    df: DataFrame, columns: Sequence[str], output: str = "features"
) -> DataFrame:
    """Concatenate numeric and vector columns, in order. A null or NaN number fails the query.

    The output metadata records only the total width. ``VectorAssembler`` adds a schema attribute
    for every declared input element but concatenates vectors by their actual widths, so each input
    is declared with width 1 to keep the schema small.
    """
    widths = {name: _width(df, name) for name in columns if is_vector(df, name)}
    aliases = {name: f"_part_{i}" for i, name in enumerate(widths)}
    aliased_df = df.select(
        "*",
        *(
            df[name].alias(alias, metadata=width_metadata(1))
            for name, alias in aliases.items()
        ),
    )
    inputs = [aliases.get(name, name) for name in columns]
    assembled_df = feature.VectorAssembler(
        inputCols=inputs, outputCol=output
    ).transform(aliased_df)
    total_width = sum(widths.get(name, 1) for name in columns)
    return assembled_df.withMetadata(output, width_metadata(total_width)).drop(
        *aliases.values()
    )


def interact(df: DataFrame, columns: Sequence[str], output: str) -> DataFrame:
    """Add an interaction vector: the flattened outer product of numeric or vector columns.

    The last column's index varies fastest.
    """
    total_width = 1
    entries = F.array(_entry(F.lit(0), F.lit(1.0)))
    for name in columns:
        if is_vector(df, name):
            width = _width(df, name)
            factor = vector_entries(df[name])
        else:
            width = 1
            factor = F.array(_entry(F.lit(0), df[name].cast("double")))
        total_width = total_width * width
        entries = _flat_outer_product(entries, factor, width)
    product = sparse_vector(F.lit(total_width), entries["slot"], entries["value"])
    return df.withColumn(output, product).withMetadata(
        output, width_metadata(total_width)
    )


def _flat_outer_product(entries: Column, factor: Column, width: int) -> Column:
    def multiply_by_factor(left: Column) -> Column:
        return F.transform(
            factor,
            lambda right: _entry(
                left.slot * width + right.slot, left.value * right.value
            ),
        )

    return F.flatten(F.transform(entries, multiply_by_factor))


def _entry(index: Column, value: Column) -> Column:
    return F.struct(index.alias("slot"), value.alias("value"))


def _width(df: DataFrame, column: str) -> int:
    """Return a vector column's width from metadata, falling back to its first non-null vector."""
    width = declared_width(df, column)
    if width is None:
        (width,) = df.filter(df[column].isNotNull()).select(
            vector_width(df[column])
        ).first() or (0,)
    return width


def slice_vectors(
    df: DataFrame, column: str, output: str, indices: Sequence[int]
) -> DataFrame:
    """Select the elements at ``indices`` from each vector, in the order given."""
    slicer = feature.VectorSlicer(
        inputCol=column, outputCol=output, indices=list(indices)
    )
    return slicer.transform(df)


def normalize(df: DataFrame, column: str, output: str, p: float = 2.0) -> DataFrame:
    """Divide each vector by its p-norm (``math.inf`` for max norm). Zero vectors are unchanged."""
    if not 1 <= p <= math.inf:
        raise ValueError(f"p must be at least 1, got {p}.")
    return feature.Normalizer(inputCol=column, outputCol=output, p=p).transform(df)


def elementwise_product(
    df: DataFrame, column: str, output: str, weights: Sequence[float]
) -> DataFrame:
    """Multiply each vector element-wise by constant ``weights`` of the same width."""
    transformer = feature.ElementwiseProduct(
        inputCol=column, outputCol=output, scalingVec=Vectors.dense(weights)
    )
    return transformer.transform(df)


def polynomial_expand(
    df: DataFrame, column: str, output: str, degree: int
) -> DataFrame:
    """Add polynomial features of degree 1 to ``degree``, ordered first by the last element's power.

    For example, ``(x, y)`` at degree 2 expands to x, x^2, y, xy, y^2. A width of n grows to
    C(n + degree, degree) - 1, so slice wide vectors first.
    """
    expansion = feature.PolynomialExpansion(
        inputCol=column, outputCol=output, degree=degree
    )
    return expansion.transform(df)


def cosine_transform(
    df: DataFrame, column: str, output: str, inverse: bool = False
) -> DataFrame:
    """Apply the orthonormal DCT-II or its inverse to each vector. Widths may vary between rows."""
    return feature.DCT(inputCol=column, outputCol=output, inverse=inverse).transform(df)


def with_dot_products(
    df: DataFrame, column: str, weights: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Add one column per entry in ``weights``, containing its dot product with the row's vector."""
    point = Point("_entry", width=len(next(iter(weights.values()))))
    return (
        df.withColumn("_entries", as_array(df, column))
        .withColumns(point.unpack("_entries"))
        .withColumns({output: point.dot(values) for output, values in weights.items()})
        .drop("_entries", *point.columns)
    )
