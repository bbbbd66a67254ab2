"""Feature hashing: a feature's index is the MurmurHash3 of its name modulo the vector width.

Hashing requires no vocabulary, fitting or shuffle, and unseen values need no special handling.
Values of colliding features are summed.
"""

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.functions.numeric import finite_or_null

DEFAULT_WIDTH = 2**18


def hash_tokens(
    df: DataFrame, column: str, output: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Hash a non-null array of tokens into a sparse term-frequency vector."""
    return HashingTF(inputCol=column, outputCol=output, numFeatures=width).transform(df)


def hash_columns(
    df: DataFrame,
    columns: Sequence[str],
    output: str = "features",
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Hash numeric, boolean and string columns into one sparse vector.

    Numeric columns are hashed by name and contribute their value. Boolean and string columns are
    hashed as ``column=value`` and contribute 1. Nulls, NaN and infinities are ignored.
    """
    float_cols = [
        name
        for name, dtype in df.dtypes
        if name in columns and dtype in ("float", "double")
    ]
    finite_df = df.withColumn("_numbers", F.struct(*float_cols)).withColumns(
        {name: finite_or_null(name) for name in float_cols}
    )
    hasher = FeatureHasher(inputCols=list(columns), outputCol=output, numFeatures=width)
    original_cols = {name: F.col("_numbers")[name] for name in float_cols}
    return hasher.transform(finite_df).withColumns(original_cols).drop("_numbers")
