"""Cleaning and reshaping of raw tables."""

from collections import Counter
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.functions.names import quoted
from featureloom.functions.numeric import is_finite

INPUT_TABLE = "__THIS__"


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with null or NaN in any of ``columns`` (all columns by default)."""
    return df.dropna(
        subset=[quoted(name) for name in (df.columns if columns is None else columns)]
    )


def drop_nulls(df: DataFrame) -> DataFrame:
    """Drop rows with null in any column. Unlike ``drop_missing``, this keeps NaN values."""
    return df.filter(reduce(and_, (F.isnotnull(quoted(name)) for name in df.columns)))


def keep_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows in which all of ``columns`` hold finite numbers."""
    return df.filter(reduce(and_, map(is_finite, columns), F.lit(True)))


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Replace each space in a column name with an underscore.

    Raises ``ValueError`` if the resulting names collide. As in Spark, names are case-insensitive.
    """
    new_names = [name.replace(" ", "_") for name in df.columns]
    name_counts = Counter(name.lower() for name in new_names)
    collisions = [
        old for old, new in zip(df.columns, new_names) if name_counts[new.lower()] > 1
    ]
    if collisions:
        raise ValueError(
            f"These column names collide once spaces are replaced: {collisions}."
        )
    return df.toDF(*new_names)


def describe_columns(df: DataFrame) -> DataFrame:
    """Return ``pos``, ``column_name``, ``data_type``, ``n_filled`` and ``n_null`` per column."""
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count(quoted(name)).alias("n_filled"),
            F.count_if(F.isnull(quoted(name))).alias("n_null"),
        )
        for name, data_type in df.dtypes
    )
    stats_df = df.agg(F.array(*column_stats).alias("columns"))
    return stats_df.select(F.posexplode("columns")).select("pos", "col.*")


def sql_transform(df: DataFrame, statement: str) -> DataFrame:
    """Run a SQL query that uses ``__THIS__`` as a placeholder for ``df``."""
    if INPUT_TABLE not in statement:
        raise ValueError(f"The statement must name its input table as {INPUT_TABLE}.")
    return SQLTransformer(statement=statement).transform(df)


def check_label_leakage(label: str, features: Sequence[str]) -> None:
    """Raise ``ValueError`` if the label is also a feature, which would cause label leakage."""
    if label.lower() in (feature.lower() for feature in features):
        raise ValueError(f"The label {label} must not also be a feature.")
