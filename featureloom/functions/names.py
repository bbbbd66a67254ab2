"""Helpers for column references and literals in expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert to a Column, treating strings as column names like Spark's built-in functions."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name so that spaces, dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def double_literal_sql(value: float) -> str:
    """Format a value as a SQL double literal without losing precision."""
    return f"CAST('{float(value)!r}' AS DOUBLE)"
