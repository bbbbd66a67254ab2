"""Read CSV files as DataFrames or register them as catalog tables.

``header`` is always required: the wrong value silently drops the first record of every file or
reads the header as data.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)


def read_inferred(
    spark: SparkSession, path: str, *, header: bool, keep_as_text: Collection[str] = ()
) -> DataFrame:
    """Read CSV files, inferring the schema from all records.

    Columns in ``keep_as_text`` are always read as strings, preserving values such as ``007``.
    Numeric columns are int, bigint or double. By default, Spark would infer decimal for some
    values in scientific notation.
    """

    def resolve_type(field: StructField) -> DataType:
        if field.name in keep_as_text:
            return StringType()
        return (
            DoubleType() if isinstance(field.dataType, DecimalType) else field.dataType
        )

    inferred_df = spark.read.csv(path, header=header, inferSchema=True)
    fields = [
        StructField(field.name, resolve_type(field)) for field in inferred_df.schema
    ]
    if fields == inferred_df.schema.fields:
        return inferred_df
    return spark.read.csv(path, header=header, schema=StructType(fields))


def register_table(
    spark: SparkSession, name: str, path: str, schema_ddl: str, *, header: bool
) -> DataFrame:
    """Register CSV files as the external table ``name`` and return it as a DataFrame.

    An existing external table with that name is replaced without deleting its files. A managed
    table is rejected, since dropping it would delete its data. Fields that cannot be parsed as
    their type in ``schema_ddl`` are read as null; the rest of the record is kept.
    """
    catalog = spark.catalog
    if catalog.tableExists(name):
        kind = catalog.getTable(name).tableType
        if kind != "EXTERNAL":
            raise ValueError(
                f"{name} is of type {kind}; only an external table can be replaced."
            )
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})
    schema = StructType.fromDDL(schema_ddl)
    catalog.createTable(
        name, path, "csv", schema, header=str(header).lower(), mode="PERMISSIVE"
    )
    return spark.table(name)
