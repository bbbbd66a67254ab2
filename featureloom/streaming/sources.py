"""Streaming file sources for CSV and Parquet directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader


def read_csv_stream(
    spark: SparkSession,
    path: str,
    schema_ddl: str,
    *,
    header: bool,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream CSV files from a directory using ``schema_ddl``.

    Adds ``source_file`` to each record and sets ``malformed_line`` if the record does not match
    the schema. Fields that cannot be parsed are null; the rest of the record is kept.
    """
    schema = StructType.fromDDL(schema_ddl).add("malformed_line", "string")
    stream_df = _create_stream_reader(spark, schema, batch_bytes).csv(
        path,
        header=header,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord="malformed_line",
    )
    return stream_df.withColumn("source_file", F.col("_metadata.file_path"))


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory."""
    return _create_stream_reader(spark, schema, batch_bytes).parquet(path)


def _create_stream_reader(
    spark: SparkSession, schema: StructType | str, batch_bytes: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
