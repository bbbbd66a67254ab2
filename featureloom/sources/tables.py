"""Schemas and readers for the Parquet input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

_LINE_COLUMNS = "file_id bigint, line_no bigint, raw_line string"
_POINT_COLUMNS = "point_id bigint, features array<double>"
_SET_COLUMNS = "set_id bigint, members array<int>"

TABLE_COLUMNS = {
    "sensor_readings": (
        "reading_id bigint, station_id bigint, measured_at timestamp_ntz, "
        "received_at timestamp_ntz, sensor_model string, temperature double, solarpower double, "
        "rawdata double, time_of_day string, pk double"
    ),
    "sensor_csv_lines": _LINE_COLUMNS,
    "solar_csv_lines": _LINE_COLUMNS,
    "text_samples": "sample_id bigint, text string, label double, lang string",
    "documents": "doc_id bigint, text string, lang string",
    "stop_words": "word string, lang string",
    "impressions": (
        "impression_id bigint, country string, hour_of_day bigint, mobile double, "
        "user_features array<double>, bid double, logged_in boolean, placement string, "
        "publisher string, signals array<double>, clicked double"
    ),
    "feature_vectors": (
        "vector_id bigint, features struct<width: int, slots: array<int>, vals: array<double>>, "
        "label double"
    ),
    "points_a": _POINT_COLUMNS,
    "points_b": _POINT_COLUMNS,
    "sets_a": _SET_COLUMNS,
    "sets_b": _SET_COLUMNS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_COLUMNS[name]).parquet(table_path(data_dir, name))
