"""Jobs that clean, split, impute and bucketize sensor readings."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.functions import numeric
from featureloom.jobs.base import job, log
from featureloom.operators import prepare
from featureloom.operators.features.discretize import QuantileBuckets
from featureloom.operators.features.impute import Imputer
from featureloom.operators.split import assign_split, split_sizes
from featureloom.sources.tables import TABLE_COLUMNS, read_table

SUM_AND_PRODUCT = (
    "SELECT reading_id, v1, v2, v1 + v2 AS v3, v1 * v2 AS v4 FROM __THIS__"
)

# Watts per square metre. At night a sensor reads a little above or below zero.
DAYLIGHT_THRESHOLD = 0.5
POWER_SPLITS = (-math.inf, -0.5, 0.0, 0.5, math.inf)

_IMPUTED_COLUMNS = (
    "reading_id bigint, temperature double, solarpower double, out_temperature double, "
    "out_solarpower double"
)


def _read_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


@job("vector_id bigint, width int, label double")
def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each vector's label and declared width without reading its entries."""
    vectors = read_table(spark, data_dir, "feature_vectors")
    return vectors.select("vector_id", F.col("features.width").alias("width"), "label")


@job("reading_id bigint, feature double, label double")
def select_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alias temperature as ``feature`` and power as ``label`` for model input."""
    readings = _read_sensor_readings(spark, data_dir)
    return readings.selectExpr(
        "reading_id", "temperature AS feature", "solarpower AS label"
    )


@job(TABLE_COLUMNS["sensor_readings"])
def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop readings with a null or NaN in any column."""
    return prepare.drop_missing(_read_sensor_readings(spark, data_dir))


@job(
    "reading_id bigint, v1 double, v2 double, v3 double, v4 double",
    options_decide_columns=True,
)
def sql_transform(
    spark: SparkSession, data_dir: str, statement: str = SUM_AND_PRODUCT
) -> DataFrame:
    """Derive features from temperature (v1) and power (v2); the SQL defines the output schema."""
    readings = _read_sensor_readings(spark, data_dir).selectExpr(
        "*", "temperature AS v1", "solarpower AS v2"
    )
    return prepare.sql_transform(readings, statement)


@job("reading_id bigint, station_id bigint, split string")
def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign readings to a 70/30 train/test split and log the row count of each split."""
    readings = assign_split(_read_sensor_readings(spark, data_dir), "reading_id")
    log.info("Rows per split: %s.", dict(split_sizes(readings).collect()))
    return readings


@job("split string, n_rows bigint")
def split_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings in the train and test splits."""
    return split_sizes(
        assign_split(_read_sensor_readings(spark, data_dir), "reading_id")
    )


@job(_IMPUTED_COLUMNS)
def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing temperature and power with the column mean."""
    return _impute(_read_sensor_readings(spark, data_dir), "mean")


@job(_IMPUTED_COLUMNS)
def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing temperature and power with the column median (robust to sensor faults)."""
    return _impute(_read_sensor_readings(spark, data_dir), "median")


def _impute(readings: DataFrame, strategy: str) -> DataFrame:
    columns = ["temperature", "solarpower"]
    imputer = Imputer.fit(readings, columns, strategy)
    return imputer.transform(readings, [f"out_{name}" for name in columns])


@job("reading_id bigint, solarpower double, binarized double")
def binarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings whose power exceeds the daylight threshold."""
    is_daylight = numeric.binarize("solarpower", DAYLIGHT_THRESHOLD)
    return _read_sensor_readings(spark, data_dir).withColumn("binarized", is_daylight)


@job("reading_id bigint, solarpower double, bucket int")
def bucketize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin power into four buckets around zero, with a fifth bucket for NaN."""
    bucket = numeric.bucketize("solarpower", POWER_SPLITS)
    return _read_sensor_readings(spark, data_dir).withColumn("bucket", bucket)


@job(
    "reading_id bigint, temperature double, edge_low double, edge_high double, bucket int"
)
def quantile_discretize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretize temperature into three quantile buckets."""
    readings = _read_sensor_readings(spark, data_dir)
    discretizer = QuantileBuckets.fit(readings, "temperature", n_buckets=3)
    edge_low, edge_high = discretizer.edges or (None, None)
    return discretizer.transform(readings, "temperature", "bucket").withColumns(
        {"edge_low": F.lit(edge_low), "edge_high": F.lit(edge_high)}
    )
