"""Input loaders, validity filters and constants shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.functions.numeric import is_binary
from featureloom.functions.vectors import (
    dense_array,
    dense_vector,
    is_finite_array,
    is_valid_vector,
)
from featureloom.operators.prepare import keep_finite
from featureloom.plans.partitions import spread
from featureloom.sources.tables import read_table

SENSOR_FEATURES = ("temperature", "solarpower", "rawdata", "pk")
HASHED_IMPRESSION_COLUMNS = ("bid", "logged_in", "placement", "publisher")
VECTOR_PARTS = ("features.width", "features.slots", "features.vals")

VECTOR_WIDTH = 12
POINT_WIDTH = 8
USER_FEATURE_WIDTH = 3
EMBEDDING_WIDTH = 3
N_COMPONENTS = 3
MAX_POINT_DISTANCE = 1.5

# Regularization strengths for the OLS and ridge models of solar power.
OLS_AND_RIDGE_REG_PARAMS = (0.0, 100.0)

# An L2 penalty for classifiers that is just enough to keep the weights of rare features finite.
WEAK_REG_PARAM = 0.001

# A term that appears in only one document does not generalize to others.
MIN_DOC_FREQUENCY = 2


def load_finite_readings(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Load sensor readings with finite values in all of ``columns``."""
    return keep_finite(read_table(spark, data_dir, "sensor_readings"), columns)


def load_labelled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sensor readings with a non-null ``time_of_day`` and finite features."""
    return load_finite_readings(spark, data_dir, SENSOR_FEATURES).filter(
        F.isnotnull("time_of_day")
    )


def load_labelled_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load impressions with a binary ``clicked`` label."""
    return read_table(spark, data_dir, "impressions").filter(is_binary("clicked"))


def texts(spark: SparkSession, data_dir: str, table: str = "text_samples") -> DataFrame:
    """Load rows with non-null ``text``, partitioned to use all cores."""
    return spread(read_table(spark, data_dir, table).filter(F.isnotnull("text")))


def load_valid_vector_parts(
    spark: SparkSession, data_dir: str, width: int | None = None
) -> DataFrame:
    """Load ``feature_vectors`` rows that hold a valid vector, optionally filtered by ``width``."""
    vectors = read_table(spark, data_dir, "feature_vectors")
    if width is not None:
        vectors = vectors.filter(F.col("features.width") == width)
    return vectors.filter(is_valid_vector(*VECTOR_PARTS))


def load_feature_arrays(
    spark: SparkSession, data_dir: str, width: int | None = None
) -> DataFrame:
    """Load valid ``feature_vectors`` rows with ``features`` as a dense array."""
    vector_parts = load_valid_vector_parts(spark, data_dir, width)
    return vector_parts.withColumn("features", dense_array(*VECTOR_PARTS))


def load_dense_vectors(
    spark: SparkSession, data_dir: str, width: int | None = None
) -> DataFrame:
    """Load valid ``feature_vectors`` rows with ``features`` as a dense vector."""
    return load_feature_arrays(spark, data_dir, width).withColumn(
        "features", dense_vector("features")
    )


def filter_valid_points(points: DataFrame) -> DataFrame:
    """Keep points with exactly ``POINT_WIDTH`` coordinates, all finite."""
    return points.filter(is_finite_array("features", POINT_WIDTH))
