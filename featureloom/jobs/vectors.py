"""Jobs that build, reshape, scale and transform feature vectors.

Output vectors are flattened into rows or numbered columns so that any tool can read them.
"""

import math
from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.functions import vectors as vector_functions
from featureloom.functions.vectors import (
    all_finite,
    dense_vector,
    is_finite_array,
    vector_entries,
    vector_width,
)
from featureloom.jobs import inputs
from featureloom.jobs.base import job
from featureloom.jobs.inputs import (
    SENSOR_FEATURES,
    USER_FEATURE_WIDTH,
    VECTOR_PARTS,
    VECTOR_WIDTH,
)
from featureloom.operators.features import vectors
from featureloom.operators.features.scale import MaxAbsScale, MinMaxScale
from featureloom.operators.prepare import drop_missing
from featureloom.sources.tables import read_table

HOURS_PER_DAY = 24


def _explode_vector(vector_col: str, output_col: str = "value") -> Column:
    """Explode a vector into one row per element, including zeros."""
    return F.posexplode(vector_to_array(F.col(vector_col))).alias("slot", output_col)


def _add_entry_columns(
    df: DataFrame, vector_col: str, prefix: str, width: int
) -> DataFrame:
    """Add the elements of a small vector as columns ``<prefix>0``, ``<prefix>1`` and so on."""
    entries = df.withColumn("entries", vector_to_array(F.col(vector_col)))
    return entries.withColumns(
        {f"{prefix}{i}": F.col("entries")[i] for i in range(width)}
    )


def _load_mixed_vectors(
    spark: SparkSession, data_dir: str, min_width: int = 1
) -> DataFrame:
    """Load the valid ``feature_vectors``, preserving their dense or sparse representation."""
    parts = inputs.load_valid_vector_parts(spark, data_dir).filter(
        F.col("features.width") >= min_width
    )
    return parts.withColumn("features", vector_functions.make_vector(*VECTOR_PARTS))


@job("vector_id bigint, width int, slot int, value double")
def make_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a column of dense and sparse vectors from raw parts and return the non-zero entries."""
    features = _load_mixed_vectors(spark, data_dir).withColumn(
        "width", vector_width("features")
    )
    entries = features.select(
        "vector_id", "width", F.inline(vector_entries("features"))
    )
    return entries.filter("value != 0")


@job("vector_id bigint, value double", options_decide_columns=True)
def vector_slice(
    spark: SparkSession, data_dir: str, slots: Sequence[int] = (1,)
) -> DataFrame:
    """Select the given indices from each vector, skipping vectors that are too short.

    A single index produces a ``value`` column; multiple indices produce ``value_<slot>`` columns.
    """
    features = _load_mixed_vectors(spark, data_dir, min_width=max(slots) + 1)
    sliced = vectors.slice_vectors(features, "features", "sliced", slots)
    output_cols = [f"value_{slot}" for slot in slots] if len(slots) > 1 else ["value"]
    entries = vector_to_array(F.col("sliced"))
    return sliced.select(
        "vector_id", *(entries[i].alias(name) for i, name in enumerate(output_cols))
    )


@job("vector_id bigint, value double")
def vector_element(spark: SparkSession, data_dir: str, slot: int = 0) -> DataFrame:
    """Extract one element of each vector as a scalar."""
    value = vector_functions.vector_element_from_parts(*VECTOR_PARTS, slot)
    return inputs.load_valid_vector_parts(spark, data_dir).withColumn("value", value)


@job("vector_id bigint, slot int, l1_value double, linf_value double")
def normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each vector to unit L1 norm and, separately, to unit L-infinity norm."""
    normalized = vectors.normalize(
        inputs.load_dense_vectors(spark, data_dir), "features", "l1", p=1.0
    )
    normalized = vectors.normalize(normalized, "features", "linf", p=math.inf)
    entries = normalized.withColumn("linf", vector_to_array(F.col("linf"))).select(
        "vector_id", "linf", _explode_vector("l1", "l1_value")
    )
    return entries.withColumn("linf_value", F.get("linf", "slot"))


@job("vector_id bigint, slot int, coefficient double")
def dct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the orthonormal discrete cosine transform (DCT) of each vector."""
    features = inputs.load_dense_vectors(spark, data_dir)
    spectra = vectors.cosine_transform(features, "features", "spectrum")
    return spectra.select("vector_id", _explode_vector("spectrum", "coefficient"))


@job("vector_id bigint, slot int, scaled double")
def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale each feature to [0, 1] with min-max scaling."""
    features = inputs.load_dense_vectors(spark, data_dir, VECTOR_WIDTH)
    scaled = MinMaxScale.fit(features, "features").transform(
        features, "features", "features"
    )
    return scaled.select("vector_id", _explode_vector("features", "scaled"))


@job("vector_id bigint, slot int, scaled double")
def max_abs_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale each feature to [-1, 1] with max-abs scaling and return the non-zero entries."""
    features = inputs.load_dense_vectors(spark, data_dir, VECTOR_WIDTH)
    scaled = MaxAbsScale.fit(features, "features").transform(
        features, "features", "features"
    )
    return scaled.select("vector_id", _explode_vector("features", "scaled")).filter(
        "scaled != 0"
    )


def _load_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load impressions with complete, finite ``user_features``, converted to a dense vector."""
    impressions = read_table(spark, data_dir, "impressions")
    valid_impressions = impressions.filter(
        is_finite_array("user_features", USER_FEATURE_WIDTH)
    )
    return valid_impressions.withColumn("user_features", dense_vector("user_features"))


@job("impression_id bigint, v0 double, v1 double, v2 double")
def elementwise_product(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = (0.0, 1.0, 2.0)
) -> DataFrame:
    """Multiply each impression's user features element-wise by a weight vector."""
    user_vectors = _load_user_vectors(spark, data_dir)
    weighted = vectors.elementwise_product(
        user_vectors, "user_features", "weighted", weights
    )
    return _add_entry_columns(weighted, "weighted", "v", USER_FEATURE_WIDTH)


@job("impression_id bigint, slot int, value double")
def polynomial_expand(spark: SparkSession, data_dir: str, degree: int = 3) -> DataFrame:
    """Expand each impression's user features into polynomial terms to model non-linear effects."""
    user_vectors = _load_user_vectors(spark, data_dir)
    expanded = vectors.polynomial_expand(
        user_vectors, "user_features", "products", degree
    )
    return expanded.select("impression_id", _explode_vector("products"))


def assemble_impressions(impressions: DataFrame) -> DataFrame:
    """Assemble hour, device and user features into ``features``, dropping incomplete rows."""
    filtered = vectors.filter_by_width(impressions, "user_features", USER_FEATURE_WIDTH)
    complete_rows = drop_missing(filtered, ["hour_of_day", "mobile"])
    return vectors.assemble(complete_rows, ["hour_of_day", "mobile", "user_features"])


@job("impression_id bigint, v0 double, v1 double, v2 double")
def vector_size_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user features of impressions whose vector has the expected size of three."""
    impressions = read_table(spark, data_dir, "impressions")
    filtered = vectors.filter_by_width(impressions, "user_features", USER_FEATURE_WIDTH)
    return _add_entry_columns(filtered, "user_features", "v", USER_FEATURE_WIDTH)


@job(
    "impression_id bigint, f0 double, f1 double, f2 double, f3 double, f4 double, clicked double"
)
def sized_vector_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a feature vector per impression from two scalars and a size-validated vector."""
    assembled = assemble_impressions(read_table(spark, data_dir, "impressions"))
    return _add_entry_columns(
        assembled, "features", "f", vectors.declared_width(assembled, "features")
    )


@job("reading_id bigint, f0 double, f1 double, f2 double, f3 double")
def vector_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a feature vector per reading from its four numeric columns."""
    readings = inputs.load_finite_readings(spark, data_dir, SENSOR_FEATURES)
    assembled = vectors.assemble(readings, SENSOR_FEATURES)
    return _add_entry_columns(assembled, "features", "f", len(SENSOR_FEATURES))


@job("station_id bigint, measured_on date, slot int, coefficient double")
def daily_profile_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the DCT of the 24 hourly mean power values for each station and day.

    Days with a missing hour are dropped because the gap would look like a sudden drop in power.
    """
    readings = inputs.load_finite_readings(spark, data_dir, ["solarpower"]).dropna(
        subset="measured_at"
    )
    hourly_means_sql = ", ".join(
        f"avg(IF(hour = {hour}, solarpower, NULL))" for hour in range(HOURS_PER_DAY)
    )
    profiles = (
        readings.withColumn("hour", F.hour("measured_at"))
        .groupBy("station_id", F.to_date("measured_at").alias("measured_on"))
        .agg(F.expr(f"array({hourly_means_sql})").alias("powers"))
        .filter(all_finite("powers"))
        .withColumn("profile", dense_vector("powers"))
    )
    spectra = vectors.cosine_transform(profiles, "profile", "spectrum")
    return spectra.select(
        "station_id", "measured_on", _explode_vector("spectrum", "coefficient")
    )
