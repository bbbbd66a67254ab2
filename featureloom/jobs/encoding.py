"""Jobs that encode categorical and mixed-type columns as indices and feature vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.functions.numeric import finite_or_null, rescale
from featureloom.functions.vectors import vector_element, vector_entries, vector_width
from featureloom.jobs.base import job
from featureloom.jobs.inputs import (
    HASHED_IMPRESSION_COLUMNS,
    SENSOR_FEATURES,
    load_labelled_readings,
)
from featureloom.operators.features.categories import CategoryIndex, restore_labels
from featureloom.operators.features.hashing import hash_columns
from featureloom.operators.features.impute import Imputer
from featureloom.operators.features.one_hot import OneHot, is_category
from featureloom.operators.features.tabular import FormulaEncoder, TabularEncoder
from featureloom.operators.features.vectors import declared_width
from featureloom.operators.prepare import drop_missing, keep_finite
from featureloom.operators.split import TEST, TRAIN, assign_split, filter_split
from featureloom.sources.tables import read_table

CLICK_FORMULA = "clicked ~ country + hour_of_day"


def _read_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "impressions")


@job("impression_id bigint, publisher string, publisher_index bigint")
def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index publishers by descending impression count."""
    impressions = _read_impressions(spark, data_dir)
    publisher_indexer = CategoryIndex.fit(impressions, "publisher")
    return publisher_indexer.transform(impressions, "publisher", "publisher_index")


@job("impression_id bigint, country_index int, original_country string")
def index_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index countries, drop the string column and restore it from the index column alone."""
    impressions = _read_impressions(spark, data_dir)
    country_indexer = CategoryIndex.fit(impressions, "country")
    indexed = country_indexer.transform(impressions, "country", "country_index").drop(
        "country"
    )
    return restore_labels(indexed, "country_index", "original_country")


@job("impression_id bigint, column_name string, category int, width int, hot_slot int")
def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode hour and device, and return each vector's width and active index."""
    input_cols = ["hour_of_day", "mobile"]
    output_cols = [f"{name}_vector" for name in input_cols]
    valid = _read_impressions(spark, data_dir).filter(
        is_category("hour_of_day") & is_category("mobile")
    )
    encoded = OneHot.fit(valid, input_cols).transform(valid, output_cols)
    vector_summaries = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).cast("int").alias("category"),
            vector_width(vector_col).alias("width"),
            F.get(vector_entries(vector_col), 0)["slot"].alias("hot_slot"),
        )
        for name, vector_col in zip(input_cols, output_cols)
    )
    return encoded.select("impression_id", F.inline(F.array(*vector_summaries)))


@job("impression_id bigint, slot int, value double")
def feature_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each impression's bid, login, placement and publisher; return the non-zero entries."""
    hashed = hash_columns(_read_impressions(spark, data_dir), HASHED_IMPRESSION_COLUMNS)
    return hashed.select("impression_id", F.inline(vector_entries("features"))).filter(
        "value != 0"
    )


@job("reading_id bigint, label int, width int, slot int, value double")
def tabular_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode readings for a time-of-day classifier and return the non-zero features."""
    readings = load_labelled_readings(spark, data_dir).dropna(subset="sensor_model")
    encoder = TabularEncoder.fit(
        readings, "time_of_day", ["sensor_model"], SENSOR_FEATURES
    )
    encoded = encoder.transform(readings)
    width = F.lit(declared_width(encoded, "features")).alias("width")
    entries = encoded.select(
        "reading_id", "label", width, F.inline(vector_entries("features"))
    )
    return entries.filter("value != 0")


@job("impression_id bigint, label double, width int, slot int, value double")
def formula_features(
    spark: SparkSession, data_dir: str, formula: str = CLICK_FORMULA
) -> DataFrame:
    """Build the label and features from a model formula (default: clicks by country and hour).

    Returns the non-zero features. The last feature is always included because 0 is a valid hour.
    """
    impressions = _read_impressions(spark, data_dir)
    formula_cols = FormulaEncoder.columns_of(impressions, formula)
    double_cols = [
        name
        for name, dtype in impressions.dtypes
        if name in formula_cols and dtype == "double"
    ]
    impressions = keep_finite(drop_missing(impressions, formula_cols), double_cols)

    encoded = FormulaEncoder.fit(impressions, formula).transform(impressions)
    last_slot = declared_width(encoded, "features") - 1
    leading_entries = F.filter(
        vector_entries("features"),
        lambda e: (e["value"] != 0) & (e["slot"] < last_slot),
    )
    last_entry = F.struct(
        F.lit(last_slot).alias("slot"),
        vector_element("features", last_slot).alias("value"),
    )
    width = F.lit(last_slot + 1).alias("width")
    return encoded.select(
        "impression_id",
        "label",
        width,
        F.inline(F.array_append(leading_entries, last_entry)),
    )


@job(
    "impression_id bigint, bid_filled double, bid_scaled double, publisher_index bigint"
)
def holdout_feature_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode test impressions using only training-set statistics, as at serving time.

    Bids are imputed with the training mean and min-max scaled by the training range. Publishers
    unseen in training share one extra index.
    """
    impressions = _read_impressions(spark, data_dir).withColumn(
        "bid", finite_or_null("bid")
    )
    impressions = assign_split(impressions, "impression_id")
    train = filter_split(impressions, TRAIN)
    test = filter_split(impressions, TEST)
    mean_bid, min_bid, max_bid = train.agg(
        F.avg("bid"), F.min("bid"), F.max("bid")
    ).first()
    publisher_indexer = CategoryIndex.fit(train, "publisher")

    imputed = Imputer({"bid": mean_bid}).transform(test, ["bid_filled"])
    scaled = imputed.withColumn(
        "bid_scaled", rescale("bid_filled", F.lit(min_bid), F.lit(max_bid))
    )
    return publisher_indexer.transform(
        scaled, "publisher", "publisher_index", keep_unseen=True
    )
