"""Streaming queries run as backfill jobs.

Each job replays a stored table in micro-batches and returns the output table. If ``work_dir`` is
set, an interrupted job resumes from its checkpoint; otherwise it starts in a new scratch directory.
For live data, pass a real source to the query builders in ``featureloom.streaming`` instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.jobs import inputs
from featureloom.jobs.base import fitting_for, job
from featureloom.jobs.inputs import (
    WEAK_REG_PARAM,
    MAX_POINT_DISTANCE,
    OLS_AND_RIDGE_REG_PARAMS,
    POINT_WIDTH,
)
from featureloom.jobs.loggers import LOGGER_COLUMNS
from featureloom.operators.models.regression import LINE_COLUMNS, LinearModel
from featureloom.operators.models.text import TextClassifier
from featureloom.operators.similarity.euclidean import PointIndex
from featureloom.sources.tables import read_table
from featureloom.streaming import monitoring, scoring
from featureloom.streaming.backfill import Backfill
from featureloom.streaming.ingest import IngestTable
from featureloom.streaming.matching import match_points
from featureloom.streaming.sinks import BatchTable, run_available_now

FEATURE, LABEL = "temperature", "solarpower"


def _save_power_model(backfill: Backfill) -> str:
    """Save an OLS model of power on temperature, fitted on all readings, and return its path."""
    readings = inputs.load_finite_readings(
        backfill.spark, backfill.data_dir, [FEATURE, LABEL]
    )
    return backfill.stored_model(lambda: LinearModel.fit(readings, [FEATURE], LABEL))


@job(LOGGER_COLUMNS)
def stream_csv_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest a stream of logger CSV files, returning complete records and quarantining the rest."""
    backfill = Backfill.open(spark, data_dir, work_dir)
    table = IngestTable(spark, backfill.output, LOGGER_COLUMNS)
    run_available_now(
        table.load(
            backfill.replay_csv("sensor_csv_lines", LOGGER_COLUMNS), backfill.checkpoint
        )
    )
    return table.complete()


@job("reading_id bigint, station_id bigint, temperature double, prediction double")
def stream_solar_scoring(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Predict solar power for a stream of readings using a saved model."""
    backfill = Backfill.open(spark, data_dir, work_dir)
    id_cols = ["reading_id", "station_id"]
    model_path = _save_power_model(backfill)
    readings = backfill.replay("sensor_readings", [*id_cols, FEATURE])
    run_available_now(
        scoring.score_rows(
            readings, id_cols, model_path, backfill.output, backfill.checkpoint
        )
    )
    return spark.read.schema(stream_solar_scoring.columns).parquet(backfill.output)


@job("measured_on date, n_rows bigint, rmse double")
def stream_daily_rmse(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track the power model's daily RMSE on a stream, including arbitrarily late readings."""
    backfill = Backfill.open(spark, data_dir, work_dir)
    time_col = "measured_at"
    model = LinearModel.load(spark, _save_power_model(backfill))
    table = BatchTable(spark, backfill.output, monitoring.DAILY_ERROR_COLUMNS)
    readings = backfill.replay("sensor_readings", [time_col, FEATURE, LABEL])
    run_available_now(
        monitoring.track_daily_error(
            readings, model, LABEL, time_col, table, backfill.checkpoint
        )
    )
    return table.read().withColumnRenamed("day", "measured_on")


@job(LINE_COLUMNS)
def stream_regression_refit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refit the OLS and ridge regressions of power on temperature as readings arrive."""
    backfill = Backfill.open(spark, data_dir, work_dir)
    table = BatchTable(spark, backfill.output, LINE_COLUMNS)
    readings = backfill.replay("sensor_readings", [FEATURE, LABEL])
    run_available_now(
        monitoring.refit_lines(
            readings,
            FEATURE,
            LABEL,
            OLS_AND_RIDGE_REG_PARAMS,
            table,
            backfill.checkpoint,
        )
    )
    return table.read()


@job(
    "reading_id bigint, received_at timestamp_ntz, temperature double, prediction double"
)
def stream_prediction_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert one prediction per reading from a stream containing duplicates and corrections."""
    backfill = Backfill.open(spark, data_dir, work_dir)
    key_col = "reading_id"
    version_col = "received_at"
    model = LinearModel.load(spark, _save_power_model(backfill))
    table = BatchTable(spark, backfill.output, stream_prediction_upsert.columns)
    stream = backfill.replay("sensor_readings", [key_col, version_col, FEATURE])
    run_available_now(
        scoring.upsert_predictions(
            stream, key_col, version_col, model, table, backfill.checkpoint
        )
    )
    return scoring.latest_versions(table.read())


@job("sample_id bigint, probability double, prediction int")
def stream_text_scoring(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Classify a stream of unlabelled texts using a saved model."""
    backfill = Backfill.open(spark, data_dir, work_dir)
    texts = inputs.texts(spark, data_dir)
    with fitting_for(texts.filter(F.isnull("label"))):
        model_path = backfill.stored_model(
            lambda: TextClassifier.fit(texts, WEAK_REG_PARAM)
        )
    unlabelled = backfill.replay("text_samples", ["sample_id", "text", "label"]).filter(
        F.isnull("label")
    )
    run_available_now(
        scoring.score_texts(
            unlabelled, ["sample_id"], model_path, backfill.output, backfill.checkpoint
        )
    )
    return spark.read.schema(stream_text_scoring.columns).parquet(backfill.output)


@job("id_b bigint, id_a bigint, distance double")
def stream_similarity_match(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Match a stream of points to indexed points at a Euclidean distance below 1.5."""
    backfill = Backfill.open(spark, data_dir, work_dir)
    columns = ("point_id", "features")
    reference_points = inputs.filter_valid_points(
        read_table(spark, data_dir, "points_a")
    )
    index_path = backfill.stored_model(
        lambda: PointIndex.build(
            reference_points, *columns, POINT_WIDTH, MAX_POINT_DISTANCE
        )
    )
    table = BatchTable(spark, backfill.output, stream_similarity_match.columns)
    stream = inputs.filter_valid_points(backfill.replay("points_b", columns))
    run_available_now(
        match_points(
            stream,
            *columns,
            PointIndex.load(spark, index_path),
            table,
            backfill.checkpoint
        )
    )
    return table.read()
