"""Streaming error metrics and incremental refitting for regression models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from featureloom.operators.models.regression import LinearModel, fit_running_lines
from featureloom.operators.prepare import keep_finite
from featureloom.streaming.sinks import BatchTable, for_each_batch

DAILY_ERROR_COLUMNS = "day date, n_rows bigint, squared_error double, rmse double"


def track_daily_error(
    stream_df: DataFrame,
    model: LinearModel,
    label_col: str,
    time_col: str,
    table: BatchTable,
    checkpoint_path: str,
) -> DataStreamWriter:
    """Track model error per calendar day of ``time_col`` in a ``DAILY_ERROR_COLUMNS`` table.

    Each batch is aggregated to a count and a sum per day and merged into the stored totals. No
    watermark is used, so late rows always count toward their event date.
    """
    residual = F.col(label_col) - model.prediction()
    errors_df = (
        keep_finite(stream_df, [*model.features, label_col])
        .filter(F.isnotnull(time_col))
        .select(
            F.to_date(time_col),
            F.lit(1).cast("bigint"),
            residual * residual,
            F.abs(residual),
        )
        .toDF("day", "n_rows", "squared_error", "rmse")
    )

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        totals_df = df.groupBy("day").agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("squared_error").alias("squared_error"),
        )
        return totals_df.withColumn(
            "rmse", F.sqrt(F.col("squared_error") / F.col("n_rows"))
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, batch_df, F.year("day"), aggregate_by_day)

    return for_each_batch(errors_df, merge_batch, checkpoint_path)


def refit_lines(
    stream_df: DataFrame,
    x_col: str,
    y_col: str,
    reg_params: Sequence[float],
    table: BatchTable,
    checkpoint_path: str,
) -> DataStreamWriter:
    """After each batch, write linear fits over all rows seen so far to a ``LINE_COLUMNS`` table.

    The streaming state is a single row of moments, so refitting never rereads earlier rows.
    """
    fits_df = fit_running_lines(
        keep_finite(stream_df, [x_col, y_col]), x_col, y_col, reg_params
    )

    def overwrite_fits(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(batch_id, batch_df)

    return for_each_batch(fits_df, overwrite_fits, checkpoint_path).outputMode(
        "complete"
    )
