"""Streaming inference with pretrained models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from featureloom.functions.numeric import finite_or_null
from featureloom.operators.models.regression import LinearModel
from featureloom.operators.models.text import TextClassifier
from featureloom.operators.prepare import keep_finite
from featureloom.streaming.sinks import BatchTable, append_to, for_each_batch


def score_rows(
    stream_df: DataFrame,
    keep_cols: Sequence[str],
    model_path: str,
    table_path: str,
    checkpoint_path: str,
) -> DataStreamWriter:
    """Append ``keep_cols``, the features and a saved ``LinearModel``'s ``prediction`` to a table.

    Only rows with finite features are scored. No label is required.
    """
    model = LinearModel.load(stream_df.sparkSession, model_path)
    valid_df = keep_finite(stream_df, model.features).select(
        *keep_cols, *model.features
    )
    return append_to(model.transform(valid_df), table_path, checkpoint_path)


def score_texts(
    stream_df: DataFrame,
    keep_cols: Sequence[str],
    model_path: str,
    table_path: str,
    checkpoint_path: str,
) -> DataStreamWriter:
    """Append ``keep_cols`` and a saved ``TextClassifier``'s ``probability`` and ``prediction``."""
    scored_df = TextClassifier.load(stream_df.sparkSession, model_path).transform(
        stream_df
    )
    return append_to(
        scored_df.select(*keep_cols, "probability", "prediction"),
        table_path,
        checkpoint_path,
    )


def upsert_predictions(
    stream_df: DataFrame,
    key_col: str,
    version_col: str,
    model: LinearModel,
    table: BatchTable,
    checkpoint_path: str,
) -> DataStreamWriter:
    """Upsert the latest version of each key with its ``prediction``.

    The table contains ``key_col``, ``version_col``, the features and ``prediction``. Non-finite
    features become null and yield a null prediction. Each batch writes only its own latest rows,
    regardless of key distribution. Superseded rows remain until compaction removes them, so
    deduplicate on read with ``latest_versions``.
    """
    features = (finite_or_null(name).alias(name) for name in model.features)
    scored_df = model.transform(stream_df.select(key_col, version_col, *features))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(batch_id, batch_df, latest_versions)

    return for_each_batch(scored_df, upsert_batch, checkpoint_path)


def latest_versions(rows: DataFrame) -> DataFrame:
    """Deduplicate by key (first column), keeping the highest version (second column).

    The remaining columns break ties, so the result does not depend on arrival order.
    """
    key_col, *value_cols = rows.columns
    return (
        rows.groupBy(key_col)
        .agg(F.max(F.struct(*value_cols)).alias("latest"))
        .select(key_col, "latest.*")
    )
