"""Stream-static similarity join of incoming points against a point index."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from featureloom.operators.similarity.euclidean import PointIndex
from featureloom.streaming.sinks import BatchTable, for_each_batch


def match_points(
    stream_df: DataFrame,
    key_col: str,
    vector_col: str,
    index: PointIndex,
    table: BatchTable,
    checkpoint_path: str,
) -> DataStreamWriter:
    """Append each incoming point's matches (``id_a``, ``id_b``, ``distance``) to a table.

    The index is built once and prepared for joining once per query start; only the micro-batches
    are redistributed.
    """
    join_with_index = index.for_many_joins()

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(batch_id, join_with_index(batch_df, key_col, vector_col))

    return for_each_batch(stream_df, match_batch, checkpoint_path)
