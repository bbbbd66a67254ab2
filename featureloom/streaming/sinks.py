"""Exactly-once Parquet sinks for streaming queries."""

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from featureloom.plans.files import SharedPath
from featureloom.plans.storage import local_frame

CombineFn = Callable[[DataFrame], DataFrame]

_BATCHES_PER_COMPACTION = 8


def append_to(
    stream_df: DataFrame, table_path: str, checkpoint_path: str
) -> DataStreamWriter:
    """Append a stream to a Parquet table. Spark's file sink hides files from failed attempts."""
    options = {"path": table_path, "checkpointLocation": checkpoint_path}
    return stream_df.writeStream.format("parquet").options(**options)


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_path: str,
) -> DataStreamWriter:
    """Call ``handler`` with each batch and its ID. A batch may be replayed after a failure."""
    return stream_df.writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint_path
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data in micro-batches, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


@dataclass(frozen=True)
class BatchTable:
    """A single-writer Parquet table updated per micro-batch, with ``columns`` as its DDL schema.

    Rows are partitioned into buckets. Each batch writes its changed buckets to a new directory,
    then publishes a small commit file: a manifest mapping every bucket to its current directory.
    Commits are atomic and idempotent: readers never see a partial batch, failed attempts leave
    the table unchanged, and replayed batches are detected by ID and skipped. Directories not
    referenced by a recent commit can be expired.
    """

    spark: SparkSession
    path: str
    columns: str

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        return self._read(self._last_commit()[1].values())

    def append(
        self, batch_id: int, df: DataFrame, combine: CombineFn = lambda df: df
    ) -> None:
        """Apply ``combine`` to a batch and append the result as a new bucket.

        Every 8th batch is compacted with the previous 7, every 64th with the previous 63, and so
        on. This keeps write amplification logarithmic and the number of buckets small.
        """
        compaction_span = 1
        while (batch_id + 1) % (compaction_span * _BATCHES_PER_COMPACTION) == 0:
            compaction_span *= _BATCHES_PER_COMPACTION

        def is_retained(bucket: str) -> bool:
            return int(bucket) <= batch_id - compaction_span

        def compact_buckets(manifest: dict[str, str]) -> DataFrame:
            recent_df = self._read(
                path for bucket, path in manifest.items() if not is_retained(bucket)
            )
            return combine(df.unionByName(recent_df)).withColumn(
                "bucket", F.lit(batch_id)
            )

        self._commit(batch_id, compact_buckets, is_retained)

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._commit(
            batch_id, lambda _: df.withColumn("bucket", F.lit(0)), stays=lambda _: False
        )

    def merge(
        self, batch_id: int, df: DataFrame, bucket_expr: Column, combine: CombineFn
    ) -> None:
        """Merge ``df`` with existing rows using ``combine``, rewriting only the affected buckets.

        ``bucket_expr`` must produce integers of bounded cardinality and depend only on the
        columns that ``combine`` groups by.
        """

        def merge_buckets(manifest: dict[str, str]) -> DataFrame:
            affected_buckets = {
                str(row[0]) for row in df.select(bucket_expr).distinct().collect()
            }
            existing_df = self._read(
                manifest[name] for name in affected_buckets & manifest.keys()
            )
            merged_df = combine(existing_df.unionByName(df)).withColumn(
                "bucket", bucket_expr
            )
            return merged_df.hint("rebalance", "bucket")

        self._commit(batch_id, merge_buckets)

    def _commit(
        self,
        batch_id: int,
        build_updates: Callable[[dict[str, str]], DataFrame],
        stays: Callable[[str], bool] = lambda _: True,
    ) -> None:
        last_id, manifest = self._last_commit(expected=(batch_id, batch_id - 1))
        if batch_id <= last_id:
            return
        attempt_dir = f"batch-{batch_id}-{uuid4().hex}"
        build_updates(manifest).write.partitionBy("bucket").parquet(
            f"{self.path}/{attempt_dir}"
        )
        written = {
            name.removeprefix("bucket="): f"{attempt_dir}/{name}"
            for name in SharedPath(self.spark, f"{self.path}/{attempt_dir}").names()
            if name.startswith("bucket=")
        }
        new_manifest = {
            bucket: path for bucket, path in manifest.items() if stays(bucket)
        } | written
        self._commit_file(batch_id).publish_text(json.dumps(new_manifest))

    def _last_commit(self, expected: Iterable[int] = ()) -> tuple[int, dict[str, str]]:
        """Return the ID and manifest of the latest commit, or ``(-1, {})`` if there is none.

        Uses the first ``expected`` ID that exists, and lists all commits only as a fallback.
        """
        last_id = next(
            (batch_id for batch_id in expected if self._commit_file(batch_id).exists()),
            None,
        )
        if last_id is None:
            names = SharedPath(self.spark, f"{self.path}/commits").names()
            last_id = max((int(name) for name in names if name.isdigit()), default=-1)
        return last_id, (
            json.loads(self._commit_file(last_id).read_text()) if last_id >= 0 else {}
        )

    def _commit_file(self, batch_id: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/commits/{batch_id}")

    def _read(self, bucket_dirs: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{bucket_dir}" for bucket_dir in bucket_dirs]
        if not paths:
            return local_frame(self.spark, [], self.columns)
        return self.spark.read.schema(self.columns).parquet(*paths)
