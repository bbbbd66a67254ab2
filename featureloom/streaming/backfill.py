"""Resumable backfills that replay stored tables through a streaming query."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.operators.storable import Storable
from featureloom.plans.files import SharedPath, count_input_files
from featureloom.plans.storage import scratch_path
from featureloom.settings import BATCH_BYTES
from featureloom.sources.tables import read_table, table_path
from featureloom.streaming.sinks import append_to, run_available_now
from featureloom.streaming.sources import read_csv_stream, read_parquet_stream

# Below this row count, the overhead of opening a file outweighs the extra parallelism.
_MIN_ROWS_PER_FILE = 20_000


@dataclass(frozen=True)
class Backfill:
    """A streaming backfill over the tables in ``data_dir``, with all state under ``work_dir``.

    Each step persists its result there and is skipped if the result already exists, so rerunning
    a backfill resumes where it stopped.
    """

    spark: SparkSession
    data_dir: str
    work_dir: str
    n_batches: int = 3

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, work_dir: str | None = None
    ) -> "Backfill":
        """Start or resume a backfill in ``work_dir``, which defaults to a new scratch directory."""
        return cls(spark, data_dir, work_dir or scratch_path(spark, "backfill"))

    @property
    def output(self) -> str:
        """The directory of the output table."""
        return f"{self.work_dir}/output"

    @property
    def checkpoint(self) -> str:
        """The checkpoint directory of the streaming query."""
        return f"{self.work_dir}/checkpoint"

    def stored_model(self, fit: Callable[[], Storable]) -> str:
        """Fit and save a model and return its path. A resumed backfill reuses the saved model."""
        path = f"{self.work_dir}/model"
        if not Storable.is_saved(self.spark, path):
            fit().save(self.spark, path)
        return path

    def decided[T](self, name: str, compute: Callable[[], T]) -> T:
        """Persist the first result of ``compute`` and reuse it, even if the tables have grown."""
        state_file = SharedPath(self.spark, f"{self.work_dir}/{name}.json")
        if not state_file.exists():
            state_file.publish_text(json.dumps(compute()))
        return json.loads(state_file.read_text())

    def replay(self, table: str, columns: Sequence[str]) -> DataFrame:
        """Stream ``columns`` from a table, reading each file once, including files added later.

        Files are read in place, in batches of at most ``spark.featureloom.batchBytes``. If the
        first run finds fewer than ``n_batches`` files, it splits them and streams the splits.
        """
        path = table_path(self.data_dir, table)
        df = read_table(self.spark, self.data_dir, table).select(*columns)

        def split_files() -> dict:
            if count_input_files(df) >= self.n_batches:
                return {"files": [], "pieces": None}
            split_dir = f"{self.work_dir}/pieces-{uuid4().hex}"
            df.write.save(
                split_dir, "parquet", maxRecordsPerFile=self._rows_per_file(df)
            )
            return {
                "files": [file.rpartition("/")[2] for file in df.inputFiles()],
                "pieces": split_dir,
            }

        def read_stream(dir_path: str) -> DataFrame:
            return read_parquet_stream(
                self.spark, dir_path, df.schema, self._batch_bytes(dir_path)
            )

        split_info = self.decided("cut", split_files)
        streams = [read_stream(split_info["pieces"])] if split_info["pieces"] else []
        if SharedPath(self.spark, path).is_folder():
            unsplit_df = read_stream(path).filter(
                ~F.col("_metadata.file_name").isin(split_info["files"])
            )
            streams.append(unsplit_df.select(*columns))
        return reduce(DataFrame.union, streams)

    def replay_csv(self, archive_table: str, schema_ddl: str) -> DataFrame:
        """Replay an archive table of headerless CSV lines as a file stream.

        Each run first stages any lines that previous runs have not written.
        """
        staging_dir = f"{self.work_dir}/inbox"
        df = self.replay(archive_table, ["raw_line"])
        run_available_now(
            append_to(df, staging_dir, f"{self.work_dir}/delivery").format("text")
        )
        size = self._batch_bytes(staging_dir)
        return read_csv_stream(
            self.spark, staging_dir, schema_ddl, header=False, batch_bytes=size
        )

    def _rows_per_file(self, df: DataFrame) -> int:
        """Return a per-file row limit small enough to parallelize each batch across the cluster."""
        rows_per_batch = df.count() // self.n_batches + 1
        rows_per_core = rows_per_batch // self.spark.sparkContext.defaultParallelism + 1
        return min(rows_per_batch, max(rows_per_core, _MIN_ROWS_PER_FILE))

    def _batch_bytes(self, dir_path: str) -> int:
        # Whole files never fill a batch exactly, so allow slightly more than an even split.
        target_bytes = SharedPath(self.spark, dir_path).n_bytes() / (
            self.n_batches - 0.5
        )
        return min(int(target_bytes) + 1, BATCH_BYTES.of(self.spark))
