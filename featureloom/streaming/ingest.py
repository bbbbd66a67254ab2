"""Streaming ingestion that loads complete records and quarantines the rest."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType
from pyspark.sql.streaming import DataStreamWriter

from featureloom.functions.numeric import is_missing
from featureloom.streaming.sinks import append_to

_TRACE_COLUMNS = ("source_file", "malformed_line")


@dataclass(frozen=True)
class IngestTable:
    """A table of complete and quarantined records, with ``columns`` as its DDL schema.

    Both are partitions of the same table, so each file is parsed once and a batch commits to both
    atomically.
    """

    spark: SparkSession
    path: str
    columns: str

    def load(self, stream_df: DataFrame, checkpoint_path: str) -> DataStreamWriter:
        """Append records from ``read_csv_stream``, quarantining those with a null or NaN."""
        missing_checks = (
            (
                is_missing(field.name)
                if field.dataType == DoubleType()
                else F.isnull(field.name)
            )
            for field in StructType.fromDDL(self.columns)
        )
        has_missing = reduce(or_, missing_checks)
        routed_df = stream_df.withColumns(
            {"status": F.when(has_missing, "quarantined").otherwise("complete")}
            | {name: F.when(has_missing, F.col(name)) for name in _TRACE_COLUMNS}
        )
        return append_to(routed_df, self.path, checkpoint_path).partitionBy("status")

    def complete(self) -> DataFrame:
        """Return the records with no missing values."""
        return self._partition("complete").drop(*_TRACE_COLUMNS)

    def quarantined(self) -> DataFrame:
        """Return the quarantined records with their ``source_file`` and any ``malformed_line``."""
        return self._partition("quarantined")

    def _partition(self, status: str) -> DataFrame:
        metadata_ddl = ", ".join(
            f"{name} string" for name in (*_TRACE_COLUMNS, "status")
        )
        df = self.spark.read.schema(f"{self.columns}, {metadata_ddl}").parquet(
            self.path
        )
        return df.filter(F.col("status") == status).drop("status")
