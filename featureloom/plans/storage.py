"""Intermediate tables of known size, written to storage that survives executor loss."""

import math
import re
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
    UserDefinedType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from featureloom.functions.names import quoted
from featureloom.plans.files import SharedPath
from featureloom.plans.partitions import shuffle_partitions
from featureloom.settings import BROADCAST_BYTES, INLINE_ROWS

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Up to this size, reading in a single task is faster than setting up a shuffle.
_ONE_TASK_BYTES = 4 * 2**20

_open_scopes: list[str] = []


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame with measured upper bounds on its row count and in-memory size."""

    df: DataFrame
    n_rows: int
    n_bytes: float
    path: str | None = None

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes <= BROADCAST_BYTES.of(self.df.sparkSession)

    def narrowed(self, df: DataFrame) -> "SizedTable":
        """Reuse the size bounds for ``df``, which must be a filter or projection of this table."""
        return SizedTable(df, self.n_rows, self.n_bytes)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory shared by all executors.

    Results are read from these paths lazily, so only ``scratch_scope`` ever deletes them.
    """
    parent = (
        _open_scopes[-1] if _open_scopes else f"{_shared_folder(spark)}/featureloom"
    )
    return f"{parent}/{purpose}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write this process's scratch tables to a new directory that is deleted on context exit.

    Results must be written or collected inside the ``with`` block.
    """
    _open_scopes.append(scratch_path(spark, "run"))
    try:
        yield
    finally:
        SharedPath(spark, _open_scopes.pop()).remove()


def durable_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique warehouse path for data that must outlive the scratch tables."""
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/featureloom/{purpose}-{uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This truncates the lineage: downstream stages and task retries reread the files instead of
    recomputing ``df``.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store(df: DataFrame, purpose: str) -> SizedTable:
    """Materialize a DataFrame and measure its size."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return read_sized(df.sparkSession, path, df.schema)


def read_sized(spark: SparkSession, path: str, schema: StructType | str) -> SizedTable:
    """Read a Parquet table and measure its size."""
    df = spark.read.schema(schema).parquet(path)
    file_bytes = SharedPath(spark, path).n_bytes()
    if file_bytes > BROADCAST_BYTES.of(spark) * shuffle_partitions(spark):
        # Too large for any in-memory strategy, so the row count from the footers is sufficient.
        return SizedTable(df, df.count(), math.inf, path)
    sized_table = measure(df.coalesce(1) if file_bytes <= _ONE_TASK_BYTES else df)
    return replace(sized_table, df=df, path=path)


def gather(df: DataFrame, purpose: str) -> SizedTable:
    """Inline a typically small result in the query plan, falling back to ``store`` if too large."""
    spark = df.sparkSession
    limit = INLINE_ROWS.of(spark)
    rows = df.limit(limit + 1).toArrow()
    if rows.num_rows > limit:
        return store(df, purpose)
    n_bytes = rows.nbytes + 16 * rows.num_rows * rows.num_columns
    return SizedTable(spark.createDataFrame(rows, df.schema), rows.num_rows, n_bytes)


def measure(df: DataFrame) -> SizedTable:
    """Measure the row count and size of ``df`` in a single pass, without materializing it."""
    row_bytes = " + ".join(
        _bytes_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    n_rows, n_bytes = df.selectExpr("count(1)", f"sum(8L + {row_bytes})").first()
    return SizedTable(df, n_rows, n_bytes or 0)


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a DataFrame from small driver-side data, such as model parameters.

    ``columns`` is a DDL schema string. Converting through Arrow embeds the rows in the query plan,
    so reading them does not start a Python worker.
    """
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="featureloom-"))
    return sc.getCheckpointDir()


def _bytes_sql(value: str, data_type: DataType) -> str:
    """Build SQL estimating the size of ``value``: 8 bytes per field or element, plus content."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"(16L + coalesce(octet_length({value}), 0))"
    if isinstance(data_type, UserDefinedType):
        return _bytes_sql(f"to_json(struct({value}))", StringType())
    if isinstance(data_type, MapType):
        return _bytes_sql(f"to_json({value})", StringType())
    if isinstance(data_type, StructType):
        field_sizes = (
            _bytes_sql(f"{value}.{quoted(f.name)}", f.dataType) for f in data_type
        )
        return f"(16L + {' + '.join(field_sizes)})"
    if isinstance(data_type, ArrayType):
        if isinstance(data_type.elementType, NumericType):
            return f"(24L + 8L * coalesce(array_size({value}), 0))"
        element_size = _bytes_sql("entry", data_type.elementType)
        return f"coalesce(aggregate({value}, 24L, (total, entry) -> total + {element_size}), 8L)"
    return "8L"
