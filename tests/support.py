"""Helpers for building tables and comparing results."""

import io
import math
import re
import threading
from contextlib import contextmanager, redirect_stdout, suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featureloom.sources.tables import TABLE_COLUMNS


def write_tables(folder, **rows_by_table):
    """Write every table to ``folder`` as Parquet; omitted tables are written empty."""
    for name, columns in TABLE_COLUMNS.items():
        schema = to_arrow_schema(StructType.fromDDL(columns))
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), Path(folder) / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir, statement):
    """Run a DuckDB SQL statement against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_COLUMNS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.execute(statement)


def rows(df):
    """Collect a DataFrame as a list of tuples. Vector columns are not supported."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def values(df, column):
    """Collect one column or expression as a list, preserving row order."""
    return [row[0] for row in df.select(column).collect()]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert rows match in any order; doubles use a relative or absolute ``tolerance``."""
    actual, expected = (
        sorted(map(tuple, side), key=_sort_key) for side in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert actual_row == expected_row or all(
            _values_match(a, b, tolerance) for a, b in pairs
        ), (actual_row, expected_row)


def get_physical_plan(df):
    """Return the physical plan of a DataFrame as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_codegen_method_bytes(df):
    """Return the bytecode size of the largest generated method for an executed DataFrame."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("codegen")
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", output.getvalue())), default=0
    )


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return its result and the total bytes of new shuffle files."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(folder.getPath()) for folder in disk_manager.localDirs()]
    file_sizes, finished = {}, threading.Event()

    def record_file_sizes():
        for file in (
            file for folder in local_dirs for file in folder.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[file] = file.stat().st_size

    def poll_file_sizes():
        # Poll because Spark deletes earlier stages' shuffle files on garbage collection.
        while not finished.wait(0.3):
            record_file_sizes()

    record_file_sizes()
    baseline_bytes = sum(file_sizes.values())
    poller = threading.Thread(target=poll_file_sizes)
    poller.start()
    try:
        result = action()
    finally:
        finished.set()
        poller.join()
    record_file_sizes()
    return result, sum(file_sizes.values()) - baseline_bytes


def _sort_key(row):
    """Sort by non-float columns first so that floating-point error cannot reorder rows."""
    exact = [repr(value) for value in row if not isinstance(value, float)]
    doubles = [
        (math.isnan(v), 0.0 if math.isnan(v) else v)
        for v in row
        if isinstance(v, float)
    ]
    return exact, [value is None for value in row], doubles


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
