"""Shared fixtures: a local SparkSession, sample data and small synthetic tables."""

import os
from pathlib import Path

import pytest

from featureloom import settings
from featureloom.session import build_session
from tests.awkward_tables import make_edge_case_tables
from tests.support import session_settings, write_tables

# These limits make small test tables exercise the code paths for large and skewed data.
TINY_LIMITS = {
    settings.BROADCAST_BYTES.key: 0,
    settings.INLINE_ROWS.key: 1,
    settings.ROWS_PER_TASK.key: 10,
    settings.PAIRS_PER_TASK.key: 16,
    settings.COPIES_PER_GROUP.key: 3,
    settings.PARTNERS_PER_MEMBER.key: 8,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def pytest_configure():
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1."
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Use Spark's default so that tests generate the same code as any other session.
            "spark.sql.codegen.hugeMethodLimit": 65535,
            "spark.sql.shuffle.partitions": 8,
            "spark.sql.warehouse.dir": tmp_path_factory.mktemp("warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_limits(spark):
    with session_settings(spark, TINY_LIMITS):
        yield


@pytest.fixture(params=["default limits", "tiny limits"])
def any_limits(request, spark):
    with session_settings(spark, TINY_LIMITS if request.param == "tiny limits" else {}):
        yield
