"""Tests common to all jobs: empty input, query plan efficiency, and the CLI."""

import logging
from unittest import mock

import pytest
from pyspark.sql.types import StructType

from featureloom import cli
from featureloom.jobs import classification, preparation, regression
from featureloom.jobs.base import job as declare_job
from featureloom.jobs.catalog import discover_jobs
from featureloom.plans.storage import gather
from tests.support import get_physical_plan, rows, values


@pytest.mark.parametrize("job", discover_jobs().values(), ids=discover_jobs())
def test_empty_input_returns_empty_result_with_declared_schema(spark, empty_dir, job):
    result = job(spark, empty_dir)
    assert (
        result.schema.simpleString() == StructType.fromDDL(job.columns).simpleString()
    )
    assert rows(result) == ([(0, 0, None)] if job is classification.roc_auc else [])


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with mock.patch(
        "featureloom.operators.models.regression.gather", wraps=gather
    ) as gather_spy:
        regression.station_regressions(spark, sample_dir)
    plan = get_physical_plan(gather_spy.call_args.args[0])
    assert "PushedFilters: [IsNotNull(temperature)" in plan
    assert (
        "ReadSchema: struct<station_id:bigint,temperature:double,solarpower:double>"
        in plan
    )
    assert "features:struct<width:int>," in get_physical_plan(
        preparation.select_columns(spark, sample_dir)
    )


def test_cli_lists_every_job_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() >= discover_jobs().keys()


def test_cli_writes_output_and_fails_if_it_exists(spark, sample_dir, tmp_path):
    command = ["run", "fleet_rmse", sample_dir, "--output", f"{tmp_path}/result"]
    cli.main(command)
    assert spark.read.parquet(f"{tmp_path}/result").count() == 2
    with pytest.raises(Exception, match="already exists"):
        cli.main(command)


def test_cli_passes_options_to_job(spark, sample_dir, tmp_path):
    cli.main(
        [
            "run",
            "tf_idf",
            sample_dir,
            "--option",
            "width=4",
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert set(values(spark.read.parquet(f"{tmp_path}/result"), "slot")) == {0, 1, 2, 3}


def test_missing_declared_column_raises(spark):
    invalid_job = declare_job("id bigint, totl bigint")(lambda spark, _: spark.range(1))
    with pytest.raises(ValueError, match="totl"):
        invalid_job(spark, "unused")


def test_sql_transform_derives_columns_from_statement(spark, sample_dir):
    statement = "SELECT reading_id, v1 - v2 AS diff FROM __THIS__"
    assert preparation.sql_transform(spark, sample_dir, statement).columns == [
        "reading_id",
        "diff",
    ]


def test_logs_split_sizes_and_holdout_auc(spark, sample_dir, caplog):
    with caplog.at_level(logging.INFO, "featureloom.jobs"):
        preparation.train_test_split(spark, sample_dir)
        classification.text_holdout_evaluation(spark, sample_dir)
    sizes, (auc,) = (
        record.args for record in caplog.records if record.name == "featureloom.jobs"
    )
    assert sizes == dict(rows(preparation.split_row_counts(spark, sample_dir)))
    assert (
        0.7
        < auc
        == pytest.approx(classification.text_holdout_auc(spark, sample_dir).first().auc)
    )
