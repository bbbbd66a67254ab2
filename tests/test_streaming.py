"""Streams keep exactly-once semantics across restarts, crashes and replayed batches."""

import math
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from featureloom.jobs import streams, streams_sql
from featureloom.operators.models.regression import LINE_COLUMNS, LinearModel, fit_lines
from featureloom.operators.similarity.euclidean import PointIndex
from featureloom.plans.files import SharedPath
from featureloom.plans.storage import local_frame
from featureloom.settings import BATCH_BYTES, BROADCAST_BYTES, PAIRS_PER_TASK
from featureloom.streaming import monitoring, scoring
from featureloom.streaming.backfill import Backfill
from featureloom.streaming.matching import match_points
from featureloom.streaming.sinks import BatchTable, append_to, run_available_now
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    rows,
    run_sql,
    session_settings,
)

DOUBLING_MODEL = LinearModel(("x",), (2.0,), 0.0)


class FileStreamHarness:
    """A Parquet streaming source for tests, with its input, output and checkpoint paths."""

    def __init__(self, spark, root, columns):
        self.spark, self.columns = spark, columns
        self.path, self.table, self.checkpoint = (
            f"{root}/{name}" for name in ("in", "out", "state")
        )

    def deliver(self, *records):
        batch_df = local_frame(self.spark, records, self.columns)
        batch_df.repartition(1).write.mode("append").parquet(self.path)

    def stream(self):
        return self.spark.readStream.schema(self.columns).parquet(self.path)


@pytest.fixture(params=["before the commit", "after the commit"])
def drain_with_crash(request, monkeypatch):
    """Return a runner that crashes a stream before or after the table commit, then restarts it."""
    original_publish = SharedPath.publish_text

    def failing_publish(*args):
        if request.param == "after the commit":
            original_publish(*args)
        raise RuntimeError("Simulated crash.")

    def crash_and_restart(build_writer):
        with monkeypatch.context() as patch:
            patch.setattr(SharedPath, "publish_text", failing_publish)
            with pytest.raises(StreamingQueryException, match="Simulated crash"):
                run_available_now(build_writer())
        run_available_now(build_writer())

    return crash_and_restart


@pytest.mark.parametrize("n_files", [1, 5])
def test_replay_emits_all_rows_in_multiple_batches(spark, tmp_path, n_files):
    ids_df = spark.range(0, 1000, numPartitions=n_files).toDF("point_id")
    ids_df.write.parquet(f"{tmp_path}/points_b.parquet")
    batches, work_dir = [], tmp_path / "work"
    stream_df = Backfill(spark, str(tmp_path), str(work_dir)).replay(
        "points_b", ["point_id"]
    )
    run_available_now(
        stream_df.writeStream.foreachBatch(lambda df, _: batches.append(rows(df)))
    )
    assert len(batches) > 1
    assert_same_rows(sum(batches, []), rows(ids_df))
    assert any(work_dir.rglob("*.parquet")) == (n_files == 1)


def test_batches_are_bounded_by_bytes(spark, tmp_path):
    spark.range(0, 900, numPartitions=9).toDF("point_id").write.parquet(
        f"{tmp_path}/points_b.parquet"
    )
    with session_settings(spark, {BATCH_BYTES.key: 1}):
        stream_df = Backfill(spark, str(tmp_path), f"{tmp_path}/work").replay(
            "points_b", ["point_id"]
        )
    batch_sizes = []
    run_available_now(
        stream_df.writeStream.foreachBatch(lambda df, _: batch_sizes.append(df.count()))
    )
    assert batch_sizes == [100] * 9


def test_resumed_ingest_processes_new_lines(spark, tmp_path):
    for run_number in (1, 2):
        lines_df = spark.range(0, 30, numPartitions=1).selectExpr(
            "concat('1,2,3,night,', id) raw_line"
        )
        lines_df.write.mode("append").parquet(f"{tmp_path}/sensor_csv_lines.parquet")
        assert (
            streams.stream_csv_ingest(spark, str(tmp_path), f"{tmp_path}/work").count()
            == 30 * run_number
        )


@pytest.mark.parametrize("n_files", [1, 2, 3])
def test_resumed_backfill_processes_new_files_and_reuses_persisted_values(
    spark, tmp_path, n_files
):
    def append_and_backfill(first_id):
        ids_df = spark.range(first_id, first_id + 30, numPartitions=n_files).toDF(
            "point_id"
        )
        ids_df.write.mode("append").parquet(f"{tmp_path}/points_b.parquet")
        backfill = Backfill(spark, str(tmp_path), f"{tmp_path}/work")
        run_available_now(
            append_to(
                backfill.replay("points_b", ["point_id"]),
                backfill.output,
                backfill.checkpoint,
            )
        )
        return backfill.decided("first_id", lambda: first_id), rows(
            spark.read.parquet(backfill.output)
        )

    append_and_backfill(0)
    first_id, output_rows = append_and_backfill(30)
    assert first_id == 0
    assert_same_rows(output_rows, rows(spark.range(60)))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (streams.stream_daily_rmse, streams_sql.DAILY_ERRORS),
        (streams.stream_regression_refit, streams_sql.FINAL_MODELS),
        (streams.stream_prediction_upsert, streams_sql.LATEST_PREDICTIONS),
        (streams.stream_similarity_match, streams_sql.MATCHED_POINTS),
    ],
    ids=["errors", "lines", "predictions", "matches"],
)
def test_job_resumes_after_mid_run_crash(spark, awkward_dir, tmp_path, job, statement):
    original_publish = SharedPath.publish_text

    def fail_on_second_batch(*args):
        if (tmp_path / "output" / "commits" / "0").exists():
            raise RuntimeError("Simulated crash.")
        original_publish(*args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SharedPath, "publish_text", fail_on_second_batch)
        with pytest.raises(StreamingQueryException, match="Simulated crash"):
            job(spark, awkward_dir, str(tmp_path))
    resumed_rows = rows(job(spark, awkward_dir, str(tmp_path)))
    assert_same_rows(resumed_rows, run_sql(awkward_dir, statement).fetchall())


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_csv_ingest,
        streams.stream_solar_scoring,
        streams.stream_text_scoring,
    ],
    ids=lambda job: job.__name__,
)
def test_replayed_batch_does_not_append_duplicates(spark, awkward_dir, tmp_path, job):
    first_run_rows = rows(job(spark, awkward_dir, str(tmp_path)))
    # Delete the last checkpoint commit to simulate a stream that stopped just before writing it.
    commits_dir = tmp_path / "checkpoint" / "commits"
    last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
    assert last_batch_id > 0
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()
    assert_same_rows(rows(job(spark, awkward_dir, str(tmp_path))), first_run_rows)


def test_scoring_resumes_from_checkpoint(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "id int, x double")
    model_path = f"{tmp_path}/model"
    DOUBLING_MODEL.save(spark, model_path)
    for records in ([(1, 1.0), (2, math.nan)], [(1, 1.0), (3, 4.0)]):
        harness.deliver(*records)
        run_available_now(
            scoring.score_rows(
                harness.stream(), ["id"], model_path, harness.table, harness.checkpoint
            )
        )
    expected = [(1, 1.0, 2.0), (1, 1.0, 2.0), (3, 4.0, 8.0)]
    assert_same_rows(rows(spark.read.parquet(harness.table)), expected)


def test_late_row_is_counted_once_for_its_event_date(spark, tmp_path, drain_with_crash):
    harness = FileStreamHarness(spark, tmp_path, "at timestamp_ntz, x double, y double")
    table = BatchTable(spark, harness.table, monitoring.DAILY_ERROR_COLUMNS)

    def build_writer():
        stream_df = harness.stream()
        return monitoring.track_daily_error(
            stream_df, DOUBLING_MODEL, "y", "at", table, harness.checkpoint
        )

    harness.deliver(
        (datetime(2024, 1, 1, 23, 59), 1.0, 3.0), (datetime(2025, 6, 1), 1.0, 0.0)
    )
    run_available_now(build_writer())
    harness.deliver((datetime(2024, 1, 1), 0.0, 7.0), (None, 0.0, 9.0))
    drain_with_crash(build_writer)
    expected = [(date(2024, 1, 1), 2, 50.0, 5.0), (date(2025, 6, 1), 1, 4.0, 2.0)]
    assert_same_rows(rows(table.read()), expected)


def test_incremental_refit_matches_batch_fit(spark, tmp_path, drain_with_crash):
    harness = FileStreamHarness(spark, tmp_path, "x double, y double")
    table = BatchTable(spark, harness.table, LINE_COLUMNS)

    def build_writer():
        return monitoring.refit_lines(
            harness.stream(), "x", "y", [0, 100], table, harness.checkpoint
        )

    def run_batch_fit():
        return rows(fit_lines(spark.read.parquet(harness.path), "x", "y", [0, 100]))

    harness.deliver((1.0, 5.0), (2.0, 9.0))
    run_available_now(build_writer())
    assert_same_rows(rows(table.read()), run_batch_fit())
    harness.deliver((7.0, 0.0))
    drain_with_crash(build_writer)
    assert_same_rows(rows(table.read()), run_batch_fit())


def test_upsert_ignores_stale_versions(spark, tmp_path, drain_with_crash):
    harness = FileStreamHarness(spark, tmp_path, "id bigint, version int, x double")
    table = BatchTable(spark, harness.table, f"{harness.columns}, prediction double")

    def build_writer():
        stream_df = harness.stream()
        return scoring.upsert_predictions(
            stream_df, "id", "version", DOUBLING_MODEL, table, harness.checkpoint
        )

    harness.deliver((1, 5, 1.0), (2, 5, 1.0), (3, 5, 1.0), (-4, 5, 1.0))
    run_available_now(build_writer())
    harness.deliver((1, 4, 9.0), (2, 6, math.inf), (3, 5, 2.0), (3, 5, math.nan))
    drain_with_crash(build_writer)
    expected = [
        (1, 5, 1.0, 2.0),
        (2, 6, None, None),
        (3, 5, 2.0, 4.0),
        (-4, 5, 1.0, 2.0),
    ]
    assert_same_rows(rows(scoring.latest_versions(table.read())), expected)


def test_upsert_writes_only_batch_rows_until_compaction(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint, version int")
    n_written = []
    for batch_id in range(9):
        batch_df = spark.range(0, 10_000, 100 if batch_id else 1).withColumn(
            "version", F.lit(batch_id)
        )
        table.append(batch_id, batch_df, scoring.latest_versions)
        (batch_dir,) = tmp_path.glob(f"batch-{batch_id}-*")
        n_written.append(spark.read.parquet(str(batch_dir)).count())
    assert (
        n_written == [10_000, *[100] * 6, 10_000, 100]
        and table.read().count() == 10_100
    )
    expected = [(n, 0 if n % 100 else 8) for n in range(10_000)]
    assert_same_rows(rows(scoring.latest_versions(table.read())), expected)


@pytest.mark.parametrize("n_arriving", [1, 3000])
def test_batch_join_does_not_shuffle_large_index(spark, n_arriving):
    reference_df = spark.range(600).selectExpr(
        "id", "array(IF(id < 200, id / 1e4, id)) AS v"
    )
    batch_df = spark.range(n_arriving).selectExpr("id", "array(id * 40 + 0.25D) AS v")
    with session_settings(spark, {BROADCAST_BYTES.key: 2000, PAIRS_PER_TASK.key: 900}):
        index = PointIndex.build(reference_df, "id", "v", width=1, max_distance=1.0)
        pairs_df = index.for_many_joins()(batch_df, "id", "v")
        plan = get_physical_plan(pairs_df)
        assert_same_rows(rows(pairs_df), rows(index.join(batch_df, "id", "v")))
    index_plan_lines = [
        line for line in plan.splitlines() if not line.lstrip().startswith(":")
    ]
    assert "Bucketed: true" in index_plan_lines[-1] and "Exchange" not in "".join(
        index_plan_lines
    )
    assert ("SelectedBucketsCount: 8 out of 8" in plan) == (n_arriving > 1)


def test_matches_are_appended_once(spark, tmp_path, drain_with_crash):
    harness = FileStreamHarness(spark, tmp_path, "id int, v array<double>")
    table = BatchTable(spark, harness.table, "id_a int, id_b int, distance double")
    reference_df = local_frame(spark, [(1, [0.0]), (2, [9.0])], harness.columns)
    index = PointIndex.build(reference_df, "id", "v", width=1, max_distance=1.0)

    def build_writer():
        return match_points(
            harness.stream(), "id", "v", index, table, harness.checkpoint
        )

    harness.deliver((7, [0.5]))
    run_available_now(build_writer())
    harness.deliver((8, [9.0]), (9, [5.0]))
    drain_with_crash(build_writer)
    assert_same_rows(rows(table.read()), [(1, 7, 0.5), (2, 8, 0.0)])


def test_merge_rewrites_only_affected_buckets(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    for batch_id, batch_df in enumerate([spark.range(30), spark.range(25, 35)]):
        table.merge(
            batch_id,
            batch_df,
            F.expr("id DIV 10"),
            lambda merged_df: merged_df.distinct(),
        )
    batch_id_col = F.regexp_extract("_metadata.file_path", r"batch-(\d+)", 1).cast(
        "int"
    )
    expected = [(n, int(n >= 20)) for n in range(35)]
    assert_same_rows(rows(table.read().select("id", batch_id_col)), expected)
