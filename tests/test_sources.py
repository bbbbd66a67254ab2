"""Test reading CSV files as tables. The malformed lines are synthetic test data."""

import pytest

from featureloom.jobs import solar
from featureloom.sources.csv_files import read_inferred, register_table
from featureloom.sources.line_archive import restore_files_with_header
from featureloom.sources.tables import TABLE_COLUMNS
from tests.awkward_tables import SOLAR_HEADER
from tests.support import assert_same_rows, rows


def write_csv_folder(parent, name, *contents):
    folder = parent / name
    folder.mkdir()
    for index, content in enumerate(contents):
        (folder / f"{index}.csv").write_text(content)
    return str(folder)


def test_schema_is_inferred_across_all_files(spark, tmp_path):
    header = "small,large,real,mixed,empty,code\n"
    path = write_csv_folder(
        tmp_path, "in", header + "1,1,1,1,,007", header + "-2,3000000000,NaN,ERR,,8"
    )
    df = read_inferred(spark, path, header=True, keep_as_text=["code"])
    dtypes = [dtype for _, dtype in df.dtypes]
    assert dtypes == ["int", "bigint", "double", "string", "string", "string"]
    assert_same_rows(rows(df.select("code")), [("007",), ("8",)])


def test_compare_regressions_builds_report_from_csv_exports(spark, tmp_path):
    contents = (
        f"{SOLAR_HEADER}\n1,1,{x},{y},9,clear\n" for x, y in ((0, 0), (10, 200))
    )
    report = solar.compare_regressions(
        spark, write_csv_folder(tmp_path, "exports", *contents)
    )
    assert_same_rows(
        rows(report), [(0.0, 2, 20.0, 0.0, 0.0), (100.0, 2, 10.0, 50.0, 50.0)]
    )


def test_register_table_replaces_external_table_and_keeps_its_files(spark, tmp_path):
    old_path = write_csv_folder(tmp_path, "old", "1\n")
    new_path = write_csv_folder(tmp_path, "new", "n\n2\n")
    assert rows(register_table(spark, "numbers", old_path, "n int", header=False)) == [
        (1,)
    ]
    register_table(spark, "numbers", new_path, "n int", header=True)
    assert rows(spark.sql("SELECT * FROM numbers")) == [(2,)]
    assert (tmp_path / "old" / "0.csv").read_text() == "1\n"


def test_register_table_does_not_drop_managed_table(spark, tmp_path):
    spark.range(1).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="MANAGED"):
        register_table(spark, "precious", str(tmp_path), "id int", header=False)
    assert rows(spark.table("precious")) == [(0,)]


def test_restore_rejects_archived_files_with_mismatched_headers(spark):
    lines = spark.createDataFrame(
        [(1, 1, "a,b"), (2, 1, "b,a")], TABLE_COLUMNS["solar_csv_lines"]
    )
    with pytest.raises(Exception, match="Expected the header a,b but found b,a"):
        restore_files_with_header(lines)


@pytest.mark.parametrize("stray", ["ERR", "1.5"])
def test_malformed_field_does_not_corrupt_other_record_ids(spark, tmp_path, stray):
    # The malformed line is synthetic test data.
    lines = [SOLAR_HEADER, "12.0,9007199254740993,1,2,3,a", f"{stray},{stray},1,2,3,b"]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    ids = solar.load_exports(spark, str(tmp_path)).select("station_no", "epoch_ms")
    assert_same_rows(rows(ids), [(12, 9007199254740993), (None, None)])


def test_scientific_notation_is_inferred_as_double(spark, tmp_path):
    (tmp_path / "numbers.csv").write_text("x\n1.5e1\n7")
    df = read_inferred(spark, str(tmp_path), header=True)
    assert df.dtypes == [("x", "double")] and rows(df) == [(15.0,), (7.0,)]
