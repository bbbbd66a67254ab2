"""Jobs that ingest raw solar station CSV exports and regress power on temperature.

The exports have a header but no schema. The ``csv_path`` helpers accept any directory of exports;
the jobs restore that directory from the ``solar_csv_lines`` archive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.functions.numeric import parse_integer
from featureloom.jobs.base import job
from featureloom.jobs.inputs import OLS_AND_RIDGE_REG_PARAMS
from featureloom.operators import prepare
from featureloom.operators.models.regression import (
    LINE_COLUMNS,
    LinearModel,
    fit_lines,
    fit_ridge_path,
)
from featureloom.operators.stats.moments import group_means
from featureloom.plans.storage import materialize
from featureloom.sources.csv_files import read_inferred
from featureloom.sources.line_archive import restore_files_with_header
from featureloom.sources.tables import read_table

MODEL_NAMES = ("plain", "ridge")

_COLUMN_REPORT_SCHEMA = (
    "pos int, column_name string, data_type string, n_filled bigint, n_null bigint"
)


def load_exports(spark: SparkSession, csv_path: str) -> DataFrame:
    """Load records with no missing fields and finite temperature and power as a typed DataFrame.

    A single non-numeric value makes schema inference type a column as string, so numeric columns
    are cast explicitly. A single fractional value would widen an ID column to double and lose
    precision, so IDs are read as strings and then parsed.
    """
    string_cols = ["station no", "epoch ms", "sky note"]
    inferred = read_inferred(spark, csv_path, header=True, keep_as_text=string_cols)
    complete = prepare.drop_nulls(prepare.sanitize_column_names(inferred))
    typed = complete.withColumns(
        {name: parse_integer(name) for name in ("station_no", "epoch_ms")}
        | {
            name: F.col(name).try_cast("double")
            for name in ("temp", "solarpower", "raw_adc_count")
        }
    )
    return prepare.keep_finite(typed, ["temp", "solarpower"])


def load_examples(spark: SparkSession, csv_path: str) -> DataFrame:
    """Load cleaned records with ``temperature`` as the feature and solar power as ``label``."""
    return load_exports(spark, csv_path).selectExpr(
        "station_no", "epoch_ms", "temp AS temperature", "solarpower AS label"
    )


def compare_regressions(spark: SparkSession, csv_path: str) -> DataFrame:
    """Fit OLS and ridge models on a directory of exports and report their training RMSE."""
    return fit_lines(
        load_examples(spark, csv_path), "temperature", "label", OLS_AND_RIDGE_REG_PARAMS
    )


def _restore_exports(spark: SparkSession, data_dir: str) -> str:
    return restore_files_with_header(read_table(spark, data_dir, "solar_csv_lines"))


@job(LINE_COLUMNS)
def solar_regression_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the RMSE of OLS and ridge regressions of solar power on temperature."""
    return compare_regressions(spark, _restore_exports(spark, data_dir))


@job(
    "station_no bigint, epoch_ms bigint, temperature double, label double, "
    "prediction_plain double, prediction_ridge double"
)
def solar_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict power for each cleaned export record with the OLS and ridge models."""
    examples = materialize(
        load_examples(spark, _restore_exports(spark, data_dir)), "examples"
    )
    models = fit_ridge_path(
        examples, ["temperature"], "label", OLS_AND_RIDGE_REG_PARAMS
    )
    return examples.withColumns(
        {
            f"prediction_{name}": model.prediction()
            for name, model in zip(MODEL_NAMES, models)
        }
    )


@job(
    "degree bigint, n_rows bigint, mean_temperature double, mean_solarpower double, "
    "mean_plain double, mean_ridge double"
)
def solar_fit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average measured and predicted power per one-degree temperature bin for plotting."""
    examples = load_examples(spark, _restore_exports(spark, data_dir))
    binned = examples.withColumn("degree", F.floor("temperature"))
    bin_means, moments = group_means(binned, ["temperature", "label"], "degree")
    # For a linear model, the mean prediction equals the prediction at the feature mean.
    models = (
        LinearModel.solve(moments, ["temperature"], reg_param)
        for reg_param in OLS_AND_RIDGE_REG_PARAMS
    )
    return bin_means.withColumns(
        {f"mean_{name}": model.prediction() for name, model in zip(MODEL_NAMES, models)}
    ).withColumnsRenamed(
        {"temperature": "mean_temperature", "label": "mean_solarpower"}
    )


@job(
    "station_no bigint, epoch_ms bigint, temp double, solarpower double, raw_adc_count double, "
    "sky_note string"
)
def solar_csv_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete export records as a typed DataFrame with sanitized column names."""
    return load_exports(spark, _restore_exports(spark, data_dir))


@job(_COLUMN_REPORT_SCHEMA)
def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export column's inferred type and its non-null and null counts."""
    exports = read_inferred(spark, _restore_exports(spark, data_dir), header=True)
    return prepare.describe_columns(exports)


@job(_COLUMN_REPORT_SCHEMA)
def sanitize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile export columns, with names sanitized for unquoted use in SQL and model formulas."""
    exports = read_inferred(spark, _restore_exports(spark, data_dir), header=True)
    return prepare.describe_columns(prepare.sanitize_column_names(exports))
