"""List the available jobs, or run one and display or save its result."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from featureloom.jobs.base import Job
from featureloom.jobs.catalog import discover_jobs
from featureloom.jobs.loggers import compare_period_classifiers
from featureloom.jobs.solar import compare_regressions
from featureloom.plans.storage import scratch_scope
from featureloom.session import build_session

# These reports read a directory of raw CSV files instead of a directory of tables.
CSV_REPORTS = (compare_regressions, compare_period_classifiers)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI with all discovered jobs and the CSV reports."""
    run_cli([*discover_jobs().values(), *CSV_REPORTS], argv)


def run_cli(jobs: Sequence[Job], argv: Sequence[str] | None = None) -> None:
    """Run the CLI for ``jobs``, each of which takes a SparkSession and an input directory."""
    jobs_by_name = {job.__name__: job for job in jobs}
    args = _build_parser(sorted(jobs_by_name)).parse_args(argv)
    if args.command == "list":
        for name, job_fn in jobs_by_name.items():
            print(f"{name:32}{inspect.getdoc(job_fn).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("featureloom").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    with scratch_scope(spark):
        result = jobs_by_name[args.job](spark, args.folder, **dict(args.option))
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(truncate=60)


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="featureloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="say what each job does")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=job_names, metavar="JOB")
    run_parser.add_argument("folder", help="the folder with the input")
    run_parser.add_argument(
        "--output", help="a new folder for the result; without it, rows are shown"
    )
    run_parser.add_argument(
        "--option",
        action="append",
        default=[],
        type=_option,
        help="a parameter of the job as NAME=VALUE; the value is JSON or plain text",
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set one"
    )
    run_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting as KEY=VALUE",
    )
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _option(text: str) -> tuple[str, object]:
    name, value = _setting(text)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
