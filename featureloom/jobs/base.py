"""The decorator that gives a job its declared output columns."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from featureloom.errors import NotEnoughRows, NothingToLearnFrom
from featureloom.plans.storage import local_frame

Job = Callable[..., DataFrame]

log = logging.getLogger("featureloom.jobs")


def job(columns: str, *, options_decide_columns: bool = False) -> Callable[[Job], Job]:
    """Declare a function of ``(spark, data_dir)`` as a job that returns the DDL ``columns``.

    Its result is narrowed and cast to them, and it is an error if one is absent. Where
    ``options_decide_columns``, they describe the default options and the result is left as it is.
    If the input has too few usable rows for any result, that is an empty table.
    """

    def declare(build: Job) -> Job:
        @wraps(build)
        def run(spark: SparkSession, data_dir: str, *args, **options) -> DataFrame:
            try:
                result = build(spark, data_dir, *args, **options)
            except NotEnoughRows as reason:
                log.warning("%s has no result. %s", build.__name__, reason)
                return local_frame(spark, [], columns)
            if options_decide_columns:
                return result
            schema = StructType.fromDDL(columns)
            if absent := [name for name in schema.names if name not in result.columns]:
                raise ValueError(
                    f"{build.__name__} did not produce the columns {absent}."
                )
            return result.to(schema)

        run.columns = columns
        return run

    return declare


@contextmanager
def fitting_for(rows_to_score: DataFrame) -> Iterator[None]:
    """Make a lack of training rows in this block an error, unless there is nothing to score."""
    try:
        yield
    except NotEnoughRows as reason:
        if rows_to_score.isEmpty():
            raise
        raise NothingToLearnFrom(str(reason)) from reason
