"""Expressions for transforming and exploding array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from featureloom.functions.names import ColumnOrName


def explode_once(array: ColumnOrName) -> Column:
    """Apply ``explode`` without re-evaluating an expensive array expression.

    When exploding a plain column reference, Spark adds a filter for empty arrays and inlines the
    column's expression into it twice. Wrapping the column in ``concat`` avoids that filter.
    """
    return F.explode(F.concat(array))


def posexplode_once(array: ColumnOrName) -> Column:
    """Apply ``posexplode`` without re-evaluating the array expression; see ``explode_once``."""
    return F.posexplode(F.concat(array))


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once per row and binds it to ``name`` in ``body``.

    Without this, an expression inside a lambda is re-evaluated for every array element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def transform_runs_sql(array: str, body: str) -> str:
    """Build SQL that maps each run of equal elements in the named array to ``body``.

    In ``body``, ``{start}`` is the run's zero-based start index and ``{length}`` is its length.
    On a sorted array, this groups the elements without a shuffle.
    """
    positions = f"slice(sequence(0, array_size({array})), 2, array_size({array}))"
    run_ends = f"filter({positions}, n -> NOT ({array}[n - 1] <=> get({array}, n)))"
    start = "coalesce(get(run_ends, run - 1), 0)"
    run_expr = body.format(start=start, length=f"(run_end - {start})")
    return let(
        "run_ends", run_ends, f"transform(run_ends, (run_end, run) -> {run_expr})"
    )
