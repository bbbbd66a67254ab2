"""Resample sources to target mixture weights using entropy balancing (Hainmueller, 2012).

The sampling rates meet each source's token target while minimizing the relative entropy to
sampling every document once. The solution has one Lagrange multiplier per token constraint and
tilts the rates exponentially: ``rate = min(max_copies, exp(tilt * size))``. Newton's method finds
the multipliers on the convex dual. Each iteration is one aggregation that sums the gradient and
curvature over the histogram of document sizes. Per-source state stays in DataFrames throughout, so
the number of sources is not limited.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.names import ColumnOrName
from featureloom.functions.numeric import finite_or_null
from featureloom.llm.prefix_sums import add_exclusive_prefix_sum
from featureloom.llm.rows import named, restore, stash_input_columns, uniform_draw
from featureloom.plans.joins import lookup_join
from featureloom.plans.storage import SizedTable, gather, materialize

# Relative convergence tolerance. The rounding step absorbs the residual token error.
_TOLERANCE = 1e-4
_MAX_NEWTON_STEPS = 100

# Effectively infinite tilt: it drives the rate of every non-empty document to 0 or to the cap.
_MAX_TILT = 1000.0


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: ColumnOrName,
    *,
    budget: float = 1.0,
    max_copies: int = 2,
    source_column: str = "source",
    id_column: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each document so per-source tokens match ``weights``.

    ``weights`` has columns ``source`` and ``weight``. ``budget`` times the total token count is
    allocated to sources in proportion to weight. Each target is capped at ``max_copies`` times the
    source's size; the excess is redistributed to the other sources by weight, up to their caps.

    Adds ``size``, ``source_size``, ``target`` (per source), ``rate`` and ``copies`` (the rate
    rounded up or down). Each source's sampled tokens are within half a document of its target.

    Null is treated as a regular source. Weights of duplicate sources are summed, and a source
    without a positive finite weight is not sampled. A null or negative size counts as 0, and such a
    document is sampled once. Duplicate rows are separate documents. The random draw depends only on
    seed, id and size, so reruns are deterministic. ``docs`` is read three times; persist it first
    if it is expensive to compute.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "The budget must not be negative, and one copy must be allowed."
        )
    df = stash_input_columns(
        docs,
        source=_null_safe_key(named(source_column)),
        size=F.greatest(named(size).cast("bigint"), F.lit(0)),
        id=id_column,
    )
    histogram = materialize(
        df.groupBy("source", "size").agg(F.count("*").alias("n")), "sizes"
    )
    sources = _allocate_token_targets(
        _aggregate_weighted_sources(histogram, weights), budget, max_copies
    )
    tilts = _solve_tilts(histogram, sources, max_copies)

    with_tilts = lookup_join(df, tilts, ["source"], "inner", row_counts=tilts.df)
    with_copies = _round_rates(
        with_tilts.withColumn("rate", _sampling_rate(max_copies)), seed
    )
    output_columns = ("size", "source_size", "target", "rate", "copies")
    return restore(with_copies, docs, **{name: name for name in output_columns})


def repeat_copies(df: DataFrame) -> DataFrame:
    """Explode each row of the ``mix_sources`` output into ``copies`` rows, indexed by ``copy``."""
    copy_indices = F.when(
        F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)
    )
    return df.withColumn("copy", F.explode(copy_indices))


def _null_safe_key(source: Column) -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return F.struct(source.cast("string").alias("name"))


def _aggregate_weighted_sources(histogram: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the document count ``n``, ``source_size`` and ``weight`` for each ``source``."""
    valid_weight = F.greatest(
        finite_or_null(F.col("weight").cast("double")), F.lit(0.0)
    )
    weights_by_source = weights.groupBy(_null_safe_key(F.col("source")).alias("source"))
    sizes = histogram.groupBy("source").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("size")).alias("source_size")
    )
    weighted = sizes.join(
        weights_by_source.agg(F.sum(valid_weight).alias("weight")), "source", "left"
    )
    return gather(weighted.fillna({"weight": 0.0}), "sources").df


def _allocate_token_targets(
    sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate tokens by weighted water-filling until the budget is spent or all sources are capped."""
    weight = F.col("weight")
    capacity = F.col("source_size").cast("double") * max_copies
    level = 0.0
    while True:
        is_capped = weight * level >= capacity
        remaining = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        (next_level,) = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(weight * level, capacity))
        level = next_level


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies))
    )
    return F.when(F.col("weight") > 0, capped_rate).otherwise(0.0)


def _solve_tilts(
    histogram: DataFrame, sources: DataFrame, max_copies: int
) -> SizedTable:
    """Solve for each source's ``tilt`` and add ``whole``, its token count with floored rates."""
    target = F.col("target")
    source_size = F.col("source_size")
    initial_tilt = (
        F.when(target <= 0, -_MAX_TILT)
        .when(target >= source_size * max_copies, _MAX_TILT)
        .otherwise(0.0)
    )
    # Contributing documents have at least one token, so these bounds bracket the solution.
    low = F.least(F.log(F.try_divide(target, source_size)), F.lit(0.0))
    initial_columns = {
        "tilt": initial_tilt,
        "low": low,
        "high": F.lit(math.log(max_copies)),
    }
    state = gather(sources.withColumns(initial_columns), "tilts")

    rate = _sampling_rate(max_copies)
    tokens = F.col("size").cast("double") * F.col("n_of_size")
    terms = {
        "expected": tokens * rate,
        "curvature": F.when(rate < max_copies, tokens * rate * F.col("size")).otherwise(
            0.0
        ),
        "whole": tokens * F.floor(rate),
    }
    size_counts = histogram.withColumnRenamed("n", "n_of_size")
    state_columns = state.df.columns
    for _ in range(_MAX_NEWTON_STEPS):
        grouped = lookup_join(size_counts, state, ["source"], "inner").groupBy(
            *state_columns
        )
        totals = gather(
            grouped.agg(*(F.sum(terms[name]).alias(name) for name in terms)), "tilts"
        )
        if totals.df.filter(~_is_within_tolerance()).isEmpty():
            return totals
        state = totals.narrowed(_newton_step(totals.df).select(*state_columns))
    raise ArithmeticError(f"The tilts did not settle in {_MAX_NEWTON_STEPS} steps.")


def _is_within_tolerance() -> Column:
    return F.abs(F.col("expected") - F.col("target")) <= _TOLERANCE * F.col("target")


def _newton_step(state: DataFrame) -> DataFrame:
    """Update unconverged tilts, falling back to bisection if a Newton step leaves the bracket."""
    tilt = F.col("tilt")
    expected = F.col("expected")
    target = F.col("target")
    low = F.when(expected < target, tilt).otherwise(F.col("low"))
    high = F.when(expected > target, tilt).otherwise(F.col("high"))
    # Log-sum-exp is nearly linear, so steps in log space need no damping.
    scaled_residual = F.log(F.try_divide(target, expected)) * expected
    newton_tilt = tilt + F.try_divide(scaled_residual, F.col("curvature"))
    bounded_tilt = F.when(newton_tilt.between(low, high), newton_tilt).otherwise(
        (low + high) / 2
    )
    # Round to single precision so that summation order does not affect the next iteration.
    next_tilt = F.when(_is_within_tolerance(), tilt).otherwise(
        bounded_tilt.cast("float").cast("double")
    )
    return state.withColumns({"tilt": next_tilt, "low": low, "high": high})


def _round_rates(df: DataFrame, seed: int) -> DataFrame:
    """Add ``copies`` by Pareto order sampling (Rosén, 1997) of the rates' fractional parts.

    Documents are ranked by the odds ratio of their random draw to their fractional rate. In that
    order, each gets an extra copy while the source's remaining budget covers at least half its size.
    """

    def log_odds(p: Column) -> Column:
        return F.log(F.greatest(p, F.lit(1e-12))) - F.log1p(-p)

    fraction = F.col("rate") - F.floor("rate")
    extra_tokens = F.when(fraction > 0, F.col("size")).otherwise(0)
    sort_key = log_odds(uniform_draw(seed, "id", "size")) - log_odds(fraction)
    ranked = add_exclusive_prefix_sum(
        df.withColumn("turn", sort_key), "source", "turn", extra_tokens, "served"
    )
    remaining_tokens = F.col("target") - F.col("whole") - F.col("served")
    has_extra_copy = (extra_tokens > 0) & (remaining_tokens >= extra_tokens / 2)
    return ranked.withColumn(
        "copies", F.floor("rate").cast("int") + has_extra_copy.cast("int")
    )
