"""Means and covariances: the sufficient statistics for correlation, PCA and least squares.

They are computed in one pass with Spark's online covariance, which is numerically stable when
values are large relative to their spread. Only the width-by-width result is collected.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from featureloom.errors import NotEnoughRows
from featureloom.functions.arrays import posexplode_once
from featureloom.functions.names import quoted
from featureloom.operators.features.vectors import as_array
from featureloom.plans.storage import gather

# A covariance matrix of this width takes 32 MB. Hashed vectors are far wider; slice them first.
MAX_WIDTH = 2048


@dataclass(frozen=True, eq=False)
class Moments:
    """Row count, means and population covariance matrix for a set of variables.

    All covariances of a constant variable are exactly zero, with no floating-point error.
    """

    n_rows: int
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def deviation(self) -> np.ndarray:
        """The population standard deviation of each variable."""
        return np.sqrt(np.diag(self.covariance))

    def correlation(self) -> np.ndarray:
        """Return the Pearson matrix: 1 on the diagonal, NaN elsewhere for constant variables."""
        stddev = np.where(self.deviation > 0, self.deviation, np.nan)
        matrix = np.clip(self.covariance / np.outer(stddev, stddev), -1.0, 1.0)
        np.fill_diagonal(matrix, 1.0)
        return matrix

    def of(self, indices: Sequence[int]) -> "Moments":
        """Return the moments of the variables at the given indices."""
        subset = list(indices)
        return Moments(
            self.n_rows, self.mean[subset], self.covariance[np.ix_(subset, subset)]
        )


def column_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of a small number of finite numeric columns."""
    return _to_moments(df.agg(*_column_summaries(columns)).first())


def column_moments_by(
    df: DataFrame, columns: Sequence[str], by: str
) -> dict[str, Moments]:
    """Compute moments per value of the low-cardinality column ``by``, such as train and test."""
    rows = df.groupBy(by).agg(*_column_summaries(columns)).collect()
    return {group: _to_moments(summaries) for group, *summaries in rows}


def group_means(
    df: DataFrame, columns: Sequence[str], by: str
) -> tuple[DataFrame, Moments]:
    """Compute per-group ``n_rows`` and column means, plus the global moments, in one pass."""
    agg_df = df.groupBy(by).agg(F.array(*_column_summaries(columns)).alias("summaries"))
    groups_df = gather(agg_df, "group-moments").df
    width = len(columns)
    summaries = [F.col("summaries")[i] for i in range(width)]
    n_rows = summaries[0]["n_rows"]

    def weighted_mean(value: Column) -> Column:
        return F.sum(n_rows * value) / F.sum(n_rows)

    global_means = groups_df.agg(
        *(weighted_mean(summary["mean"]) for summary in summaries)
    ).first()
    deltas = [
        summary["mean"] - F.lit(mean) for summary, mean in zip(summaries, global_means)
    ]

    def merge_summaries(i: int) -> Column:
        covariances = (
            summaries[i]["covariances"][offset]
            + deltas[i] * deltas[(i + offset) % width]
            for offset in _circular_offsets(width)
        )
        return F.struct(
            F.zeroifnull(F.sum(n_rows)).alias("n_rows"),
            weighted_mean(summaries[i]["mean"]).alias("mean"),
            F.min(summaries[i]["low"]).alias("low"),
            F.max(summaries[i]["high"]).alias("high"),
            F.array(*map(weighted_mean, covariances)).alias("covariances"),
        )

    mean_cols = (
        summary["mean"].alias(name) for summary, name in zip(summaries, columns)
    )
    moments = _to_moments(groups_df.agg(*map(merge_summaries, range(width))).first())
    return groups_df.select(by, n_rows.alias("n_rows"), *mean_cols), moments


def vector_moments(df: DataFrame, column: str, width: int) -> Moments:
    """Compute the moments of the slots in a vector or array column of finite values."""
    if width > MAX_WIDTH:
        raise ValueError(
            f"Covariances are limited to a width of {MAX_WIDTH}, got {width}."
        )
    exploded_df = df.select(as_array(df, column).alias("entries")).select(
        "entries", posexplode_once("entries").alias("slot", "value")
    )
    others = [
        f"get(entries, (slot + {offset}) % {width})"
        for offset in _circular_offsets(width)
    ]
    rows = (
        exploded_df.groupBy("slot").agg(_moment_aggregates("value", others)).collect()
    )
    if rows and (
        len(rows) != width or len({summary.n_rows for _, summary in rows}) > 1
    ):
        raise ValueError(f"{column} holds vectors whose width is not {width}.")
    return _to_moments([summary for _, summary in sorted(rows)])


def _circular_offsets(width: int) -> range:
    """Return offsets such that ``(i, (i + offset) % width)`` covers every unordered pair."""
    return range(width // 2 + 1)


def _column_summaries(columns: Sequence[str]) -> list[Column]:
    names = [quoted(name) for name in columns]
    width = len(columns)
    return [
        _moment_aggregates(
            name, [names[(i + offset) % width] for offset in _circular_offsets(width)]
        )
        for i, name in enumerate(names)
    ]


def _moment_aggregates(value: str, others: Sequence[str]) -> Column:
    """Build a struct of a variable's count, mean, min, max and covariances with ``others``."""
    covariances = ", ".join(f"covar_pop({value}, {other})" for other in others)
    return F.expr(
        f"named_struct('n_rows', count(1), 'mean', avg({value}), 'low', min({value}), "
        f"'high', max({value}), 'covariances', array({covariances}))"
    )


def _to_moments(summaries: Sequence[Row]) -> Moments:
    """Build ``Moments`` from per-variable summaries, filling in the symmetric covariance matrix."""
    if not summaries or summaries[0].n_rows == 0:
        raise NotEnoughRows("There are no rows to summarise.")
    covariance = np.zeros((len(summaries), len(summaries)))
    for i, summary in enumerate(summaries):
        paired_indices = (i + np.arange(len(summary.covariances))) % len(summaries)
        covariance[i, paired_indices] = covariance[paired_indices, i] = (
            summary.covariances
        )
    varies = np.array([summary.low != summary.high for summary in summaries])
    mean = np.where(varies, [s.mean for s in summaries], [s.low for s in summaries])
    return Moments(
        summaries[0].n_rows, mean, np.where(np.outer(varies, varies), covariance, 0.0)
    )
