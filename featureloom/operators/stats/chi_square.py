"""Pearson's chi-square test of independence and chi-square feature selection.

Contingency tables stay distributed and store only non-empty cells, so there is no limit on
feature cardinality.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureloom.errors import NotEnoughRows
from featureloom.functions.arrays import posexplode_once
from featureloom.operators.features.discretize import QuantileBuckets
from featureloom.operators.features.vectors import as_array, slice_vectors
from featureloom.operators.prepare import keep_finite
from featureloom.operators.stats.distributions import chi_square_tail
from featureloom.operators.stats.ranks import exact_quantiles, coarsen_for_quantiles
from featureloom.operators.storable import Storable
from featureloom.plans.joins import lookup_join
from featureloom.plans.storage import gather, materialize

# Smaller p-values are reported as 0. On large tables most underflow anyway, and the test
# statistic is a better way to rank those features.
MIN_P_VALUE = 1e-9


class ChiSquare(NamedTuple):
    """Chi-square test result for one feature, identified by slot index or column name."""

    feature: int | str
    n_rows: int
    statistic: float
    dof: int
    p_value: float


def chi_square_of_slots(df: DataFrame, column: str, label: str) -> list[ChiSquare]:
    """Test each slot of a vector or array column against a label, as a categorical feature."""
    slots = posexplode_once(as_array(df, column)).alias("feature", "value")
    exploded_df = df.filter(F.isnotnull(label)).select(
        slots, F.col(label).alias("label")
    )
    return _chi_square_of_cells(_count_cells(exploded_df))


def chi_square_of_bins(
    df: DataFrame, columns: Sequence[str], label: str, n_bins: int
) -> list[tuple[ChiSquare, QuantileBuckets]]:
    """Bin continuous columns at their exact quantiles and test the bins against a label.

    Each column is tested on the labelled rows where it is finite. Both the quantiles and the bins
    are derived from the column's value counts.
    """
    labelled_df = coarsen_for_quantiles(df.filter(F.isnotnull(label)), columns, n_bins)
    feature_map = F.map_from_arrays(
        F.lit(list(columns)), F.array(*columns).cast("array<double>")
    )
    long_df = labelled_df.select(F.explode(feature_map), label).toDF(
        "feature", "value", "label"
    )
    counts_df = _count_cells(keep_finite(long_df, ["value"]))
    buckets = {
        name: QuantileBuckets(edges)
        for name, edges in exact_quantiles(counts_df, n_bins).items()
    }
    bin_index = F.lit(None).cast("int")
    for name, bins in buckets.items():
        bin_index = F.when(F.col("feature") == name, bins.bucket("value")).otherwise(
            bin_index
        )
    grouped_bins = counts_df.withColumn("value", bin_index).groupBy(
        "feature", "value", "label"
    )
    results = _chi_square_of_cells(grouped_bins.agg(F.sum("n").alias("n")))
    return [(result, buckets[result.feature]) for result in results]


def chi_square_of_terms(df: DataFrame, tokens_col: str, label: str) -> DataFrame:
    """Test each term's presence in a row's tokens against a binary (0/1) label.

    Returns ``term``, ``n_positive`` and ``n_negative`` (document frequency per class) and
    ``statistic``.
    """
    class_counts = [
        F.count_if(F.col(label) == 1).alias("n_positive"),
        F.count_if(F.col(label) == 0).alias("n_negative"),
    ]
    positives, negatives = map(float, df.agg(*class_counts).first())
    terms_df = df.select(label, F.explode(F.array_distinct(tokens_col)).alias("term"))

    n_rows = positives + negatives
    doc_freq = F.col("n_positive") + F.col("n_negative")
    cross_diff = F.col("n_positive") * negatives - F.col("n_negative") * positives
    denominator = doc_freq * (n_rows - doc_freq) * (positives * negatives)
    statistic = F.coalesce(
        F.try_divide(cross_diff * cross_diff * n_rows, denominator), F.lit(0.0)
    )
    return (
        terms_df.groupBy("term").agg(*class_counts).withColumn("statistic", statistic)
    )


@dataclass(frozen=True)
class ChiSquareSelector(Storable):
    """Selects the slots most significantly associated with a label, in ascending slot order."""

    slots: tuple[int, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, column: str, label: str, n_slots: int
    ) -> "ChiSquareSelector":
        """Select slots by lowest p-value, breaking ties by higher statistic, then lower index."""
        results = chi_square_of_slots(df, column, label)
        if not results:
            raise NotEnoughRows(f"There are no labelled vectors in {column}.")

        def sort_key(result: ChiSquare) -> tuple:
            # Round so that floating-point summation order cannot affect tie-breaking.
            return (
                float(f"{result.p_value:.9e}"),
                -float(f"{result.statistic:.11e}"),
                result.feature,
            )

        return cls(
            tuple(sorted(r.feature for r in sorted(results, key=sort_key)[:n_slots]))
        )

    def transform(self, df: DataFrame, column: str, output: str) -> DataFrame:
        """Reduce a vector column to the selected slots."""
        return slice_vectors(df, column, output, self.slots)


def _count_cells(df: DataFrame) -> DataFrame:
    counts_df = df.groupBy("feature", "value", "label").agg(F.count("*").alias("n"))
    return materialize(counts_df, "contingency")


def _chi_square_of_cells(cells_df: DataFrame) -> list[ChiSquare]:
    """Test each feature from its contingency counts: ``n`` by ``feature``, ``value``, ``label``."""
    feature_window = Window.partitionBy("feature")
    label_totals_df = (
        cells_df.groupBy("feature", "label")
        .agg(F.sum("n").alias("n_label"))
        .withColumn("n_rows", F.sum("n_label").over(feature_window))
        .withColumn("n_labels", F.count("*").over(feature_window))
    )
    n_value = F.col("n_value")
    n_rows = F.col("n_rows")
    expected = n_value * (F.col("n_label") / n_rows)
    nonempty_contribution = F.sum((F.col("n") - expected) ** 2 / expected)
    # An empty cell contributes its expected count.
    empty_contribution = n_value * ((n_rows - F.sum("n_label")) / n_rows)
    stats_df = (
        lookup_join(
            cells_df,
            gather(label_totals_df, "label-totals"),
            ["feature", "label"],
            "inner",
        )
        .withColumn("n_value", F.sum("n").over(Window.partitionBy("feature", "value")))
        .groupBy("feature", "value", "n_value", "n_rows", "n_labels")
        .agg((nonempty_contribution + empty_contribution).alias("statistic"))
        .groupBy("feature", "n_rows", "n_labels")
        .agg(F.sum("statistic"), F.count("*"))
    )
    results = []
    for feature, row_count, n_labels, statistic, n_values in sorted(stats_df.collect()):
        dof = (n_values - 1) * (n_labels - 1)
        p_value = chi_square_tail(statistic, dof)
        reported_p = p_value if p_value >= MIN_P_VALUE else 0.0
        results.append(
            ChiSquare(feature, row_count, statistic if dof else 0.0, dof, reported_p)
        )
    return results
