"""Model evaluation metrics, returned as DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.functions.numeric import is_binary
from featureloom.plans.ordering import running_totals


def regression_errors(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``mean_residual`` (label - prediction) and ``rmse`` for each group."""
    residual = F.col(label) - F.col(prediction)
    return df.groupBy(*by).agg(
        F.count(residual).alias("n_rows"),
        F.avg(residual).alias("mean_residual"),
        F.sqrt(F.avg(residual * residual)).alias("rmse"),
    )


def roc_curve(df: DataFrame, score: str, label: str) -> DataFrame:
    """Compute the exact ROC curve, with one ``threshold`` row per distinct score.

    ``true_positives`` and ``false_positives`` count the rows scoring at or above the threshold.
    ``tpr`` and ``fpr`` are the corresponding rates; each is null if its class is absent.
    """
    counts_df = _cumulative_class_counts(df, score, label, by=())
    n_positive, n_negative = counts_df.agg(
        F.sum("positives"), F.sum("negatives")
    ).first()
    return counts_df.select(
        "threshold",
        "true_positives",
        "false_positives",
        F.try_divide("true_positives", F.lit(n_positive)).alias("tpr"),
        F.try_divide("false_positives", F.lit(n_negative)).alias("fpr"),
    )


def roc_auc(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact area under the ROC curve per group.

    ``auc`` is the probability that a positive row scores higher than a negative one, with ties
    counted as 0.5. It is null if either class is absent.
    """
    positives_above = F.col("true_positives") - F.col("positives") / 2
    n_positive = F.coalesce(F.sum("positives"), F.lit(0))
    n_negative = F.coalesce(F.sum("negatives"), F.lit(0))
    n_concordant_pairs = F.sum(F.col("negatives") * positives_above)
    return (
        _cumulative_class_counts(df, score, label, by)
        .groupBy(*by)
        .agg(
            n_positive.alias("n_positive"),
            n_negative.alias("n_negative"),
            F.try_divide(
                n_concordant_pairs, n_positive.cast("double") * n_negative
            ).alias("auc"),
        )
    )


def _cumulative_class_counts(
    df: DataFrame, score: str, label: str, by: Sequence[str]
) -> DataFrame:
    """Count each class per distinct score, with running totals in descending score order."""
    label_error = F.raise_error(
        F.format_string("A label must be 0 or 1, got %s.", label)
    )
    is_positive = F.when(is_binary(label), F.col(label) == 1).otherwise(label_error)
    counts_df = df.groupBy(*by, F.col(score).alias("threshold")).agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )
    totals = {"true_positives": "positives", "false_positives": "negatives"}
    return running_totals(counts_df, [F.desc("threshold")], totals, by)
