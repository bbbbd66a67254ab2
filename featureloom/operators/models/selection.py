"""Hyperparameter tuning for text classifiers using cross-validation."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.errors import NotEnoughRows
from featureloom.functions.numeric import is_binary
from featureloom.operators.models.classification import (
    TrainingSet,
    logistic_regression,
    score_models,
    run_concurrently,
)
from featureloom.operators.models.evaluation import roc_auc
from featureloom.operators.models.text import TextClassifier, with_token_counts
from featureloom.operators.split import assign_fold
from featureloom.plans.partitions import persisted
from featureloom.plans.storage import local_frame, materialize

REPORT_COLUMNS = (
    "n_slots int, reg_param double, fold int, n_train bigint, n_test bigint, auc double, "
    "mean_auc double, chosen boolean"
)


@dataclass(frozen=True)
class CrossValidationResult:
    """Cross-validation metrics and the best model, refitted on all labelled texts.

    ``report`` has schema ``REPORT_COLUMNS``, with one row per parameter combination and fold.
    """

    report: DataFrame
    model: TextClassifier


def cross_validate_text(
    df: DataFrame,
    key: str,
    widths: Sequence[int],
    reg_params: Sequence[float],
    n_folds: int = 3,
) -> CrossValidationResult:
    """Grid-search ``widths`` and ``reg_params`` on the rows with a ``text`` and binary ``label``.

    All combinations use the same folds. The one with the highest mean ROC AUC is selected, with
    ties resolved in favour of the first listed.
    """
    labelled_df = assign_fold(
        df.filter(is_binary("label") & F.isnotnull("text")), key, n_folds
    )
    counts = labelled_df.groupBy("fold", "label").count().collect()
    if len(counts) < 2 * n_folds:
        raise NotEnoughRows("Every fold needs texts of both classes.")
    sizes = [
        sum(row["count"] for row in counts if row.fold == fold)
        for fold in range(n_folds)
    ]

    penalties = [float(value) for value in dict.fromkeys(reg_params)]
    aucs_by_params = {
        (width, penalty): aucs
        for width in dict.fromkeys(widths)
        for penalty, aucs in _compute_fold_aucs(
            labelled_df, width, penalties, n_folds
        ).items()
    }
    best_params = max(aucs_by_params, key=lambda params: fmean(aucs_by_params[params]))
    report_rows = (
        (
            *params,
            fold,
            sum(sizes) - size,
            size,
            aucs[fold],
            fmean(aucs),
            params == best_params,
        )
        for params, aucs in aucs_by_params.items()
        for fold, size in enumerate(sizes)
    )
    model = TextClassifier.fit(
        labelled_df, reg_param=best_params[1], width=best_params[0]
    )
    return CrossValidationResult(
        local_frame(df.sparkSession, report_rows, REPORT_COLUMNS), model
    )


def _compute_fold_aucs(
    labelled_df: DataFrame, width: int, penalties: Sequence[float], n_folds: int
) -> dict[float, list[float]]:
    """Return the per-fold ROC AUC for each penalty, hashing the texts only once."""
    hashed_df = with_token_counts(labelled_df, width).select(
        "fold", "label", "features"
    )
    with persisted(hashed_df) as examples:

        def score_fold(fold: int) -> DataFrame:
            with TrainingSet.cached(
                examples.filter(F.col("fold") != fold)
            ) as training_set:
                models = training_set.fit_each(
                    {p: logistic_regression(p) for p in penalties}
                )
            return score_models(
                models, examples.filter(F.col("fold") == fold), ["fold", "label"]
            )

        fold_scores = run_concurrently(
            labelled_df.sparkSession, score_fold, range(n_folds)
        )
        scores_df = materialize(reduce(DataFrame.union, fold_scores), "fold-scores")
    auc_df = roc_auc(scores_df, "probability", "label", ["model", "fold"])
    sorted_rows = sorted(auc_df.collect())
    return {p: [row.auc for row in sorted_rows if row.model == p] for p in penalties}
