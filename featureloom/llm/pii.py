"""PII detection and redaction with boosted trees, using only native column functions.

Strict pattern matches are always reported. Loose patterns generate many more candidate spans
(``pii_candidates``), which boosted trees score by format and context. Candidates are then filtered
by a calibrated threshold for each PII kind. The trees compile to a single expression, so a scan is
a projection that needs no shuffle or Python worker.
"""

from dataclasses import dataclass
from itertools import chain
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.errors import NotEnoughRows
from featureloom.llm.boosting import BoostedTrees
from featureloom.llm.pii_candidates import KINDS, add_candidates
from featureloom.llm.pu_learning import sigmoid
from featureloom.llm.rows import named, restore, stash_input_columns
from featureloom.llm.spans import replace_spans
from featureloom.operators.storable import Storable
from featureloom.plans.partitions import with_column_no_pushdown
from featureloom.plans.storage import materialize

# Minimum intersection over union with an annotated span of the same kind for a positive label.
_MIN_OVERLAP = 0.7

# One in this many texts is held out from training for calibration and threshold tuning.
_HOLDOUT_INTERVAL = 4


@dataclass(frozen=True)
class PiiModel(Storable):
    """PII detector made of calibrated boosted trees and a probability threshold for each kind.

    Each row is scanned independently and in full, so ids are ignored and duplicate rows get the
    same results. A null or empty text has no spans. Thresholds are inclusive.
    """

    trees: BoostedTrees
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        annotated: DataFrame,
        *,
        max_candidates: int = 20_000,
        n_trees: int = 60,
        depth: int = 5,
        false_negative_cost: float = 2.0,
    ) -> Self:
        """Train on rows of ``text`` annotated with all their PII ``spans`` (start, end and kind).

        Use ``generate_synthetic_examples`` if you have no annotated data. At most
        ``max_candidates`` labeled candidates are collected to the driver. Thresholds minimize the
        error cost on held-out texts, where a false positive costs 1 and a false negative costs
        ``false_negative_cost``.
        """
        texts = materialize(
            annotated.select("text", "spans").dropna(subset="text"), "annotated"
        )
        span = F.col("span")

        def is_match(annotation: Column) -> Column:
            overlap = F.least(annotation.end, span.end) - F.greatest(
                annotation.start, span.start
            )
            union = F.greatest(annotation.end, span.end) - F.least(
                annotation.start, span.start
            )
            return (annotation.kind == span.kind) & (overlap >= _MIN_OVERLAP * union)

        exploded = add_candidates(texts).select(
            "text", "spans", F.inline_outer("candidates")
        )
        candidates = exploded.filter(span.isNotNull()).select(
            F.xxhash64("text", "span").alias("draw"),
            (F.xxhash64("text") % _HOLDOUT_INTERVAL == 0).alias("is_held_out"),
            F.coalesce(F.exists("spans", is_match), F.lit(False)).cast("int"),
            "span.kind",
            "features",
        )
        rows = candidates.orderBy("draw").limit(max_candidates).collect()
        if len({row.is_held_out for row in rows}) < 2:
            raise NotEnoughRows("The annotated texts hold too few candidates.")
        _, is_holdout, labels, kinds, features = map(np.array, zip(*rows))

        trees = BoostedTrees.fit(
            features[~is_holdout], labels[~is_holdout], n_trees, depth
        )
        trees = trees.calibrated(features[is_holdout], labels[is_holdout])
        probs = sigmoid(trees.margins(features))
        holdout_masks = {kind: is_holdout & (kinds == kind) for kind in KINDS}
        return cls(
            trees,
            {
                kind: _find_best_threshold(
                    probs[mask], labels[mask], false_negative_cost
                )
                for kind, mask in holdout_masks.items()
            },
        )

    def scan(
        self, docs: DataFrame, text_column: str = "text", output: str = "pii"
    ) -> DataFrame:
        """Add a column of detected PII spans, sorted by start, end and kind. Spans may overlap.

        ``probability`` is the model's score for accepted candidates and null for strict matches.
        """
        prepared = stash_input_columns(
            docs, text=F.coalesce(named(text_column), F.lit(""))
        )
        return restore(self._with_spans(prepared), docs, **{output: "spans"})

    def redact(
        self, docs: DataFrame, text_column: str = "text", mask: str = "[PII]"
    ) -> DataFrame:
        """Replace each region covered by PII spans with ``mask``. A null text stays null."""
        scanned = self._with_spans(stash_input_columns(docs, text=text_column))
        redacted = replace_spans(F.col("text"), F.col("spans"), mask)
        return restore(scanned, docs, **{text_column: redacted})

    def _with_spans(self, df: DataFrame) -> DataFrame:
        thresholds = F.create_map(
            *map(F.lit, chain.from_iterable(self.thresholds.items()))
        )

        def score_candidate(candidate: Column) -> Column:
            probability = self.trees.probability(candidate.features)
            return candidate.span.withField("probability", probability)

        null_prob = F.lit(None).cast("double")
        strict_spans = F.transform(
            "certain", lambda span: span.withField("probability", null_prob)
        )
        predicted_spans = F.filter(
            F.transform("candidates", score_candidate),
            lambda span: span.probability >= thresholds[span.kind],
        )
        spans = F.sort_array(F.concat(strict_spans, predicted_spans))
        return with_column_no_pushdown(add_candidates(df), "spans", spans)


def _find_best_threshold(
    probs: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the lowest-cost threshold, breaking ties by distance to the Bayes-optimal one."""
    thresholds = np.linspace(0.05, 0.95, 91)
    preds = probs >= thresholds[:, None]
    costs = (preds & (labels == 0)).sum(1) + false_negative_cost * (
        ~preds & (labels == 1)
    ).sum(1)
    return float(
        thresholds[
            np.lexsort((np.abs(thresholds - 1 / (1 + false_negative_cost)), costs))[0]
        ]
    )
