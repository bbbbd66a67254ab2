"""TF-IDF weighting of term counts.

A term that appears in ``df`` of N documents has weight ``tf * ln((N + 1) / (df + 1))``, which is
zero if it appears in every document. Weights are not normalised.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.operators.features.vectors import elementwise_product
from featureloom.operators.stats.summaries import summarize_slots
from featureloom.operators.storable import Storable
from featureloom.operators.text.vocabulary import DEFAULT_MAX_SIZE, Vocabulary


@dataclass(frozen=True, eq=False)
class SlotWeights(Storable):
    """IDF weights for each slot of a hashed or vocabulary-based count vector."""

    weights: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, counts_col: str) -> "SlotWeights":
        """Compute each slot's IDF from the number of vectors in which it is non-zero."""
        summary = summarize_slots(df, counts_col)
        return cls(np.log((summary.n_rows + 1) / (summary.n_nonzero + 1)))

    def transform(self, df: DataFrame, counts_col: str, output: str) -> DataFrame:
        """Add TF-IDF vectors. They keep the input's stored slots, even where the weight is 0."""
        return elementwise_product(df, counts_col, output, self.weights)


@dataclass(frozen=True)
class TermWeights(Storable):
    """IDF weights keyed by term rather than by vector slot."""

    vocabulary: Vocabulary
    n_documents: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        tokens_col: str,
        max_size: int = DEFAULT_MAX_SIZE,
        min_df: int = 1,
    ) -> "TermWeights":
        """Fit a vocabulary and its document frequencies, treating each row as a document."""
        return cls(Vocabulary.fit(df, tokens_col, max_size, min_df), df.count())

    def transform(self, df: DataFrame, key: str, tokens_col: str) -> DataFrame:
        """Return one row per ``key`` and in-vocabulary ``term``, with ``tf`` and ``weight``."""
        weight = F.col("tf") * F.log((self.n_documents + 1) / (F.col("df") + 1))
        counts_df = self.vocabulary.count_terms(df, key, tokens_col)
        return counts_df.select(key, "term", "tf", weight.alias("weight"))
