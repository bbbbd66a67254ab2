"""Binary classification of raw text."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.functions.numeric import is_binary
from featureloom.operators.features.hashing import DEFAULT_WIDTH, hash_tokens
from featureloom.operators.models.classification import (
    logistic_regression,
    score_binary,
    train,
)
from featureloom.operators.models.logistic import LogisticWeights
from featureloom.operators.storable import Storable
from featureloom.operators.text.tokens import tokenize


@dataclass(frozen=True)
class TextClassifier(Storable):
    """Logistic regression on hashed counts of the lower-case tokens in the ``text`` column."""

    model: LogisticWeights

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        reg_param: float = 0.001,
        max_iter: int = 10,
        width: int = DEFAULT_WIDTH,
    ) -> "TextClassifier":
        """Train on the rows with non-null ``text`` and a ``label`` of 0 or 1."""
        examples = with_token_counts(df.filter(is_binary("label")), width)
        return cls(
            LogisticWeights.of(
                train(logistic_regression(reg_param, max_iter), examples)
            )
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction``, dropping null texts. No label is required."""
        examples = with_token_counts(df, width=len(self.model.weights))
        return score_binary(self.model, examples).drop("features")


def with_token_counts(df: DataFrame, width: int) -> DataFrame:
    """Drop rows with null ``text`` and add hashed token counts as ``features``."""
    tokenized_df = tokenize(df.filter(F.isnotnull("text")), "text", "_words")
    return hash_tokens(tokenized_df, "_words", "features", width).drop("_words")
