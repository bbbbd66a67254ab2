"""Scoring with the weights of a binary logistic regression model."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.operators.features.vectors import elementwise_product
from featureloom.operators.storable import Storable


@dataclass(frozen=True, eq=False)
class LogisticWeights(Storable):
    """Scores each row in time proportional to the number of active entries in its vector.

    ``pyspark.ml`` stores the weights of hashed features as a sparse vector and iterates over all
    of them for every row, which is many times slower than hashing the row.
    """

    weights: np.ndarray
    intercept: float

    @classmethod
    def of(cls, model: LogisticRegressionModel) -> "LogisticWeights":
        """Extract the coefficients and intercept from a fitted binary model."""
        return cls(model.coefficients.toArray(), model.intercept)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of label 1 for each row's ``features``."""
        terms = F.unwrap_udt("_terms")["values"]
        log_odds = F.aggregate(
            terms, F.lit(self.intercept), lambda acc, term: acc + term
        )
        weighted_df = elementwise_product(df, "features", "_terms", self.weights)
        return weighted_df.withColumn("probability", 1 / (1 + F.exp(-log_odds))).drop(
            "_terms"
        )
