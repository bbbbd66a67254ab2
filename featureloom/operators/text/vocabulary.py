"""Vocabularies of the most frequent terms and term count vectorization."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.functions.text import term_counts
from featureloom.functions.vectors import sparse_vector
from featureloom.operators.features.vectors import width_metadata
from featureloom.operators.storable import Storable
from featureloom.plans.joins import lookup_join
from featureloom.plans.ordering import number_rows, running_totals
from featureloom.plans.storage import SizedTable, materialize, store
from featureloom.settings import INLINE_ROWS

DEFAULT_MAX_SIZE = 2**18


@dataclass(frozen=True)
class Vocabulary(Storable):
    """A table of ``term``, ``slot`` (vector index), ``occurrences`` and ``df`` (document frequency).

    Indices start at 0 and follow descending occurrence count. Ties are broken by code point order,
    so fitting is deterministic.
    """

    table: SizedTable

    @property
    def size(self) -> int:
        """The number of terms."""
        return self.table.n_rows

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        tokens_col: str,
        max_size: int = DEFAULT_MAX_SIZE,
        min_df: int = 1,
    ) -> "Vocabulary":
        """Learn the ``max_size`` most frequent terms that occur in at least ``min_df`` rows."""
        order_by = [F.desc("occurrences"), "term"]
        term_totals = (
            df.select(F.inline(term_counts(tokens_col)))
            .groupBy("term")
            .agg(F.sum("tf").alias("occurrences"), F.count("*").alias("df"))
            .filter(F.isnotnull("term") & (F.col("df") >= min_df))
        )
        if max_size <= INLINE_ROWS.of(df.sparkSession):
            term_totals = term_totals.orderBy(*order_by).limit(max_size)
        else:
            term_totals = _filter_frequent_terms(
                materialize(term_totals, "term-totals"), max_size
            )
        indexed = number_rows(term_totals, order_by, "slot").filter(
            F.col("slot") < max_size
        )
        return cls(
            store(indexed.withColumn("slot", F.col("slot").cast("int")), "vocabulary")
        )

    def count_terms(self, df: DataFrame, key: str, tokens_col: str) -> DataFrame:
        """Return ``tf`` and the vocabulary columns for each ``key`` and in-vocabulary term."""
        counts = df.select(key, F.inline(term_counts(tokens_col)))
        return lookup_join(counts, self.table, ["term"], "inner")

    def transform(
        self, df: DataFrame, key: str, tokens_col: str, output: str
    ) -> DataFrame:
        """Add a sparse vector of term counts. ``key`` must uniquely identify a row.

        A vocabulary small enough to broadcast is applied per row, without a shuffle. A larger one
        is joined to the exploded terms, which are then aggregated by ``key``.
        """
        if self.size > 0 and self.table.fits_broadcast:
            model = self._as_counter().setInputCol("_tokens").setOutputCol(output)
            encoded = model.transform(
                df.withColumn("_tokens", F.coalesce(tokens_col, F.array()))
            )
            return encoded.withMetadata(output, width_metadata(self.size)).drop(
                "_tokens"
            )

        entries = F.sort_array(F.collect_list(F.struct("slot", "tf")))
        counts = (
            self.count_terms(df, key, tokens_col)
            .groupBy(key)
            .agg(entries.alias("_counts"))
        )
        indices, values = (
            F.coalesce(f"_counts.{field}", F.array()) for field in ("slot", "tf")
        )
        # Models reject zero-length vectors, so use a width of 1 for an empty vocabulary.
        width = max(self.size, 1)
        vector = sparse_vector(F.lit(width), indices, values)
        vector_with_metadata = vector.alias(output, metadata=width_metadata(width))
        return df.join(counts, key, "left").select(*df.columns, vector_with_metadata)

    def _as_counter(self) -> CountVectorizerModel:
        """Build a ``CountVectorizerModel``, avoiding ``from_vocabulary``'s JVM call per term."""
        terms = (
            self.table.df.select("slot", "term")
            .toArrow()
            .sort_by("slot")["term"]
            .to_pylist()
        )
        jvm = self.table.df.sparkSession._jvm
        separator = uuid4().hex
        java_terms = jvm.java.util.regex.Pattern.compile(separator).split(
            separator.join(terms), -1
        )
        return CountVectorizerModel(
            jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_terms)
        )


def _filter_frequent_terms(term_totals: DataFrame, max_size: int) -> DataFrame:
    """Keep the ``max_size`` most frequent terms, plus ties, without sorting all terms."""
    if term_totals.count() <= max_size:
        return term_totals
    histogram = term_totals.groupBy("occurrences").count()
    cumulative = running_totals(
        histogram, [F.desc("occurrences")], {"n_reaching": "count"}
    )
    (cutoff,) = (
        cumulative.filter(F.col("n_reaching") >= max_size)
        .agg(F.max("occurrences"))
        .first()
    )
    return term_totals.filter(F.col("occurrences") >= cutoff)
