"""Skip-gram word vectors and the text embeddings built from them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.functions.arrays import explode_once
from featureloom.operators.split import DEFAULT_SEED
from featureloom.operators.storable import Storable
from featureloom.operators.text import skip_gram
from featureloom.plans.joins import lookup_join
from featureloom.plans.storage import SizedTable, measure, store
from featureloom.settings import BROADCAST_BYTES

# Fraction of the broadcast limit to fill with frequent words. This leaves headroom in case they
# are longer than average.
_BROADCAST_FILL_RATIO = 0.8


@dataclass(frozen=True)
class WordVectors(Storable):
    """A table mapping each ``word`` to its ``vector`` (``width`` doubles) and ``idf``."""

    table: SizedTable
    width: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        words_col: str,
        width: int,
        *,
        window: int = 5,
        n_epochs: int = 4,
        seed: int = DEFAULT_SEED,
    ) -> "WordVectors":
        """Train a vector for every word, with no minimum frequency or vocabulary size limit.

        A word with no co-occurrences has no training pairs and keeps its random initial vector.
        """
        by_word = df.select(
            explode_once(F.array_distinct(words_col)).alias("word")
        ).groupBy("word")
        idf = F.log((df.count() + 1) / (F.count("*") + 1)).alias("idf")
        vocabulary = by_word.agg(idf).withColumn("key", F.xxhash64("word"))
        trained_vectors = skip_gram.train(df, words_col, width, window, n_epochs, seed)
        initial_vector = F.array(*skip_gram.init_word_vector(F.col("key"), width, seed))
        table = vocabulary.join(trained_vectors, "key", "left").select(
            "word", F.coalesce("vector", initial_vector).alias("vector"), "idf"
        )
        return cls(store(table, "word-vectors"), width)

    def embed(
        self,
        df: DataFrame,
        keys: Sequence[str],
        words_col: str,
        output: str,
        by_idf: bool = False,
    ) -> DataFrame:
        """Return each row's ``keys`` and mean word vector. ``keys`` must uniquely identify a row.

        With ``by_idf`` each vector is first multiplied by its word's inverse document frequency.
        Out-of-vocabulary words count as zero vectors, and a row without words gets the zero vector.
        """
        tokens = df.select(*keys, F.explode_outer(words_col).alias("word"))
        weight = F.col("idf") if by_idf else F.lit(1.0)
        components = (
            F.zeroifnull(F.col("vector")[i] * weight) for i in range(self.width)
        )
        mean_vector = F.array(*map(F.avg, components)).alias(output)
        return self._looked_up(tokens).groupBy(*keys).agg(mean_vector)

    def _looked_up(self, tokens: DataFrame) -> DataFrame:
        """Left join ``tokens`` to the vector table on ``word``.

        If the table is too large to broadcast, its most frequent words are still broadcast. They
        account for most tokens, so only the few remaining tokens are shuffled.
        """
        table = self.table
        max_bytes = BROADCAST_BYTES.of(tokens.sparkSession)
        if table.fits_broadcast:
            return lookup_join(tokens, table, ["word"])
        fraction = _BROADCAST_FILL_RATIO * max_bytes / measure(table.df).n_bytes
        (cutoff,) = table.df.agg(F.percentile_approx("idf", fraction)).first()
        frequent_words = measure(table.df.filter(F.col("idf") < cutoff))
        unmatched = lookup_join(tokens, frequent_words, ["word"], "anti")
        rare_tokens = lookup_join(
            unmatched, table.narrowed(table.df.filter(F.col("idf") >= cutoff)), ["word"]
        )
        return lookup_join(tokens, frequent_words, ["word"], "inner").unionByName(
            rare_tokens
        )
