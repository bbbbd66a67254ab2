"""Case-insensitive stop word removal. The remaining tokens keep their order and case."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.arrays import posexplode_once
from featureloom.functions.names import ColumnOrName, as_column, quoted
from featureloom.plans.joins import lookup_join
from featureloom.plans.storage import store
from featureloom.settings import INLINE_ROWS

_MAX_INLINE_LANGUAGES = 32


def load_default_stop_words(language: str = "english") -> list[str]:
    """Load Spark's built-in stop words for a language such as ``german`` or ``french``."""
    return StopWordsRemover.loadDefaultStopWords(language)


def remove_stop_words(
    df: DataFrame, column: str, output: str, stop_words: Sequence[str] | None = None
) -> DataFrame:
    """Remove stop words from an array of tokens. Defaults to the built-in English list."""
    words = load_default_stop_words() if stop_words is None else stop_words
    return df.withColumn(output, _filter_stop_words(column, words))


def remove_listed_stop_words(
    df: DataFrame,
    key: str,
    column: str,
    output: str,
    language: ColumnOrName,
    lookup_df: DataFrame,
) -> DataFrame:
    """Remove the stop words that ``lookup_df`` (``word``, ``lang``) lists for each row's language.

    Rows with a null or unknown language keep all their tokens. Small lookups are inlined as array
    filters. Larger ones use an anti join on exploded tokens, regrouped by the unique ``key``.
    """
    stop_words_df = lookup_df.select("lang", "word").dropna()
    inline_limit = INLINE_ROWS.of(df.sparkSession)
    rows = stop_words_df.take(inline_limit + 1)
    words_by_lang = defaultdict(list)
    for lang, word in rows:
        words_by_lang[lang].append(word)
    if len(rows) > inline_limit or len(words_by_lang) > _MAX_INLINE_LANGUAGES:
        return _remove_by_join(df, key, column, output, language, stop_words_df)

    tokens = F.col(column)
    for lang, words in words_by_lang.items():
        tokens = F.when(
            as_column(language) == lang, _filter_stop_words(column, words)
        ).otherwise(tokens)
    return df.withColumn(output, tokens)


def _filter_stop_words(column: str, stop_words: Sequence[str]) -> Column:
    """Build an expression that filters stop words out of a token array.

    Both sides use Spark's ``lower`` to match the join path. Spark constant-folds the ``IN`` list
    into a hash set.
    """
    in_list = ", ".join(
        f"lower(string(X'{word.encode().hex()}'))" for word in stop_words
    )
    is_stop_word = f"lower(word) IN ({in_list or 'NULL'})"
    return F.expr(f"filter({quoted(column)}, word -> ({is_stop_word}) IS NOT TRUE)")


def _remove_by_join(
    df: DataFrame,
    key: str,
    column: str,
    output: str,
    language: ColumnOrName,
    lookup_df: DataFrame,
) -> DataFrame:
    join_keys = ["_lang", "_lowered"]
    stop_words = store(
        lookup_df.select("lang", F.lower("word")).toDF(*join_keys).distinct(),
        "stop-words",
    )
    tokens_df = (
        df.withColumn("_lang", as_column(language))
        .select(key, "_lang", posexplode_once(column).alias("_place", "_word"))
        .withColumn("_lowered", F.lower("_word"))
    )
    ordered = F.sort_array(F.collect_list(F.struct("_place", "_word")))["_word"]
    filtered_df = (
        lookup_join(tokens_df, stop_words, join_keys, "anti")
        .groupBy(key)
        .agg(ordered.alias("_kept"))
    )
    result = F.when(F.isnotnull(column), F.coalesce("_kept", F.array()))
    joined_df = df.join(filtered_df, key, "left").select(*df.columns, "_kept")
    return joined_df.withColumn(output, result).drop("_kept")
