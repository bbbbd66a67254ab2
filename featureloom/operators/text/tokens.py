"""Tokenizers. Null text produces a null token array."""

from pyspark.ml import Transformer
from pyspark.ml.feature import RegexTokenizer, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Java regular expressions. \s and \w match ASCII only; \p{L} matches any Unicode letter.
WHITE_SPACE = r"\s+"
NON_WORD = r"\W+"
LETTERS = r"\p{L}+"


def tokenize(df: DataFrame, column: str, output: str) -> DataFrame:
    """Lowercase the text and split on each whitespace character.

    Leading and consecutive whitespace produce empty tokens, but trailing whitespace does not. An
    empty string produces a single empty token.
    """
    return _apply_tokenizer(Tokenizer(), df, column, output)


def regex_tokenize(
    df: DataFrame,
    column: str,
    output: str,
    pattern: str = NON_WORD,
    *,
    gaps: bool = True,
    lowercase: bool = True,
) -> DataFrame:
    """Split on ``pattern``, or extract its matches if ``gaps`` is False. Drops empty tokens."""
    tokenizer = RegexTokenizer(pattern=pattern, gaps=gaps, toLowercase=lowercase)
    return _apply_tokenizer(tokenizer, df, column, output)


def split_words(
    df: DataFrame, column: str, output: str, *, lowercase: bool = False
) -> DataFrame:
    """Split the text on whitespace, keeping punctuation in the tokens."""
    return regex_tokenize(df, column, output, WHITE_SPACE, lowercase=lowercase)


def _apply_tokenizer(
    tokenizer: Transformer, df: DataFrame, column: str, output: str
) -> DataFrame:
    tokenizer.setParams(inputCol="_text", outputCol="_tokens")
    tokenized_df = tokenizer.transform(
        df.withColumn("_text", F.coalesce(column, F.lit("")))
    )
    tokens = F.when(F.isnotnull(column), F.col("_tokens"))
    return tokenized_df.withColumn(output, tokens).drop("_text", "_tokens")
