"""Expressions over arrays of tokens."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from featureloom.functions.arrays import transform_runs_sql, let
from featureloom.functions.names import ColumnOrName, quoted


def token_count(tokens: ColumnOrName) -> Column:
    """Return the number of tokens, or null for a null array."""
    return F.array_size(tokens)


def ngrams(tokens: str, n: int = 2) -> Column:
    """Return space-separated n-grams, or an empty array if there are fewer than ``n`` tokens."""
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}.")
    concat_args = ", ' ', ".join(f"words[i + {offset}]" for offset in range(n))
    starts = f"slice(words, 1, greatest(array_size(words) - {n - 1}, 0))"
    return F.expr(
        let(
            "words",
            quoted(tokens),
            f"transform({starts}, (word, i) -> concat({concat_args}))",
        )
    )


def term_counts(tokens: str) -> Column:
    """Return term frequencies as an array of ``(term, tf)`` structs.

    Tokens are sorted and run-length encoded within each row to avoid a shuffle.
    """
    counts = transform_runs_sql(
        "words", "named_struct('term', words[{start}], 'tf', {length})"
    )
    return F.expr(let("words", f"sort_array({quoted(tokens)})", counts))
