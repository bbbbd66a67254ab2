"""Candidate pair generation and verification for Jaccard similarity joins.

The exact and approximate Jaccard joins differ only in their join keys. Both emit one row per set
and key, with the set's ``SUMMARY_COLUMNS`` and three more columns:

``key``
    The join key. Two sets are compared only if they share a key.
``n_left``
    An upper bound on the intersection size with any set that first matches on this key.
``previous``
    Null, or a value that is equal for two sets only if they also match on an earlier key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.sets import jaccard_distance
from featureloom.plans.joins import (
    TASK,
    local_lookups,
    lookup_join,
    pair_join,
    task_id_for,
)
from featureloom.plans.partitions import with_column_no_pushdown
from featureloom.plans.storage import SizedTable, gather, materialize, measure, store
from featureloom.settings import ROWS_PER_TASK

# Columns holding the bitmap of each set's member hashes, as 64-bit words.
_BITMAP_WORDS = ("bits_0", "bits_1")

SUMMARY_COLUMNS = ("id", "size", "n_members", *_BITMAP_WORDS)


def summarize_sets(sets: DataFrame) -> DataFrame:
    """Add the remaining ``SUMMARY_COLUMNS`` to sets that have ``id``, ``size`` and ``members``."""
    bit_index = f"pmod(hash(member), {64 * len(_BITMAP_WORDS)})"
    word_exprs = (
        f"aggregate(members, 0L, (bits, member) -> IF({bit_index} DIV 64 = {word_index}, "
        f"bits | shiftleft(1L, {bit_index} % 64), bits)) AS {name}"
        for word_index, name in enumerate(_BITMAP_WORDS)
    )
    return sets.selectExpr("*", "array_size(members) AS n_members", *word_exprs)


def mean_join_fanout(in_a: str) -> Column:
    """Return an aggregate expression for the mean number of join matches per row in a group."""
    return 2.0 * F.count_if(in_a) * F.count_if(~F.col(in_a)) / F.count("*")


def find_candidates(
    keys_a: DataFrame, keys_b: DataFrame, max_distance: float | Column
) -> DataFrame:
    """Return candidate (``id_a``, ``id_b``) pairs that share a join key. May contain duplicates."""
    matches = pair_join(
        _with_suffix(keys_b, "b"), measure(_with_suffix(keys_a, "a")), "key"
    )
    return matches.filter(_is_candidate(max_distance)).select("id_a", "id_b")


def keep_close(
    candidates: DataFrame,
    a: SizedTable,
    b: SizedTable,
    max_distance: float | Column,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct candidate pairs closer than ``max_distance``, with their ``distance``.

    ``a`` and ``b`` must have ``id``, ``size`` and ``members``. Columns in ``carry`` are passed
    through with the suffixes ``_a`` and ``_b``, and ``max_distance`` may refer to them.
    """
    columns = dict.fromkeys(("id", "size", "members", *carry))
    tables = {
        f"id_{side}": table.narrowed(_with_suffix(table.df.select(*columns), side))
        for side, table in (("a", a), ("b", b))
    }
    pairs = candidates.distinct()
    if large_tables := {
        key: table for key, table in tables.items() if not table.fits_broadcast
    }:
        pairs = local_lookups(
            _colocate_similar_pairs(materialize(pairs, "candidates")), large_tables
        )
    for key, table in tables.items():
        if key not in large_tables:
            pairs = lookup_join(pairs, table, [key], "inner")
    n_shared = F.array_size(F.array_intersect("members_a", "members_b"))
    return (
        with_column_no_pushdown(pairs, "n_shared", n_shared)
        .withColumn("distance", jaccard_distance("n_shared", "size_a", "size_b"))
        .filter(F.col("distance") < max_distance)
        .select(
            "id_a",
            "id_b",
            "distance",
            *(f"{name}_{side}" for name in carry for side in "ab"),
        )
    )


def _colocate_similar_pairs(pairs: DataFrame) -> DataFrame:
    """Assign pairs of similar sets to the same ``TASK`` to avoid shuffling a set once per pair.

    Sets in ``b`` are grouped by their minimum candidate id (``family``). To limit skew, groups and
    individual sets with many pairs are salted across tasks.
    """
    spark = pairs.sparkSession
    n_salts = F.ceil(F.col("n") / ROWS_PER_TASK.of(spark))
    stats_df = pairs.groupBy("id_b").agg(
        F.min("id_a").alias("family"), F.count("*").alias("n")
    )
    set_stats = store(stats_df, "families")
    group_counts = set_stats.df.groupBy("family").agg(F.sum("n").alias("n"))
    skewed_groups = gather(group_counts.filter(n_salts > 1), "heavy-families")

    def compute_salt(column: str) -> Column:
        return F.pmod(F.xxhash64(column), n_salts)

    with_set_stats = lookup_join(
        pairs, set_stats, ["id_b"], "inner", row_counts=set_stats.df
    )
    salted_df = with_set_stats.withColumn("piece", compute_salt("id_a")).drop("n")
    with_group_size = lookup_join(
        salted_df, skewed_groups, ["family"], row_counts=skewed_groups.df
    )
    task_id = task_id_for(spark, "family", "piece", compute_salt("id_b"))
    return with_group_size.select("id_a", "id_b", task_id.alias(TASK))


def _is_candidate(max_distance: float | Column) -> Column:
    """Build a filter that drops most duplicates and nearly all false positives before a shuffle.

    Each bit that differs between two bitmaps implies a member that the sets do not share.
    """
    hamming_distance = " + ".join(
        f"bit_count({word}_a ^ {word}_b)" for word in _BITMAP_WORDS
    )
    bitmap_bound = F.expr(
        f"shiftright(n_members_a + n_members_b - ({hamming_distance}), 1)"
    )
    max_overlap = F.least("n_left_a", "n_left_b", bitmap_bound)
    is_new_pair = F.expr("(previous_a = previous_b) IS NOT TRUE")
    return is_new_pair & (
        jaccard_distance(max_overlap, "size_a", "size_b") < max_distance
    )


def _with_suffix(df: DataFrame, side: str) -> DataFrame:
    return df.toDF(
        *(name if name == "key" else f"{name}_{side}" for name in df.columns)
    )
