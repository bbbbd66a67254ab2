"""Blocking for shingle sets: every similar pair shares a bucket, with few buckets per set.

Under a global ordering, similar sets share several of their leading shingles: this is prefix
filtering with an extended prefix (Wang, Li and Feng, 2012). Using each prefix shingle as a bucket
would replicate a long text thousands of times. Instead, shingles are bucketed by the smallest key
of the sets containing them (``holder``), which co-locates a cluster of near-duplicates. A set also
skips the buckets with the fewest of its prefix shingles, as long as it drops less than half of the
required overlap. This leaves at least one shared shingle that neither set in a similar pair dropped.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureloom.llm.prefix_tree import min_required_overlap
from featureloom.llm.shingles import (
    ShingleOrder,
    fingerprint,
    shingle_sets,
    truncate_fingerprint,
)
from featureloom.llm.text_arrays import text_chunks
from featureloom.plans.storage import materialize

# Extend the prefix by one shingle for every this many shingles of required overlap.
_OVERLAP_PER_EXTRA_MEMBER = 20

# Minimum number of distinct sets per chunk; rarer shingles are too numerous to count corpus-wide.
_MIN_SETS_PER_CHUNK = 3


def build_shingle_order(texts: DataFrame, width: int, n_common: int) -> ShingleOrder:
    """Build an ordering that puts up to ``n_common`` of the most frequent ``text`` shingles last.

    Any ordering gives the same join result; this one keeps boilerplate out of the prefixes.
    """

    def count_frequent_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, sets in _iter_distinct_sets(batches, width):
            shingles = np.concatenate(sets)
            set_keys = np.repeat(keys, [len(s) for s in sets])
            sort_idx = shingles.argsort()
            starts = np.flatnonzero(np.diff(shingles[sort_idx], prepend=0))
            counts = np.diff(starts, append=len(shingles))
            columns = {
                "shingle": shingles[sort_idx[starts]],
                "n": counts,
                "holder": np.minimum.reduceat(set_keys[sort_idx], starts),
            }
            yield pa.record_batch(columns).filter(counts >= _MIN_SETS_PER_CHUNK)

    partial_counts = texts.select("text").mapInArrow(
        count_frequent_shingles, "shingle long, n long, holder long"
    )
    totals = partial_counts.groupBy("shingle").agg(
        F.floor(8 * F.log2(F.sum("n"))).alias("level"), F.min("holder").alias("holder")
    )
    counts = materialize(totals, "shingles")
    levels, n_remaining = [], n_common
    for level, n_shingles in sorted(
        counts.groupBy("level").count().collect(), reverse=True
    ):
        n_remaining -= n_shingles
        if n_remaining >= 0:
            levels.append(level)
    common_shingles = counts.filter(F.col("level").isin(levels)).toArrow()
    by_rank = common_shingles.sort_by(
        [("level", "ascending"), ("shingle", "ascending")]
    )
    hashes = by_rank["shingle"].to_numpy()
    ranks = hashes.argsort()
    return ShingleOrder(hashes[ranks], ranks, by_rank["holder"].to_numpy())


def assign_buckets(
    texts: DataFrame, width: int, threshold: Fraction, order: Broadcast
) -> DataFrame:
    """Return one row per set ``key`` and assigned ``bucket``, omitting sets that cannot match."""

    def explode_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = ShingleOrder(*order.value)
        for keys, sets in _iter_distinct_sets(batches, width):
            sizes = np.array([len(s) for s in sets])
            min_overlaps = min_required_overlap(sizes, threshold)
            prefix_lengths = (
                sizes - min_overlaps + _required_prefix_overlap(min_overlaps)
            )
            members = np.concatenate(
                [ranking.arrange(s)[:n] for s, n in zip(sets, prefix_lengths)]
            )
            set_keys = np.repeat(keys, prefix_lengths)
            is_common = members >= 0
            bucket_keys = np.zeros_like(members)
            bucket_keys[is_common] = ranking.holders[members[is_common]]
            min_prefix_overlaps = _required_prefix_overlap(
                min_required_overlap(min_overlaps, threshold)
            )
            yield pa.record_batch(
                {
                    # Common shingles already have a known bucket, so salt them to avoid hot keys.
                    "member": np.where(is_common, members ^ set_keys, members),
                    "key": set_keys,
                    "holder": pa.array(bucket_keys, mask=~is_common),
                    "needed": np.repeat(min_prefix_overlaps, prefix_lengths),
                }
            )

    prefix_rows = texts.select("text").mapInArrow(
        explode_prefixes, "member long, key long, holder long, needed long"
    )
    min_key, max_key = (
        fn("key").over(Window.partitionBy("member")) for fn in (F.min, F.max)
    )
    bucket_counts = (
        prefix_rows.withColumn(
            "bucket", F.coalesce("holder", F.when(min_key < max_key, min_key))
        )
        .filter(F.col("bucket").isNotNull())
        .groupBy("key", "bucket")
        .agg(F.count_distinct("member").alias("n"), F.min("needed").alias("needed"))
    )
    set_window = Window.partitionBy("key")
    cumulative_window = set_window.orderBy("n", F.desc("bucket")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    can_match = F.sum("n").over(set_window) >= F.col("needed")
    is_required = 2 * F.sum("n").over(cumulative_window) >= F.col("needed")
    return (
        bucket_counts.withColumn("goes", can_match & is_required)
        .filter("goes")
        .select("key", "bucket")
    )


def _required_prefix_overlap(overlap: np.ndarray) -> np.ndarray:
    """Return how many of the ``overlap`` required shared shingles must fall within the prefix."""
    return 1 + (overlap - 1) // _OVERLAP_PER_EXTRA_MEMBER


def _iter_distinct_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Yield the keys and shingles of each chunk's non-empty sets, deduplicated within the task."""
    seen = set()
    for chunk in text_chunks(batches):
        sets = {fingerprint(s): s for s in shingle_sets(chunk["text"], width) if len(s)}
        unseen = [digest for digest in sets if digest not in seen]
        seen.update(unseen)
        if unseen:
            yield np.array([truncate_fingerprint(digest) for digest in unseen]), [
                sets[digest] for digest in unseen
            ]
