"""Batching with minimal padding, using optimal length buckets and a per-batch token budget.

Every sequence is padded to the upper boundary of its bucket. The boundaries that minimize padding
are found by dynamic programming over the length histogram. The histogram has at most one row per
length up to the model's context length, so it stays small regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.names import ColumnOrName
from featureloom.functions.numeric import bucketize
from featureloom.llm.prefix_sums import add_exclusive_prefix_sum
from featureloom.llm.rows import named, row_key, uniform_draw
from featureloom.plans.copies import number_duplicates
from featureloom.plans.joins import lookup_join
from featureloom.plans.storage import store


@dataclass(frozen=True)
class Bucket:
    """Batch layout for sequences that are padded to the same length."""

    padded_length: int
    rows_per_batch: int
    first_batch: int


def plan_batches(
    docs: DataFrame,
    n_tokens: ColumnOrName,
    *,
    max_length: int = 4096,
    n_buckets: int = 16,
    batch_tokens: int = 65_536,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Assign all document tokens to batches of at most ``batch_tokens``, including padding.

    Documents longer than ``max_length`` are split into chunks, so nothing is truncated. The result
    has one row per chunk:

    - ``doc_id``, ``doc_key`` and ``copy`` identify the input row. Ids may be null or duplicated;
      rows with the same id and text are numbered from 0 in ``copy`` and are all packed.
    - ``token_start`` and ``n_tokens`` give the chunk's offset and length within its document.
    - ``bucket``, ``padded_length``, ``batch_id`` and ``batch_row`` give its batch assignment. Only
      the last batch of a bucket may be partial. Chunks within a bucket are shuffled using ``seed``.

    A document whose ``n_tokens`` is null or non-positive gets one row with 0 tokens and a null
    batch assignment. Other columns of ``docs`` are not read.
    """
    if not 1 <= max_length <= batch_tokens or n_buckets < 1:
        raise ValueError(
            "There must be a bucket, and the longest sequence must fit in a batch."
        )
    lengths = docs.select(
        named(id_column).alias("doc_id"),
        row_key(id_column, text_column).alias("doc_key"),
        F.greatest(named(n_tokens).cast("bigint"), F.lit(0)).alias("length"),
    )
    chunks = _split_into_chunks(number_duplicates(lengths, "copy"), max_length)
    non_empty = chunks.filter(F.col("n_tokens") > 0)
    histogram = sorted(non_empty.groupBy("n_tokens").count().collect())
    buckets = _plan_buckets(
        np.array(histogram or [(max_length, 0)]), n_buckets, batch_tokens
    )

    def get_bucket_field(field: str) -> Column:
        return F.lit([getattr(bucket, field) for bucket in buckets])[F.col("bucket")]

    splits = [-np.inf, *(bucket.padded_length + 1 for bucket in buckets[:-1]), np.inf]
    sort_key = uniform_draw(seed, "doc_key", "copy", "token_start")
    bucketed = non_empty.withColumns(
        {"bucket": bucketize("n_tokens", splits), "position": sort_key}
    )
    ranked = add_exclusive_prefix_sum(bucketed, "bucket", "position", F.lit(1), "rank")
    batched = ranked.withColumn(
        "rows_per_batch", get_bucket_field("rows_per_batch")
    ).select(
        *chunks.columns,
        "bucket",
        get_bucket_field("padded_length").alias("padded_length"),
        (get_bucket_field("first_batch") + F.expr("rank DIV rows_per_batch")).alias(
            "batch_id"
        ),
        F.expr("int(rank % rows_per_batch)").alias("batch_row"),
    )
    return batched.unionByName(
        chunks.filter(F.col("n_tokens") == 0), allowMissingColumns=True
    )


def fill_batches(
    plan: DataFrame,
    docs: DataFrame,
    token_ids: ColumnOrName,
    pad_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Build one row per batch in ``plan``, holding its padded ``input_ids`` matrix.

    ``doc_ids`` and ``lengths`` give the source document and unpadded length of each matrix row.
    """
    encoded = docs.select(
        row_key(id_column, text_column).alias("doc_key"), named(token_ids).alias("ids")
    )
    tokens = store(encoded.dropDuplicates(["doc_key"]), "tokens")
    chunks = lookup_join(
        plan.filter(F.col("batch_id").isNotNull()), tokens, ["doc_key"], "inner"
    )
    padded = F.concat(
        F.slice("ids", (F.col("token_start") + 1).cast("int"), F.col("n_tokens")),
        F.array_repeat(F.lit(pad_id), F.col("padded_length") - F.col("n_tokens")),
    )
    rows = F.sort_array(
        F.collect_list(F.struct("batch_row", "doc_id", "n_tokens", "padded"))
    )
    batches = (
        chunks.withColumn("padded", padded).groupBy("batch_id").agg(rows.alias("rows"))
    )
    return batches.selectExpr(
        "batch_id",
        "rows.doc_id AS doc_ids",
        "rows.n_tokens AS lengths",
        "rows.padded AS input_ids",
    )


def materialize_batches(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> list[int]:
    """Return the upper boundaries of at most ``n_buckets`` buckets that minimize padding.

    ``lengths`` must be strictly increasing. Ties are broken in favor of smaller boundaries.
    """
    cum_counts = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    # cost[end] is the minimum padded size of the first ``end`` lengths with the buckets so far.
    cost = cum_counts * np.concatenate([[0], lengths])
    starts_by_bucket = []
    for _ in range(min(n_buckets, len(lengths)) - 1):
        cost, starts = _extend_bucket_costs(cost, lengths, cum_counts)
        starts_by_bucket.append(starts)
    ends = [len(lengths)]
    for starts in reversed(starts_by_bucket):
        ends.append(starts[ends[-1]])
    return sorted(int(lengths[end - 1]) for end in ends if end > 0)


def _extend_bucket_costs(
    cost: np.ndarray, lengths: np.ndarray, cum_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each end index's minimum cost with one more bucket, and that bucket's start index.

    The optimal start is non-decreasing in the end index, so divide-and-conquer optimization
    applies: solving a midpoint splits both search ranges.
    """
    new_cost = np.zeros_like(cost)
    best_start = np.zeros(len(cost), int)
    stack = [(1, len(lengths), 0, len(lengths) - 1)]
    while stack:
        min_end, max_end, min_start, max_start = stack.pop()
        if min_end > max_end:
            continue
        end = (min_end + max_end) // 2
        starts = np.arange(min_start, min(max_start, end - 1) + 1)
        candidate_costs = (
            cost[starts] + (cum_counts[end] - cum_counts[starts]) * lengths[end - 1]
        )
        start = starts[candidate_costs.argmin()]
        new_cost[end], best_start[end] = candidate_costs.min(), start
        stack += [
            (min_end, end - 1, min_start, start),
            (end + 1, max_end, start, max_start),
        ]
    return new_cost, best_start


def _split_into_chunks(df: DataFrame, max_length: int) -> DataFrame:
    last_token = F.greatest(F.col("length") - 1, F.lit(0))
    starts = F.sequence(F.lit(0).cast("bigint"), last_token, F.lit(max_length))
    n_tokens = F.least(F.col("length") - F.col("token_start"), F.lit(max_length)).cast(
        "int"
    )
    return (
        df.withColumn("token_start", F.explode(starts))
        .withColumn("n_tokens", n_tokens)
        .drop("length")
    )


def _plan_buckets(
    histogram: np.ndarray, n_buckets: int, batch_tokens: int
) -> list[Bucket]:
    lengths, counts = histogram.T
    boundaries = materialize_batches(lengths, counts, n_buckets)
    bucket_ids = np.searchsorted(boundaries, lengths)
    buckets, n_batches = [], 0
    for bucket_id, boundary in enumerate(boundaries):
        bucket = Bucket(boundary, batch_tokens // boundary, n_batches)
        n_batches += -(
            -int(counts[bucket_ids == bucket_id].sum()) // bucket.rows_per_batch
        )
        buckets.append(bucket)
    return buckets
