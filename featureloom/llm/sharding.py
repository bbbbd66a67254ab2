"""Balanced sharding that keeps groups together, using longest-processing-time (LPT) scheduling.

Groups are sorted by size and each is assigned to the least-loaded shard (Graham, 1969). There are
about as many groups as rows, but groups of equal size are interchangeable. A single heap therefore
processes the size histogram to compute each shard's quota per size, and groups are then assigned in
parallel by their rank within their size. Sizes that sum to ``total`` have at most about
``sqrt(2 * total)`` distinct values, and the histogram is streamed through the heap.
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from featureloom.functions.names import ColumnOrName
from featureloom.llm.prefix_sums import add_exclusive_prefix_sum
from featureloom.llm.rows import named, restore, stash_input_columns, uniform_draw
from featureloom.plans.joins import lookup_join
from featureloom.plans.storage import materialize, store

_QUOTA_SCHEMA = pa.schema(
    {"size": pa.int64(), "shards": pa.list_(pa.int32()), "ends": pa.list_(pa.int64())}
)
_SIZES_PER_BATCH = 1024


def assign_shards(
    df: DataFrame,
    n_shards: int,
    *,
    group: ColumnOrName,
    size: ColumnOrName,
    id_column: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Rows with equal ``group`` share a shard; null is treated as its own group. A null or negative
    ``size`` counts as 0. A group larger than the average shard gets a dedicated shard. Groups of
    equal size are assigned in hash order. Slots follow a seeded shuffle of the ids, and duplicate
    rows and rows with a null id each get their own. The result is independent of input
    partitioning, except that rows with the same id, group and size may swap slots.

    ``df`` is read three times, so persist it first if it is expensive to compute.
    """
    if n_shards < 1:
        raise ValueError(f"There must be at least one shard, got {n_shards}.")
    prepared = stash_input_columns(
        df,
        group=F.xxhash64(named(group), named(group).isNull()),
        size=F.greatest(named(size).cast("bigint"), F.lit(0)),
        position=uniform_draw(seed, id_column, group, size),
    )
    totals = prepared.groupBy("group").agg(
        F.sum("size").alias("size"), F.count("*").alias("n")
    )
    groups = materialize(totals, "groups")
    schedule = store(_assign_groups_to_shards(groups, n_shards), "schedule")
    assigned = lookup_join(prepared, schedule, ["group"], "inner", row_counts=groups)
    with_slots = add_exclusive_prefix_sum(
        assigned, "shard", "position", F.lit(1), "slot"
    )
    return restore(with_slots, df, shard="shard", slot="slot")


def write_shards(assigned: DataFrame, path: str, rows_per_file: int = 250_000) -> None:
    """Write ``assign_shards`` output to a new directory as ``shard=S/part=P``, sorted by slot.

    Shards are split into parts so that even a very large shard is written in parallel.
    """
    parts = assigned.withColumn("part", F.expr(f"slot DIV {rows_per_file}"))
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(path)


def schedule_longest_first(
    histogram: Iterable[tuple[int, int]], n_shards: int
) -> Iterator[tuple[int, Counter[int]]]:
    """Yield per-shard group counts for each (size, count) pair, given in descending size order.

    Each group is assigned to the least-loaded shard. Ties are broken by fewest groups, then by
    lowest shard index.
    """
    heap = [(0, 0, shard) for shard in range(n_shards)]
    for size, n_remaining in histogram:
        shard_counts = Counter()
        while n_remaining:
            # Assign in bulk: one at a time, the least-loaded shard would get at least this many.
            n = (n_remaining + n_shards - 1) // n_shards
            load, n_groups, shard = heap[0]
            heapq.heapreplace(heap, (load + n * size, n_groups + n, shard))
            shard_counts[shard] += n
            n_remaining -= n
        yield size, shard_counts


def _assign_groups_to_shards(groups: DataFrame, n_shards: int) -> DataFrame:
    """Return the ``shard`` assigned to each ``group``."""

    def compute_quotas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (
            (row["size"], row["n"]) for batch in batches for row in batch.to_pylist()
        )
        records = (
            {
                "size": size,
                "shards": list(quota),
                "ends": list(accumulate(quota.values())),
            }
            for size, quota in schedule_longest_first(counts, n_shards)
        )
        for chunk in batched(records, _SIZES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), _QUOTA_SCHEMA)

    histogram = groups.groupBy("size").agg(F.count("*").alias("n"))
    ordered = histogram.repartition(1).sortWithinPartitions(F.desc("size"))
    quotas = store(
        ordered.mapInArrow(compute_quotas, from_arrow_schema(_QUOTA_SCHEMA)), "quotas"
    )
    with_positions = groups.select(
        "group", "size", uniform_draw(0, "group").alias("position")
    )
    ranked = add_exclusive_prefix_sum(
        with_positions, "size", "position", F.lit(1), "rank"
    )
    quota_index = F.size(F.filter("ends", lambda end: end <= F.col("rank")))
    with_quotas = lookup_join(ranked, quotas, ["size"], "inner", row_counts=histogram)
    return with_quotas.select("group", F.col("shards")[quota_index].alias("shard"))
