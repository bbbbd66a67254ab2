"""Tests for shard balance, group co-location and contiguous slot numbering."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from featureloom.llm import queries
from featureloom.llm.sharding import assign_shards, schedule_longest_first, write_shards
from featureloom.llm.tables import read_documents
from tests.llm import corpus
from tests.llm.corpus import sort_rows, make_df

SIZED_DOC_SCHEMA = "doc_id bigint, family string, size bigint"


def assert_valid_sharding(rows, group_key):
    shards_by_group = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for row in rows:
        shards_by_group[group_key(row)].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def get_shard_sizes(rows):
    totals = Counter()
    for row in rows:
        totals[row.shard] += max(row.size or 0, 0)
    return sorted(totals.values())


def test_scheduler_assigns_to_least_loaded_shard():
    sizes = np.random.default_rng(1).integers(1, 500, 300)
    expected = np.zeros(7)
    for size in sorted(sizes, reverse=True):
        expected[expected.argmin()] += size
    schedule = list(
        schedule_longest_first(sorted(Counter(sizes).items(), reverse=True), 7)
    )
    actual = [
        sum(size * counts[shard] for size, counts in schedule) for shard in range(7)
    ]
    assert sorted(actual) == sorted(expected)


def test_skewed_group_is_isolated_and_other_shards_are_balanced(spark, any_limits):
    rng = random.Random(2)
    rows = [(n, f"family {n // 2}", int(rng.lognormvariate(4, 1))) for n in range(3000)]
    rows += [(n, "huge", 90) for n in range(3000, 4500)]
    rows += [(None, None, None), (None, None, -4), (1, "", 0), rows[0], rows[0]]
    options = {"group": "family", "size": "size"}
    docs = corpus.with_conflicting_columns(
        make_df(spark, rows, SIZED_DOC_SCHEMA), "shard"
    )
    sharded = assign_shards(docs, 8, **options).collect()
    assert sort_rows(row[:3] for row in sharded) == sort_rows(rows)
    assert_valid_sharding(sharded, lambda row: row.family)
    corpus.assert_conflicting_columns_preserved(sharded)
    *others, largest = get_shard_sizes(sharded)
    assert largest == 1500 * 90 and others[-1] < 1.005 * others[0]
    assert sort_rows(
        assign_shards(docs.repartition(5), 8, **options).collect()
    ) == sort_rows(sharded)


def test_many_medium_groups_match_sequential_greedy_schedule(spark, any_limits):
    rng = random.Random(3)
    sizes = [int(rng.lognormvariate(4, 1)) for _ in range(30_000)]
    rows = [(n, f"single {n}", size) for n, size in enumerate(sizes)]
    rows += [(30_000 + n, f"copies {n % 40}", 1000) for n in range(40 * 12)]
    expected = np.zeros(16, int)
    for size in sorted(sizes + [12_000] * 40, reverse=True):
        expected[expected.argmin()] += size
    sharded = assign_shards(
        make_df(spark, rows, SIZED_DOC_SCHEMA), 16, group="family", size="size"
    ).collect()
    assert_valid_sharding(sharded, lambda row: row.family)
    assert get_shard_sizes(sharded)[-1] - get_shard_sizes(sharded)[0] <= 1
    assert get_shard_sizes(sharded) == sorted(expected)


def test_equal_sized_groups_are_balanced_and_written_in_slot_order(spark, tmp_path):
    docs = spark.range(400).toDF("doc_id")
    write_shards(
        assign_shards(docs, 4, group="doc_id", size=F.lit(1)),
        f"{tmp_path}/shards",
        60,
    )
    for shard in range(4):
        parts = (
            pq.read_table(f"{tmp_path}/shards/shard={shard}/part={part}")
            for part in (0, 1)
        )
        assert [slot for part in parts for slot in part["slot"].to_pylist()] == list(
            range(100)
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(
            make_df(spark, [], SIZED_DOC_SCHEMA), 4, group="family", size="size"
        ).collect()
        == []
    )


def test_balanced_shards_query_on_sample_data(spark, sample_dir):
    texts = dict(read_documents(spark, sample_dir).select("doc_id", "text").collect())
    sharded = queries.balanced_shards(spark, sample_dir).collect()
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for n, text in texts.items()
    ]
    assert sort_rows(row[:3] for row in sharded) == sort_rows(expected)
    assert_valid_sharding(sharded, lambda row: texts[row.doc_id])
    assert (
        len(get_shard_sizes(sharded)) == 16
        and get_shard_sizes(sharded)[-1] < 1.001 * get_shard_sizes(sharded)[0]
    )
