"""Tests for connected components, prefix sums, sampling, spans and column passthrough."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from featureloom.llm import spans
from featureloom.llm.components import connected_components
from featureloom.llm.prefix_sums import add_exclusive_prefix_sum
from featureloom.llm.rows import (
    sample_by_lowest_draw,
    restore,
    sample_rows_by_id,
    stash_input_columns,
    uniform_draw,
)
from featureloom.settings import ROWS_PER_TASK
from tests.llm import corpus
from tests.llm.corpus import make_df
from tests.support import get_physical_plan, session_settings


@pytest.mark.parametrize("links_per_task", [100_000, 60])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(400)] + [(500, n) for n in range(450, 800)]
    edges += [
        (rng.randrange(800, 1200), rng.randrange(800, 1200)) for _ in range(250)
    ] * 2
    with session_settings(spark, {ROWS_PER_TASK.key: links_per_task}):
        roots = connected_components(
            make_df(spark, edges, "left bigint, right bigint")
        ).df.collect()
    nodes_by_root = defaultdict(list)
    for node, root in sorted(roots):
        nodes_by_root[root].append(node)
    expected = {
        tuple(sorted(nodes))
        for nodes in corpus.components(1200, edges)
        if len(nodes) > 1
    }
    assert set(map(tuple, nodes_by_root.values())) == expected
    assert all(root in nodes for root, nodes in nodes_by_root.items())


def test_exclusive_prefix_sum_per_group(spark):
    rng = random.Random(2)
    rows = [(min(n % 7, 2), rng.uniform(-3, 3), rng.randrange(9)) for n in range(300)]
    df = make_df(spark, rows, "kind int, position double, amount int")
    for row in add_exclusive_prefix_sum(
        df, "kind", "position", F.col("amount"), "total"
    ).collect():
        preceding = (
            amount
            for kind, pos, amount in rows
            if kind == row.kind and pos < row.position
        )
        assert row.total == sum(preceding)


def test_sample_selects_rows_with_lowest_draws(spark):
    df = spark.range(5000).withColumn("draw", uniform_draw(1, "id"))
    assert sample_by_lowest_draw(df, 30).collect() == df.orderBy("draw").take(30)


def test_restore_overwrites_same_name_columns_and_preserves_others(spark):
    df = spark.sql("SELECT 1 AS a, 2 AS a, 3 AS `b.c`, 4 AS OUT, 5 AS _input_0")
    result = restore(stash_input_columns(df, a="b.c"), df, out="a", new=F.lit(6))
    assert result.columns == ["a", "a", "b.c", "out", "_input_0", "new"]
    assert tuple(result.first()) == (1, 2, 3, 3, 5, 6)


def test_span_matching_overlap_and_replacement_use_code_point_offsets(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("aabbc é😀﻿", k=n)) for n in (0, 1, 2, 5, 9, 40, 300, 999)
    ]
    text = F.col("text")
    spans_df = make_df(spark, enumerate(texts)).select(
        text, *(spans.regex_spans(text, f"{x}[b😀]*", x).alias(x) for x in "ab")
    )
    rows = spans_df.select(
        "*",
        spans.count_overlapping(F.col("a"), F.col("b")).alias("n"),
        spans.replace_spans(text, F.concat("a", "b"), "_").alias("masked"),
    ).collect()
    for row in rows:
        a, b = (
            [match.span() for match in re.finditer(f"{x}[b😀]*", row.text)]
            for x in "ab"
        )
        assert [(span.start, span.end) for span in row.a] == a
        assert row.n == [
            sum(start < b_end and b_start < end for b_start, b_end in b)
            for start, end in a
        ]
        assert row.masked == re.sub("(?:[ab][b😀]*)+", "_", row.text)


def test_sample_rows_by_id_returns_all_rows_of_sampled_common_ids(spark, tiny_limits):
    rows = [(n % 200, f"text {n}") for n in range(400)] + [(None, "no id")]
    ids_df = make_df(spark, [(n, None) for n in (None, 0, *range(0, 5000, 4))])

    def sample_docs(n_ids, n_partitions):
        docs = corpus.with_conflicting_columns(
            make_df(spark, rows, n_partitions=n_partitions)
        )
        return sample_rows_by_id(docs, ids_df, "doc_id", n_ids)

    sample_df = sample_docs(20, 1)
    sampled_rows = sorted(sample_df.collect())
    assert len(sampled_rows) == 40 and len({row.doc_id for row in sampled_rows}) == 20
    assert sampled_rows == sorted(sample_docs(20, 5).collect())
    assert "BroadcastHashJoin" in get_physical_plan(sample_df)
    assert {row.doc_id for row in sample_docs(1000, 2).collect()} == set(
        range(0, 200, 4)
    )
    corpus.assert_conflicting_columns_preserved(sampled_rows)
