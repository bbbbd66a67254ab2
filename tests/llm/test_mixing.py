"""Tests for source mixing: target sizes, exponentially tilted sampling rates and rounding."""

import math
import random
from collections import defaultdict

import pytest

from featureloom.llm import queries
from featureloom.llm.mixing import mix_sources, repeat_copies
from featureloom.llm.tables import read_documents
from tests.llm import corpus
from tests.llm.corpus import sort_rows, make_df

SIZED_DOC_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHT_SCHEMA = "source string, weight double"


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def compute_redistributed_targets(sizes, weights, budget, max_copies):
    targets, remaining = dict.fromkeys(sizes, 0), budget * sum(sizes.values())
    uncapped = {source for source in sizes if weights.get(source)}
    while uncapped:
        total_weight = sum(weights[source] for source in uncapped)
        targets |= {
            source: remaining * weights[source] / total_weight for source in uncapped
        }
        over_cap = {
            source
            for source in uncapped
            if targets[source] > max_copies * sizes[source]
        }
        targets |= {source: max_copies * sizes[source] for source in over_cap}
        remaining -= sum(targets[source] for source in over_cap)
        uncapped = uncapped - over_cap if over_cap else set()
    return targets


def assert_on_target(rows, weights, budget, max_copies):
    groups = group_by_source(rows)
    sizes = {source: sum(row.size for row in group) for source, group in groups.items()}
    for source, target in compute_redistributed_targets(
        sizes, weights, budget, max_copies
    ).items():
        group = groups[source]
        assert {row.source_size for row in group} == {sizes[source]}
        assert group[0].target == pytest.approx(target)
        assert sum(row.rate * row.size for row in group) == pytest.approx(
            target, rel=2e-4
        )
        sampled_size = sum(row.copies * row.size for row in group)
        assert (
            abs(sampled_size - target)
            <= max(row.size for row in group) / 2 + 2e-4 * target
        )
        assert all(
            math.floor(r.rate) <= r.copies <= math.ceil(r.rate) <= max_copies
            for r in group
        )
        tilts = [
            math.log(r.rate) / r.size
            for r in group
            if r.size and 1e-99 < r.rate < max_copies
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def make_edge_case_rows():
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["small", "middle", "middle", None, "", "unlisted"]
    rows = [
        (n, rng.choice(sources), int(rng.lognormvariate(4, 1.2))) for n in range(1200)
    ]
    rows += [(None, "tied", 50)] * 200 + [
        (7, "hot", 30_000),
        (8, "wordless", 0),
        (9, "hot", None),
    ]
    return rows


def test_sources_reach_targets_regardless_of_partitioning(spark, any_limits):
    weights = {
        "hot": 1.0,
        "small": 9.0,
        "middle": 1.5,
        None: 0.4,
        "": 0.05,
        "tied": 0.5,
        "wordless": 1.0,
    }
    docs = corpus.with_conflicting_columns(
        make_df(spark, make_edge_case_rows(), SIZED_DOC_SCHEMA), "rate", "target"
    )
    weights_df = make_df(
        spark,
        [*weights.items(), ("absent", 5.0), ("unlisted", math.nan)],
        WEIGHT_SCHEMA,
    )
    mixed_df = mix_sources(docs, weights_df, "size", budget=0.9, max_copies=3)
    rows = mixed_df.collect()
    assert len(rows) == len(make_edge_case_rows())
    assert_on_target(rows, weights, 0.9, 3)
    corpus.assert_conflicting_columns_preserved(rows)
    assert {row.copies for row in rows if row.size == 0 and row.source in weights} == {
        1
    }
    assert repeat_copies(mixed_df).count() == sum(row.copies for row in rows)


def test_excess_budget_caps_every_source_at_max_copies(spark):
    docs = make_df(spark, [(1, "a", 5), (2, "b", 70)], SIZED_DOC_SCHEMA)
    weights_df = make_df(spark, [("a", 1.0), ("b", 3.0)], WEIGHT_SCHEMA)
    assert {
        row.copies for row in mix_sources(docs, weights_df, "size", budget=9).collect()
    } == {2}


def test_empty_input(spark):
    assert (
        mix_sources(
            make_df(spark, [], SIZED_DOC_SCHEMA),
            make_df(spark, [], WEIGHT_SCHEMA),
            "size",
        ).collect()
        == []
    )


def test_query_meets_targets_and_is_unaffected_by_repartitioning(
    spark, sample_dir, tmp_path
):
    docs = read_documents(spark, sample_dir)
    rows = queries.source_mixture(spark, sample_dir).collect()
    sizes = [(doc.doc_id, len(doc.text.encode().split())) for doc in docs.collect()]
    assert sort_rows(row[:2] for row in rows) == sort_rows(sizes)
    weights = {
        source: (3, 1, 2)[n % 3]
        for n, source in enumerate(sorted(group_by_source(rows)))
    }
    assert_on_target(rows, weights, 1.5, 2)

    docs.repartition(7).write.parquet(f"{tmp_path}/documents.parquet")
    assert sort_rows(
        queries.source_mixture(spark, str(tmp_path)).collect()
    ) == sort_rows(rows)
