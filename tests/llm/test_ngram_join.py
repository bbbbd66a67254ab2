"""Tests for the prefix-tree n-gram join against brute-force pairwise Jaccard similarity."""

import random
import re
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featureloom.llm import ngram_join, queries
from featureloom.llm.ngram_join import NgramJoin
from featureloom.llm.prefix_tree import PrefixTree
from featureloom.llm.queries_sql import SHINGLE_CLUSTERS
from featureloom.llm.shingles import shingle_sets
from featureloom.llm.tables import read_documents
from tests.llm import corpus
from tests.llm.corpus import sort_rows, make_df, words


def shingles(text, width):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(tokens) - width + 1, 1 if tokens else 0))
    return {tuple(tokens[start : start + width]) for start in starts}


def brute_force_links(sets, threshold):
    pairs = (
        (i, j) for i, j in combinations(range(len(sets)), 2) if sets[i] and sets[j]
    )
    overlaps = ((i, j, len(sets[i] & sets[j])) for i, j in pairs)
    scores = {
        (i, j): Fraction(n, len(sets[i]) + len(sets[j]) - n)
        for i, j, n in overlaps
        if n
    }
    return {
        pair: score
        for pair, score in scores.items()
        if score >= Fraction(str(threshold))
    }


def brute_force_classes(rows, width, threshold):
    sets = [shingles(text, width) for _, text in rows]
    components = corpus.components(len(rows), brute_force_links(sets, threshold))
    return [
        (
            doc_id,
            len(shingle_set),
            corpus.smallest_id(rows[member][0] for member in members),
        )
        for (doc_id, _), shingle_set, members in zip(rows, sets, components)
    ]


def apply_random_edits(base, seed, n_edits):
    rng, edited = random.Random(seed), list(base)
    for replacement in words(f"edit {seed}", n_edits):
        edited[rng.randrange(len(edited))] = replacement
    return " ".join(edited)


def make_edge_case_rows():
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "one two",
        "É",
        "é",
        "a b",
        "a b " * 9,
    ]
    for cluster, length in enumerate((12, 40, 90, 400, 3000)):
        base = words(cluster, length)
        texts += [
            apply_random_edits(base, f"{cluster} {n}", n * length // 200 + n % 2)
            for n in range(7)
        ]
    chain = words("chain", 400)
    passage = words("passage", 60)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 200, 6)]
    texts += [" ".join(passage + words(f"own {n}", n)) for n in range(40)]
    texts += [texts[20]] * 25 + ["x" * 100_000]
    rows = list(enumerate(texts, -5))
    return [
        *rows,
        rows[30],
        rows[-1],
        (None, texts[33]),
        (None, "no id at all"),
        (7, "id used twice"),
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=25),
    st.sampled_from([0.3, 0.5, 0.8, 0.85, 1]),
    st.sampled_from([1, 13]),
)
def test_prefix_tree_finds_each_similar_pair_once(sets, threshold, scale):
    sets = [
        {scale * member + n for member in members for n in range(scale)}
        for members in sets
    ]
    tree = PrefixTree(
        [np.array(sorted(members)) for members in sets], Fraction(str(threshold))
    )
    actual = [
        (min(probe, neighbor), max(probe, neighbor), overlap)
        for probe, neighbors, overlaps in tree.links(np.arange(len(sets)))
        for neighbor, overlap in zip(neighbors, overlaps)
    ]
    expected = brute_force_links(sets, threshold)
    assert sorted(actual) == [(i, j, len(sets[i] & sets[j])) for i, j in expected]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAbé\0 \t\n\x0b\x1c\x85", max_size=40),
        min_size=2,
        max_size=6,
    )
)
def test_hashing_preserves_shingle_overlap_counts(texts):
    hashed = [set(hashes) for hashes in shingle_sets(pa.array(texts, pa.string()), 3)]
    unhashed = [shingles(text, 3) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "division"),
    [(4, 0.85, {}), (5, 0.8, {"slice_shingles": 500, "n_common": 0})],
)
def test_clusters_pairs_and_counts_match_brute_force(spark, width, threshold, division):
    rows = make_edge_case_rows()
    join = NgramJoin(make_df(spark, rows), width=width, threshold=threshold, **division)
    assert sort_rows(join.classes().collect()) == sort_rows(
        brute_force_classes(rows, width, threshold)
    )

    sets = [shingles(text, width) for _, text in rows]
    links = brute_force_links(sets, threshold)
    ids_per_set = (
        [row[0] for row, other in zip(rows, sets) if other == shingle_set]
        for shingle_set in sets
    )
    set_ids = [
        corpus.smallest_id(ids) if sets[i] else rows[i][0]
        for i, ids in enumerate(ids_per_set)
    ]
    counts = [
        (row[0], set_ids[i], sum(i in pair for pair in links))
        for i, row in enumerate(rows)
    ]
    assert sort_rows(join.link_counts().collect()) == sort_rows(counts)
    pairs = {
        (*sorted((set_ids[i], set_ids[j])), float(s))
        for (i, j), s in links.items()
        if s < 1
    }
    assert sort_rows(join.pairs().collect()) == sort_rows(pairs)


def test_dedup_keeps_one_row_per_cluster_on_large_input_code_paths(spark, tiny_limits):
    rows = make_edge_case_rows()
    docs = corpus.with_conflicting_columns(make_df(spark, rows))
    deduplicated = NgramJoin(docs, slice_shingles=500).deduplicated().collect()
    clusters = brute_force_classes(rows, 5, 0.8)
    empty_doc_ids = [(doc_id,) for doc_id, n_shingles, _ in clusters if not n_shingles]
    min_ids = {(min_id,) for _, n_shingles, min_id in clusters[:-1] if n_shingles}
    assert sort_rows((row.doc_id,) for row in deduplicated) == sort_rows(
        [*empty_doc_ids, *min_ids, (7,)]
    )
    corpus.assert_conflicting_columns_preserved(deduplicated)


def test_similarity_threshold_is_inclusive(spark):
    base = words("edge", 20)
    other = words("below", 19)
    rows = list(enumerate(map(" ".join, (base, base[:17], other, other[:16]))))
    clusters_df = NgramJoin(make_df(spark, rows), width=1, threshold=0.85).classes()
    assert sort_rows(clusters_df.collect()) == [
        (0, 20, 0),
        (1, 17, 0),
        (2, 19, 2),
        (3, 16, 3),
    ]


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    base, assignment_counts = words("family", 150), []
    original_join_tiles = NgramJoin._join_tiles

    def spy_join_tiles(self, tiled_df, *args):
        assignment_counts.append(
            tiled_df.selectExpr("zeroifnull(sum(size(tiles)))").first()[0]
        )
        return original_join_tiles(self, tiled_df, *args)

    monkeypatch.setattr(ngram_join.NgramJoin, "_join_tiles", spy_join_tiles)
    rows = [(n, apply_random_edits(base, n, 1)) for n in range(1500)]
    clusters_df = NgramJoin(make_df(spark, rows), slice_shingles=3000).classes()
    assert {row.component_id for row in clusters_df.collect()} == {0}
    assert sum(assignment_counts) < 8 * len(rows)


def test_empty_input(spark):
    join = NgramJoin(make_df(spark, []))
    assert (
        join.classes().collect()
        == join.deduplicated().collect()
        == join.pairs().collect()
        == []
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    actual = queries.ngram_duplicates(spark, sample_dir).collect()
    assert sort_rows(actual) == sort_rows(brute_force_classes(rows, 4, 0.85))


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    edge_cases = [
        (-1, None),
        (-2, " "),
        (-3, "Two WORDS"),
        (None, "two\twords"),
        (-4, "É"),
        (-5, "é"),
    ]
    sample_df = read_documents(spark, sample_dir).select("doc_id", "text")
    sample_df.union(make_df(spark, edge_cases + edge_cases[-1:])).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    connection = duckdb.connect()
    connection.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
        "documents"
    )
    expected = connection.execute(SHINGLE_CLUSTERS).fetchall()
    assert sort_rows(
        queries.ngram_duplicates(spark, str(tmp_path)).collect()
    ) == sort_rows(expected)
