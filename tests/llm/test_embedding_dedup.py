"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from featureloom.llm import queries
from featureloom.llm.embedding_dedup import find_near_duplicates
from featureloom.llm.hnsw import HnswGraph
from featureloom.llm.shard_links import NeighborSearchConfig, ShardLinks, normalize_rows
from featureloom.llm.tables import read_embeddings
from tests.llm import corpus
from tests.llm.corpus import VECTOR_SCHEMA, sort_rows, make_df

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def brute_force_dedup(rows, threshold=0.9):
    matrix = np.zeros((len(rows), max(len(vector or ()) for _, vector in rows)))
    for i, (_, vector) in enumerate(rows):
        if vector and None not in vector and np.isfinite(vector).all() and any(vector):
            scaled = np.array(vector) / np.abs(vector).max()
            matrix[i, : len(scaled)] = scaled / np.linalg.norm(scaled)
    adjacency = (matrix @ matrix.T >= threshold) & ~np.eye(len(rows), dtype=bool)
    components = corpus.components(len(rows), zip(*adjacency.nonzero()))
    min_ids = [
        corpus.smallest_id(rows[member][0] for member in members)
        for members in components
    ]
    n_links = adjacency.sum(1).tolist()
    return [
        (row[0], n, min_id, row[0] == min_id)
        for row, n, min_id in zip(rows, n_links, min_ids)
    ]


def rotate_vectors(rng, vectors, cosines):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= unit_vectors * np.vecdot(orthogonal, unit_vectors)[:, None]
    orthogonal /= np.linalg.norm(orthogonal, axis=1)[:, None]
    return (
        cosines[:, None] * unit_vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal
    )


def test_matches_brute_force_on_edge_cases_chains_duplicates_and_dense_cluster(
    spark, any_limits
):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((300, 24))
    cluster = rotate_vectors(rng, np.tile(base[0], (250, 1)), rng.uniform(0.92, 1, 250))
    neighbors = rotate_vectors(
        rng, base[1:61], np.tile([0.9 + 1e-9, 0.9 - 1e-9, 0.97], 20)
    )
    vectors = [
        *np.vstack([base, cluster, neighbors, 3 * base[5:8]]).tolist(),
        *[base[2].tolist()] * 40,
    ]
    vectors += [[math.cos(0.4 * step), math.sin(0.4 * step)] for step in range(6)]
    vectors += [(base[9] * 1e300).tolist(), (base[9] * 1e-300).tolist()]
    vectors += [None, [], [0.0] * 24, [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    rows = list(enumerate(vectors, -3))
    rows += [rows[100], (None, vectors[101]), (None, None), (0, vectors[200])]

    df = corpus.with_conflicting_columns(make_df(spark, rows, VECTOR_SCHEMA), "KEPT")
    actual = find_near_duplicates(df).rows.collect()
    assert sort_rows(
        [row[name] for name in RESULT_COLUMNS] for row in actual
    ) == sort_rows(brute_force_dedup(rows))
    corpus.assert_conflicting_columns_preserved(actual)


def test_recall_among_many_unrelated_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((5000, 64))
    vectors = np.vstack(
        [base, rotate_vectors(rng, base[:1000], rng.uniform(0.88, 0.94, 1000))]
    )
    rows = list(enumerate(vectors.tolist()))
    result = find_near_duplicates(make_df(spark, rows, VECTOR_SCHEMA))
    actual = dict(result.rows.select("vec_id", "n_links").collect())
    expected = {vec_id: n_links for vec_id, n_links, _, _ in brute_force_dedup(rows)}
    assert all(actual[vec_id] <= n_links for vec_id, n_links in expected.items())
    assert sum(actual.values()) >= 0.99 * sum(expected.values())
    audits = result.audits.collect()
    assert audits and all(audit.beam and audit.recall >= 0.95 for audit in audits)


def test_beam_width_increases_when_recall_audit_fails():
    vectors = np.random.default_rng(3).standard_normal((4000, 48))
    graph = HnswGraph.build(normalize_rows(vectors), 6, 24)
    nodes = np.arange(len(vectors))
    assert [len(layer) for layer in graph.layers] == [4000, 667, 112, 19, 4]
    links = ShardLinks(
        vectors, np.ones(len(vectors), int), NeighborSearchConfig(beam=4)
    )
    (audit,) = links.find([(nodes, nodes, graph.layers)])
    assert audit.beam > 4 and audit.recall >= 0.95


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, [2.0]), (2, [3.0]), (3, [-1.0])]]
)
def test_empty_and_tiny_inputs(spark, rows):
    actual = (
        find_near_duplicates(make_df(spark, rows, VECTOR_SCHEMA))
        .rows.select(*RESULT_COLUMNS)
        .collect()
    )
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows) if rows else [])


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = read_embeddings(spark, sample_dir).select("vec_id", "embedding").collect()
    actual = queries.embedding_duplicates(spark, sample_dir).collect()
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows))
