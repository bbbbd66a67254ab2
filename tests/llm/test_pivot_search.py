"""Tests for the pivot-distance index against brute-force top-k inner product search."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.errors import PySparkException

from featureloom.llm.pivot_search import PivotIndex, quantize
from featureloom.llm.queries import nearest_embeddings
from featureloom.llm.queries_sql import TOP_INNER_PRODUCTS
from tests.llm import corpus
from tests.llm.corpus import VECTOR_SCHEMA, sort_rows, make_df


def brute_force_top_k(rows, queries, k):
    def quantize_valid_rows(vector_rows):
        return [
            (vec_id, tuple(math.floor(256 * value) for value in vector))
            for vec_id, vector in vector_rows
            if None not in (vec_id, vector, *(vector or ()))
            and np.isfinite(vector).all()
        ]

    candidates, top_k = quantize_valid_rows(rows), []
    for query_id, query in set(quantize_valid_rows(queries)):
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        top_k += [
            (query_id, n + 1, vec_id, -neg_score)
            for n, (neg_score, vec_id) in enumerate(ranked[:k])
        ]
    return top_k


def search(spark, rows, queries, k, block_queries=4096, **index_options):
    vectors_df, queries_df = (
        corpus.with_conflicting_columns(make_df(spark, x, VECTOR_SCHEMA))
        for x in (rows, queries)
    )
    vector = quantize("embedding", 256)
    index = PivotIndex.build(vectors_df, "vec_id", vector, **index_options)
    return index.search(
        queries_df, "vec_id", vector, k, block_queries=block_queries
    ).collect()


def test_matches_brute_force_on_ties_duplicates_edge_cases_and_varying_norms(
    spark, any_limits
):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((600, 6)) * rng.lognormal(0, 0.5, (600, 1))).tolist()
    vectors += (rng.integers(-2, 3, (200, 6)) / 256).tolist() + [[4.0] * 6] * 400
    vectors += [
        None,
        [],
        [0.0] * 6,
        [1.0, None],
        [math.nan] * 6,
        [math.inf],
        [-9.0],
        [1.0] * 9,
    ]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    rows += [rows[3], (None, [50.0] * 6)]
    queries = rows[::9] + rows[-10:] + rows[:1]
    actual = search(
        spark, rows, queries, 5, block_queries=40, n_pivots=8, page_rows=300
    )
    assert sort_rows(actual) == sort_rows(brute_force_top_k(rows, queries, 5))


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(n, [4e6 + n / 256, 4e6 - n / 256, 1 / 256]) for n in range(12)]
    assert sort_rows(search(spark, rows, rows[:3], 3)) == sort_rows(
        brute_force_top_k(rows, rows[:3], 3)
    )


def test_supports_large_norm_vectors_as_candidates_and_queries(spark):
    rows = list(enumerate(np.random.default_rng(4).standard_normal((60, 3)).tolist()))
    rows += [(60, [2e7, 0.0, 0.0]), (61, [0.0, 1e12, 1e12]), (62, [1.0, 1e12, -1e12])]
    actual = search(spark, rows, rows, 5, n_pivots=4, page_rows=20)
    assert sort_rows(actual) == sort_rows(brute_force_top_k(rows, rows, 5))


def test_int64_overflow_raises_only_for_returned_scores(spark):
    rows = [(0, [1e12]), (1, [-1e12]), (2, [1.0])]
    assert sort_rows(search(spark, rows, rows[:1], 1)) == sort_rows(
        brute_force_top_k(rows, rows[:1], 1)
    )
    for queries, k in ((rows[:1], 2), ([(3, [1e12])], 1)):
        with pytest.raises(PySparkException, match="does not fit 64 bits"):
            search(spark, rows, queries, k, page_rows=1)


def test_quantization_overflow_raises_for_finite_vector(spark):
    rows = [(0, [1.0]), (1, [2.0]), (2, [1e30, math.nan]), (None, [1e30])]
    assert sort_rows(search(spark, rows, rows, 1)) == sort_rows(
        brute_force_top_k(rows, rows, 1)
    )
    with pytest.raises(PySparkException, match="does not fit 64 bits"):
        search(spark, [*rows, (3, [1e30])], rows, 1)


def test_search_prunes_most_pages_for_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(2)
    points = rng.standard_normal((20, 16)).repeat(250, 0) + rng.normal(
        0, 0.05, (5000, 16)
    )
    rows = list(enumerate((points / np.linalg.norm(points, axis=1)[:, None]).tolist()))
    queries = rows[::100]
    visit_counts = []
    original_visit = PivotIndex._visit

    def spy_visit(self, visits_df, *args):
        visit_counts.append(visits_df.count())
        return original_visit(self, visits_df, *args)

    monkeypatch.setattr(PivotIndex, "_visit", spy_visit)
    assert sort_rows(search(spark, rows, queries, 5, page_rows=200)) == sort_rows(
        brute_force_top_k(rows, queries, 5)
    )
    assert sum(visit_counts) < len(queries) * 25 / 4


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_fewer_than_k_candidates(spark, n_rows):
    rows = [(n, [1.0, -n]) for n in range(n_rows)]
    queries = [(0, [1.0, 0.0])]
    assert sort_rows(search(spark, rows, queries, 5)) == sort_rows(
        brute_force_top_k(rows, queries, 5)
    )


def test_index_is_searchable_after_save_and_load(spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(3).standard_normal((80, 4)).tolist()))
    df = make_df(spark, rows, VECTOR_SCHEMA)
    vector = quantize("embedding", 256)
    PivotIndex.build(df, "vec_id", vector).save(spark, str(tmp_path))
    index = PivotIndex.load(spark, str(tmp_path))
    assert sort_rows(index.search(df, "vec_id", vector, 2).collect()) == sort_rows(
        brute_force_top_k(rows, rows, 2)
    )
    assert index.search(df.limit(0), "vec_id", vector, 2).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.execute(TOP_INNER_PRODUCTS).fetchall()
    assert expected and sort_rows(
        nearest_embeddings(spark, sample_dir).collect()
    ) == sort_rows(expected)
