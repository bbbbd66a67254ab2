"""Tests that MinHash search fetches distant candidates only for queries lacking close neighbors."""

import math

from featureloom.operators.similarity import candidates
from featureloom.operators.similarity.minhash import MinHash
from featureloom.plans.storage import local_frame
from tests.support import assert_same_rows, rows, values


def test_queries_with_enough_close_neighbors_skip_distant_candidates(
    spark, monkeypatch
):
    original_keep_close = candidates.keep_close
    fallback_query_ids = set()

    def keep_close_spy(pairs, a, b, max_distance, *passthrough_cols):
        if max_distance == math.inf:
            fallback_query_ids.update(values(pairs, "id_b"))
        return original_keep_close(pairs, a, b, max_distance, *passthrough_cols)

    monkeypatch.setattr(candidates, "keep_close", keep_close_spy)
    corpus = [(0, [1, 2]), (1, [1, 2]), (2, [5, 6]), (3, [5, 7])]
    queries = [(10, [1, 2]), (11, [5, 6])]
    dfs = (
        local_frame(spark, records, "id bigint, v array<int>")
        for records in (corpus, queries)
    )
    neighbors = MinHash(n_tables=40).nearest(*dfs, "id", "v", k=2).drop("shared_hashes")
    expected = [(0, 10, 0.0, 1), (1, 10, 0.0, 2), (2, 11, 0.0, 1), (3, 11, 2 / 3, 2)]
    assert_same_rows(rows(neighbors), expected)
    assert fallback_query_ids == {11}
