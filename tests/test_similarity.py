"""Test similarity joins and nearest-neighbour searches against brute-force results."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from featureloom.jobs import similarity as jobs
from featureloom.jobs.inputs_sql import is_finite_list_sql
from featureloom.jobs.similarity_sql import SIMILAR_SET_PAIRS
from featureloom.operators.similarity import candidates, euclidean, jaccard, set_keys
from featureloom.operators.similarity.minhash import MinHash
from featureloom.operators.similarity.projections import RandomProjections
from featureloom.plans.joins import pair_join
from featureloom.plans.storage import local_frame
from featureloom.settings import PARTNERS_PER_MEMBER
from tests import brute_force
from tests.support import (
    assert_same_rows,
    rows,
    run_sql,
    session_settings,
    values,
    write_tables,
)

POINTS = "id bigint, v array<double>"
SETS = "id bigint, v array<int>"


def make_mixed_density_points(seed, n_points, width):
    """Generate points that are one third identical, one third near-identical, the rest scattered."""
    scales = np.resize([0.0, 1e-4, 2.0], (n_points, 1))
    points = np.random.default_rng(seed).normal(size=(n_points, width)) * scales
    return list(enumerate(points.tolist()))


def make_overlapping_sets(seed, n_sets):
    """Generate sets from a small universe, so that many distances tie or equal the threshold."""
    rng = Random(seed)
    sets = [[0, *rng.choices(range(14), k=rng.randrange(9))] for _ in range(n_sets)]
    return list(enumerate([*sets, *[[1, 2, 3]] * (n_sets // 2), None, [], [None, 4]]))


def make_nested_sets(seed, n_sets):
    """Generate sets of 1 to 150 members with varying overlap; low values are the most frequent."""
    rng = Random(seed)
    sizes = (round(150 ** rng.random()) for _ in range(n_sets))
    sets = (
        rng.sample(range(round(size * rng.uniform(1, 2.5))), size) for size in sizes
    )
    return list(enumerate(sets))


def get_two_nearest_neighbours(distances):
    """Return the expected rows for k=2, given each query's distances to all reference rows."""
    return [
        (int(id_a), id_b, float(query_distances[id_a]), rank)
        for id_b, query_distances in enumerate(distances)
        for rank, id_a in enumerate(np.argsort(query_distances, kind="stable")[:2], 1)
    ]


def track_join_row_counts(monkeypatch, module):
    """Patch ``module.pair_join`` to append each join's output row count to the returned list."""
    counts = []

    def counting_join(*args):
        joined = pair_join(*args)
        counts.append(joined.count())
        return joined

    monkeypatch.setattr(module, "pair_join", counting_join)
    return counts


@pytest.mark.parametrize(
    ("width", "max_distance"), [(1, 0.1), (2, 1.0), (12, 7.0), (70, 17.0)]
)
def test_euclidean_join_is_exact_at_any_width(spark, width, max_distance):
    a = make_mixed_density_points(0, 90, width)
    b = make_mixed_density_points(1, 60, width)
    dfs = (spark.createDataFrame(side, POINTS) for side in (a, b))
    pairs = euclidean.euclidean_join(*dfs, "id", "v", width, max_distance)
    assert_same_rows(
        rows(pairs),
        brute_force.find_pairs_within_distance(a, b, math.dist, max_distance),
    )


@pytest.mark.parametrize(
    ("width", "k", "max_distance"), [(3, 2, math.inf), (8, 3, 4.0)]
)
def test_nearest_points_is_exact_on_dense_data(spark, width, k, max_distance):
    a = make_mixed_density_points(0, 4500, width)
    b = make_mixed_density_points(1, 90, width)
    dfs = (spark.createDataFrame(side, POINTS) for side in (a, b))
    nearest = euclidean.nearest_points(*dfs, "id", "v", width, k, max_distance)
    expected = brute_force.nearest(
        brute_force.find_pairs_within_distance(a, b, math.dist, max_distance), k
    )
    assert_same_rows(rows(nearest), expected)


def test_nearest_points_is_exact_and_prunes_candidates_in_dense_cluster(
    spark, monkeypatch
):
    a, b = (np.random.default_rng(n).normal(0, 0.2, (n, 8)) for n in (30_000, 200))
    dfs = (local_frame(spark, enumerate(side.tolist()), POINTS) for side in (a, b))
    pair_counts = track_join_row_counts(monkeypatch, euclidean)
    nearest = rows(euclidean.nearest_points(*dfs, "id", "v", 8, k=2, max_distance=1.5))

    assert_same_rows(
        nearest,
        get_two_nearest_neighbours(np.linalg.norm(a - point, axis=1) for point in b),
    )
    assert sum(pair_counts) < len(a) * len(b) / 3


@pytest.mark.parametrize("spread", [0.003, 0.05])
def test_nearest_points_scales_near_linearly_between_clusters(
    spark, monkeypatch, spread
):
    pair_counts = track_join_row_counts(monkeypatch, euclidean)
    for n_points in (4000, 8000):
        a, b = (
            np.random.default_rng(seed).normal(0, spread, (n_points, 8))
            for seed in (0, 1)
        )
        b += 1 / math.sqrt(8)
        dfs = (local_frame(spark, enumerate(side.tolist()), POINTS) for side in (a, b))
        nearest = rows(
            euclidean.nearest_points(*dfs, "id", "v", 8, k=2, max_distance=1.5)
        )
        assert_same_rows(
            nearest,
            get_two_nearest_neighbours(
                np.linalg.norm(a - point, axis=1) for point in b
            ),
        )
    n_pairs_small, n_pairs_large = pair_counts
    assert n_pairs_large < 2.5 * n_pairs_small and n_pairs_large < 8000**2 / 10


def test_search_returns_all_points_when_fewer_than_k(spark):
    a, b = (spark.createDataFrame([(1, [x, 0.0])], POINTS) for x in (0.0, 5.0))
    assert rows(euclidean.nearest_points(a, b, "id", "v", 2, k=3)) == [(1, 1, 5.0, 1)]
    assert rows(euclidean.nearest_to_point(a, "id", "v", [3.0, 4.0], k=3)) == [
        (5.0, 1, 1)
    ]


def test_stored_projections_are_reused(spark, tmp_path, monkeypatch):
    points = make_mixed_density_points(0, 30, 2)
    vectors = spark.createDataFrame(
        [(n, Vectors.dense(p)) for n, p in points], ["id", "v"]
    )
    hasher = RandomProjections(width=2, n_tables=3, bucket_length=2.0)
    hasher.transform(vectors, "v").write.parquet(f"{tmp_path}/hashed")
    hashed = spark.read.parquet(f"{tmp_path}/hashed")

    monkeypatch.setattr(
        RandomProjections, "directions", lambda _: pytest.fail("Hashed again.")
    )
    pairs = euclidean.euclidean_join(hashed, hashed, "id", "v", 2, 1.5)
    nearest = euclidean.nearest_points(
        hashed, hashed, "id", "v", 2, k=1, max_distance=1.5
    )
    expected = brute_force.find_pairs_within_distance(points, points, math.dist, 1.5)
    assert_same_rows(rows(pairs), expected)
    assert_same_rows(rows(nearest), brute_force.nearest(expected, 1))


def test_lsh_projections_match_dot_products(spark, awkward_dir):
    query = f"SELECT * FROM points_a WHERE {is_finite_list_sql('features', 8)}"
    directions = RandomProjections(width=8, n_tables=3).directions()
    expected = [
        (point_id, table, float(direction @ point))
        for point_id, point in run_sql(awkward_dir, query).fetchall()
        for table, direction in enumerate(directions)
    ]
    assert_same_rows(
        rows(jobs.euclidean_lsh_hash(spark, awkward_dir).drop("bucket")), expected
    )


def test_close_points_usually_share_lsh_bucket(spark, sample_dir):
    query = f"SELECT features FROM points_a WHERE {is_finite_list_sql('features', 8)} ORDER BY point_id"
    points = np.array([point for (point,) in run_sql(sample_dir, query).fetchall()])
    hashed = (
        jobs.euclidean_lsh_hash(spark, sample_dir)
        .orderBy("point_id", "hash_table")
        .toPandas()
    )
    projections, buckets = (
        hashed[name].values.reshape(-1, 3) for name in ("projection", "bucket")
    )

    directions = np.linalg.lstsq(points, projections)[0]
    assert np.allclose(points @ directions, projections, rtol=0, atol=1e-9)
    assert np.allclose(directions.T @ directions, np.eye(3))
    assert np.array_equal(buckets, np.floor(projections / 2))
    is_close = (
        np.linalg.norm(points[:n] - point, axis=1) < 1.5
        for n, point in enumerate(points)
    )
    collisions = [
        (buckets[:n][mask] == buckets[n]).any(axis=1) for n, mask in enumerate(is_close)
    ]
    assert np.concatenate(collisions).mean() >= 0.85


@pytest.mark.parametrize("max_distance", [0.25, 0.6, 1.0])
def test_jaccard_join_and_search_are_exact_at_any_threshold(spark, max_distance):
    a = make_overlapping_sets(0, 80)
    b = make_overlapping_sets(1, 40)
    dfs = [spark.createDataFrame(side, SETS) for side in (a, b)]
    expected = brute_force.find_pairs_within_distance(
        a, b, brute_force.jaccard_distance, max_distance
    )
    nearest = jaccard.nearest_sets(*dfs, "id", "v", 3, max_distance)
    assert_same_rows(
        rows(jaccard.jaccard_join(*dfs, "id", "v", max_distance)), expected
    )
    assert_same_rows(rows(nearest), brute_force.nearest(expected, 3))


@pytest.mark.parametrize("partners_per_member", [0, 7, 31])
@pytest.mark.parametrize("max_distance", [0.3, 0.6, 0.9])
def test_jaccard_results_are_exact_with_frequent_members(
    spark, max_distance, partners_per_member
):
    a = make_nested_sets(0, 150)
    b = make_nested_sets(1, 100)
    dfs = [spark.createDataFrame(side, SETS) for side in (a, b)]
    with session_settings(spark, {PARTNERS_PER_MEMBER.key: partners_per_member}):
        pairs = rows(jaccard.jaccard_join(*dfs, "id", "v", max_distance))
        nearest = rows(jaccard.nearest_sets(*dfs, "id", "v", 2, max_distance))
    expected = brute_force.find_pairs_within_distance(
        a, b, brute_force.jaccard_distance, max_distance
    )
    assert_same_rows(pairs, expected)
    assert_same_rows(nearest, brute_force.nearest(expected, 2))


def test_unrelated_sets_with_frequent_members_rarely_share_join_key(spark):
    def get_collision_rate(partners_per_member):
        members = "array_distinct(transform(sequence(1, 12), n -> pmod(hash(id, n), 400))) members"
        a, b = (spark.range(n, n + 1000).selectExpr("id", members) for n in (0, 1000))
        with session_settings(spark, {PARTNERS_PER_MEMBER.key: partners_per_member}):
            sets = set_keys.encode_sets(a, b).df
        keys_a, keys_b = (
            set_keys.join_keys(sets.where(s), 0.6) for s in ("in_a", "NOT in_a")
        )
        return keys_a.join(keys_b, "key").count() / 1000**2

    pair_key_rate = get_collision_rate(1)
    single_key_rate = get_collision_rate(1000)
    assert single_key_rate > 0.1 and pair_key_rate < single_key_rate / 10


def test_nearest_sets_is_exact_and_prunes_candidates_for_near_duplicates(
    spark, monkeypatch
):
    rng = Random(0)
    a, b = (
        [(n, [*rng.sample(range(8), 7), rng.randrange(10, 500)]) for n in range(600)]
        for _ in "ab"
    )
    dfs = [spark.createDataFrame(side, SETS) for side in (a, b)]
    pair_counts = track_join_row_counts(monkeypatch, candidates)
    with session_settings(spark, {PARTNERS_PER_MEMBER.key: 100}):
        nearest = rows(jaccard.nearest_sets(*dfs, "id", "v", 2, 0.6))
    expected = brute_force.find_pairs_within_distance(
        a, b, brute_force.jaccard_distance, 0.6
    )
    assert len(expected) == len(a) * len(b)
    assert_same_rows(nearest, brute_force.nearest(expected, 2))
    assert sum(pair_counts) < len(expected) / 100


def test_nearest_sets_scales_near_linearly_in_dense_cluster(spark, monkeypatch):
    pair_counts = track_join_row_counts(monkeypatch, candidates)
    totals = []
    for n_sets in (2000, 4000):
        a, b = (
            np.random.default_rng(seed).random((n_sets, 24)).argsort(1) < 18
            for seed in (0, 1)
        )
        sets = ([np.flatnonzero(mask).tolist() for mask in side] for side in (a, b))
        dfs = (local_frame(spark, enumerate(side), SETS) for side in sets)
        nearest = rows(jaccard.nearest_sets(*dfs, "id", "v", 2, 0.6))
        assert_same_rows(
            nearest,
            get_two_nearest_neighbours(
                (a ^ mask).sum(1) / (a | mask).sum(1) for mask in b
            ),
        )
        totals.append(sum(pair_counts) - sum(totals))
    assert totals[1] < 2.5 * totals[0] and totals[1] < 4000**2 / 2


def test_jaccard_join_supports_string_members(spark):
    df = spark.createDataFrame(
        [(1, ["sun", "rain"]), (2, ["sun"])], "id int, v array<string>"
    )
    pairs = jaccard.jaccard_join(df.where("id = 1"), df, "id", "v", 0.6)
    assert_same_rows(rows(pairs), [(1, 1, 0.0), (1, 2, 0.5)])


def test_vector_is_treated_as_set_of_nonzero_indices(spark):
    vectors = [
        (1, Vectors.dense(0.0, 7.0, 0.0, -1.0)),
        (2, Vectors.sparse(4, {0: 0.0, 1: 1.0})),
    ]
    df = spark.createDataFrame(vectors, ["id", "v"])
    assert rows(jaccard.nearest_to_set(df, "id", "v", {1, 3}, k=2)) == [
        (0.0, 1, 1),
        (0.5, 2, 2),
    ]


def test_signature_contains_minimum_hash_per_table(spark, awkward_dir):
    sets = {
        n: set(v or ()) - {None}
        for n, v in run_sql(awkward_dir, "FROM sets_a").fetchall()
    }
    signatures = rows(jobs.minhash_signature(spark, awkward_dir))
    hashes = {(table, member): min_hash for _, table, min_hash, member in signatures}
    assert len(signatures) == 5 * sum(map(bool, sets.values()))
    for set_id, table, min_hash, member in signatures:
        assert member in sets[set_id]
        assert min_hash == min(
            hashes.get((table, other), math.inf) for other in sets[set_id]
        )


def test_signature_match_rate_approximates_jaccard_similarity(spark):
    sets = spark.createDataFrame([(1, list(range(30))), (2, list(range(10, 40)))], SETS)
    first, second = values(MinHash(n_tables=1000).transform(sets, "v"), "signature")
    assert np.mean(np.equal(first, second)) == pytest.approx(0.5, abs=0.05)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_minhash_join_has_high_recall_and_no_false_positives(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact = {
        (id_a, id_b): d
        for id_a, id_b, d in run_sql(data_dir, SIMILAR_SET_PAIRS).fetchall()
    }
    actual = rows(jobs.minhash_similarity_join(spark, data_dir))
    assert_same_rows(
        actual, {(id_a, id_b, exact[id_a, id_b]) for id_a, id_b, _ in actual}
    )
    assert len(actual) >= 0.97 * len(exact)


@pytest.mark.usefixtures("tiny_limits")
def test_stored_signatures_are_reused(spark, tmp_path):
    sets = make_overlapping_sets(0, 30)
    hasher = MinHash(n_tables=30)
    hasher.transform(spark.createDataFrame(sets, SETS), "v").write.parquet(
        f"{tmp_path}/signed"
    )
    hashed = spark.read.parquet(f"{tmp_path}/signed")
    assert hasher.transform(hashed, "v") is hashed
    assert hasher.recall(0.5) > 1 - 1e-9
    expected = brute_force.find_pairs_within_distance(
        sets, sets, brute_force.jaccard_distance, 0.5
    )
    assert_same_rows(rows(hasher.join(hashed, hashed, "id", "v", 0.5)), expected)


@pytest.mark.parametrize("max_partners", [0, 5])
def test_hot_bucket_fallback_matches_direct_join(spark, max_partners):
    a = make_overlapping_sets(0, 80)
    b = make_overlapping_sets(1, 40)
    dfs = [spark.createDataFrame(side, SETS) for side in (a, b)]
    direct_pairs, fallback_pairs = (
        rows(MinHash(n_tables=6).join(*dfs, "id", "v", 0.6, 2, limit))
        for limit in (1_000, max_partners)
    )
    exact = brute_force.find_pairs_within_distance(
        a, b, brute_force.jaccard_distance, 0.6
    )
    assert sorted(fallback_pairs) == sorted(set(direct_pairs))
    assert set() < set(direct_pairs) < set(exact)


@pytest.mark.parametrize("max_partners", [0, 1_000])
def test_search_on_stored_signatures_returns_nearest_candidates(
    spark, tmp_path, monkeypatch, max_partners
):
    hasher = MinHash(n_tables=5)
    dfs = []
    sides = [make_nested_sets(0, 60), make_nested_sets(1, 40)]
    sides[0] += [(100 + n, members) for n, members in make_overlapping_sets(0, 30)]
    for name, side in zip("ab", sides):
        hasher.transform(spark.createDataFrame(side, SETS), "v").write.parquet(
            f"{tmp_path}/{name}"
        )
        dfs.append(spark.read.parquet(f"{tmp_path}/{name}"))
    single_query_rows = rows(
        hasher.nearest_to_set(dfs[0], "id", "v", sides[1][0][1], k=2)
    )
    monkeypatch.setattr(MinHash, "_signature", lambda _: pytest.fail("Hashed again."))
    actual = rows(hasher.nearest(*dfs, "id", "v", 2, max_partners=max_partners))

    references, queries = map(rows, dfs)
    matches = {
        (id_a, id_b): (brute_force.jaccard_distance(a, b), n_shared)
        for id_a, a, hashes_a in references
        for id_b, b, hashes_b in queries
        if (n_shared := sum(np.equal(hashes_a, hashes_b)))
    }
    top_k = brute_force.nearest([(*pair, d) for pair, (d, _) in matches.items()], 2)
    assert_same_rows(
        (row[:4] for row in actual), {(*row[:2], *matches[row[:2]]) for row in actual}
    )
    assert_same_rows(
        ((row[1], row[4]) for row in actual), ((row[1], row[3]) for row in top_k)
    )
    close_pairs = ((*row[:3], row[4]) for row in actual if row[2] < 0.6)
    assert_same_rows(close_pairs, (row for row in top_k if row[2] < 0.6))
    assert_same_rows(
        single_query_rows,
        ((d, id_a, rank) for id_a, id_b, d, rank in top_k if id_b == 0),
    )


@pytest.fixture(scope="module")
def nearest_in_meaning(spark, sample_dir, tmp_path_factory):
    """Mask a quarter of the text labels and find the nearest neighbours by embedding.

    Return the masked data directory, the held-out labels and the neighbour rows.
    """
    query = "SELECT sample_id, text, label, lang FROM text_samples"
    samples = run_sql(sample_dir, query).fetchall()
    held_out = {
        n: label for n, _, label, _ in samples if label is not None and n % 4 == 0
    }
    masked = [
        (n, text, None if n in held_out else label, lang)
        for n, text, label, lang in samples
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("masked"), text_samples=masked)
    return data_dir, held_out, jobs.embedded_text_neighbors(spark, data_dir).collect()


def test_embedding_neighbours_usually_share_language(nearest_in_meaning):
    data_dir, _, nearest = nearest_in_meaning
    query = r"SELECT sample_id, label, lang FROM text_samples WHERE text ~ '(?s).*[^\t-\r ].*'"
    samples = {
        n: (label, lang) for n, label, lang in run_sql(data_dir, query).fetchall()
    }
    expected = [
        (n, rank)
        for n, (label, _) in samples.items()
        if label is None
        for rank in (1, 2)
    ]
    assert_same_rows(
        [(row.unlabelled_id, row.neighbor_rank) for row in nearest], expected
    )
    assert all(row.label == samples[row.labelled_id][0] for row in nearest)
    same_lang = [
        samples[row.unlabelled_id][1] == samples[row.labelled_id][1] for row in nearest
    ]
    assert np.mean(same_lang) >= 0.8


def test_embedding_neighbours_predict_held_out_labels(nearest_in_meaning):
    _, held_out, nearest = nearest_in_meaning
    test_rows = [row for row in nearest if row.unlabelled_id in held_out]
    positive_rate = np.mean(list(held_out.values()))
    baseline = positive_rate**2 + (1 - positive_rate) ** 2
    assert (
        np.mean([row.label == held_out[row.unlabelled_id] for row in test_rows])
        > baseline + 0.12
    )
