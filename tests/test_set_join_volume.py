"""Test that a Jaccard join too large to broadcast does not shuffle a set once per pair."""

from random import Random

from featureloom.operators.similarity import jaccard
from featureloom.plans.storage import local_frame
from featureloom.settings import BROADCAST_BYTES
from tests.support import (
    assert_same_rows,
    rows,
    session_settings,
    measure_shuffle_bytes,
)


def test_jaccard_join_verifies_near_duplicates_without_shuffling_sets_per_pair(spark):
    rng = Random(0)
    base_sets = [rng.sample(range(10**4, 10**9), 60) for _ in range(10)]
    sets = [(n, [*base_sets[n % 10], n]) for n in range(1000)]
    df = local_frame(spark, sets, "id bigint, v array<int>")
    no_broadcast_conf = {
        BROADCAST_BYTES.key: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(
        spark, {**no_broadcast_conf, "spark.sql.shuffle.partitions": 64}
    ):
        pairs = jaccard.jaccard_join(df, df, "id", "v", 0.1)
        actual, shuffle_bytes = measure_shuffle_bytes(spark, lambda: rows(pairs))
    expected = [
        (a, b, (a != b) * 2 / 62) for a in range(1000) for b in range(a % 10, 1000, 10)
    ]
    assert_same_rows(actual, expected)
    assert shuffle_bytes < 45 * len(expected)
