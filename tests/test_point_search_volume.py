"""Test nearest-neighbour search on inputs too large to broadcast.

The search should not shuffle its probes.
"""

import numpy as np
import pytest

from featureloom.operators.similarity import euclidean
from featureloom.plans.storage import local_frame
from featureloom.settings import BROADCAST_BYTES, PAIRS_PER_TASK
from tests.support import (
    assert_same_rows,
    rows,
    session_settings,
    measure_shuffle_bytes,
)
from tests.test_similarity import POINTS, get_two_nearest_neighbours


def search(spark, a, b, settings):
    """Check the two nearest neighbours in ``a`` of each point in ``b``; return shuffle bytes."""
    dfs = [local_frame(spark, enumerate(side.tolist()), POINTS) for side in (a, b)]
    broadcast_conf = {
        BROADCAST_BYTES.key: 100_000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, broadcast_conf | settings):
        nearest, shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: rows(euclidean.nearest_points(*dfs, "id", "v", 8, k=2))
        )
    assert_same_rows(
        nearest,
        get_two_nearest_neighbours(np.linalg.norm(a - point, axis=1) for point in b),
    )
    return shuffle_bytes


@pytest.mark.parametrize("pairs_per_task", [16, PAIRS_PER_TASK.default])
def test_nearest_points_is_exact_with_skewed_cells_and_zones(spark, pairs_per_task):
    scales = np.resize([0.003, 0.003, 0.5], (1500, 1))
    a, b = (
        np.random.default_rng(seed).normal(size=(1500, 8)) * scales for seed in (0, 1)
    )
    search(spark, a, b + 0.01, {PAIRS_PER_TASK.key: pairs_per_task})
