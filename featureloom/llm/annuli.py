"""The exact search of one page of a pivot-distance index, and the bound that steers it."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from featureloom.llm.vector_arrays import as_matrix, inner_products

NO_SCORE = -(2**63)

# Scores beyond 64 bits are held at this magnitude, which still ranks them against all others.
OVERFLOW = 2**63 - 1

# No bound is lower, so that even as a double it stays apart from ``NO_SCORE``.
_LOWEST_BOUND = -(2.0**62)

_ROWS_PER_ANNULUS = 256


def score_upper_bound[T](
    norm: T,
    distance: T,
    near: T,
    far: T,
    longest: T,
    greatest: Callable,
    least: Callable,
) -> T:
    """The most that a query can score in an annulus, for arrays and for columns alike.

    The query has this ``norm`` and ``distance`` from the pivot. The annulus holds vectors between
    ``near`` and ``far`` from it, with norms up to ``longest``. By the triangle inequality they are
    at least ``gap`` from the query, and ``2 q.x = |q|^2 + |x|^2 - |q - x|^2``. The small terms make
    sure that rounding can only loosen the bound.
    """
    gap = greatest(greatest(distance - far, near - distance), distance * 0)
    squares = norm * norm + longest * longest
    slack = 1e-6 * (squares + distance * distance + far * far)
    bound = least((squares - gap * gap) / 2 + slack, norm * longest * (1 + 1e-12))
    return greatest(bound, distance * 0 + _LOWEST_BOUND)


def search_page(page: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` best rows of a page, among those that reach its ``floor``.

    A query takes the annuli in the order of their bounds, twice as many in each step, and is done
    when no bound left reaches its k-th best score.
    """
    page = page.sort_by([(name, "ascending") for name in ("pivot", "distance", "id")])
    ids = page["id"].to_numpy()
    own_ids = queries["id"].to_numpy()
    starts, bounds = _compute_annulus_bounds(page, queries)
    least_ids = np.minimum.reduceat(ids, starts)
    ends = [*starts[1:], len(page)]
    turns = np.argsort(-bounds, 1, kind="stable").argsort(1)

    # Doubles multiply far faster than integers, and are exact as long as no sum reaches 2 ** 53.
    is_small = queries["norm"].to_numpy().max() * page["norm"].to_numpy().max() < 2**52
    number_type = np.float64 if is_small else np.int64
    vectors, probes = (
        as_matrix(table["vector"]).astype(number_type) for table in (page, queries)
    )
    floors = queries["floor"].to_numpy()
    best_scores = np.full((len(queries), k), NO_SCORE)
    best_ids = np.zeros((len(queries), k), int)
    for first, last in pairwise(2 ** np.arange(len(starts).bit_length() + 1) - 1):
        needed = np.maximum(floors, best_scores[:, -1])
        loses_tie = (bounds == best_scores[:, -1:]) & (least_ids > best_ids[:, -1:])
        due = (
            (first <= turns) & (turns < last) & (bounds >= needed[:, None]) & ~loses_tie
        )
        for annulus in np.flatnonzero(due.any(0)):
            who = np.flatnonzero(due[:, annulus])
            rows = slice(starts[annulus], ends[annulus])
            scores = _compute_exact_scores(probes[who], vectors[rows])
            scores[own_ids[who, None] == ids[rows]] = NO_SCORE
            gains = scores.max(1) >= needed[who]
            who = who[gains]
            merged = _merge_top_k(
                best_scores[who], best_ids[who], scores[gains], ids[rows]
            )
            best_scores[who], best_ids[who] = merged

    found = (best_scores > NO_SCORE) & (best_scores >= floors[:, None])
    who = found.nonzero()[0]
    return pa.table(
        {
            "query": queries["query"].take(who),
            "query_id": own_ids[who],
            "id": best_ids[found],
            "score": best_scores[found],
        }
    )


def _compute_exact_scores(probes: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products up to ``OVERFLOW``. Pairs that might wrap use unbounded integers."""
    scores = inner_products(probes, vectors).astype(np.int64)
    if probes.dtype == np.int64:
        may_wrap = (
            np.outer(*(np.linalg.norm(side, axis=1) for side in (probes, vectors)))
            > 2.0**62
        )
        for probe in np.flatnonzero(may_wrap.any(1)):
            rows = may_wrap[probe]
            exact = inner_products(
                probes[[probe]].astype(object), vectors[rows].astype(object)
            )
            scores[probe, rows] = exact[0].clip(-OVERFLOW, OVERFLOW)
    return scores


def _compute_annulus_bounds(
    page: pa.Table, queries: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """The first row of each annulus of a sorted page, and each query's bound for each annulus."""
    pivots, distances, norms = (
        page[name].to_numpy() for name in ("pivot", "distance", "norm")
    )
    place_in_cell = np.arange(len(page)) - pivots.searchsorted(pivots)
    starts = np.flatnonzero(place_in_cell % _ROWS_PER_ANNULUS == 0)
    bounds = score_upper_bound(
        queries["norm"].to_numpy()[:, None],
        as_matrix(queries["distances"])[:, pivots[starts]],
        distances[starts],
        np.maximum.reduceat(distances, starts),
        np.maximum.reduceat(norms, starts),
        np.maximum,
        np.minimum,
    )
    return starts, np.floor(bounds)


def _merge_top_k(
    best_scores: np.ndarray, best_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    all_scores = np.hstack([best_scores, scores])
    all_ids = np.hstack([best_ids, np.broadcast_to(ids, scores.shape)])
    order = np.lexsort((all_ids, ~all_scores))[:, : best_scores.shape[1]]
    return np.take_along_axis(all_scores, order, 1), np.take_along_axis(
        all_ids, order, 1
    )
