"""Similarity self-join over a bounded number of sorted sets, using prefix tree traversal."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np


def min_required_overlap(size: int, threshold: Fraction) -> int:
    """Return the minimum overlap a set needs with a match, which is also a match's minimum size."""
    return -(-size * threshold.numerator // threshold.denominator)


class PrefixTree:
    """A path-compressed trie of sets whose members are sorted in the same global order.

    The tree is stored as lexicographically sorted paths plus the common prefix length of adjacent
    paths, so a node is a range of paths. Members that occur in only one set cannot contribute to an
    overlap; they are omitted from the paths and count only towards the set size.
    """

    def __init__(self, sets: Sequence[np.ndarray], threshold: Fraction):
        self._threshold = threshold
        sizes = np.array([len(members) for members in sets])
        _, inverse, counts = np.unique(np.concatenate(sets), False, True, True)
        member_ids = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[inverse]
        paths = [
            path[path >= 0] for path in np.split(member_ids, np.cumsum(sizes)[:-1])
        ]
        candidates = (
            i
            for i, path in enumerate(paths)
            if len(path) >= min_required_overlap(sizes[i], threshold)
        )

        self._sets = np.array(
            sorted(candidates, key=lambda i: paths[i].astype(">u4").tobytes()), int
        )
        self._paths = [paths[i] for i in self._sets]
        self._sizes = sizes[self._sets]
        self._lengths = np.array([len(path) for path in self._paths], int)
        self._forks = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(self._paths)], int
        )

        # Store one bitset row per path, plus the positions of all set bits in the flattened matrix.
        self._bits = np.zeros(
            (len(self._paths), len(counts[counts > 1]) // 64 + 1), np.uint64
        )
        self._row_starts = 64 * self._bits.shape[1] * np.arange(len(self._paths))
        members = np.concatenate([np.zeros(0, int), *self._paths])
        self._cells = np.repeat(self._row_starts, self._lengths) + members
        self._cell_ends = np.cumsum(self._lengths)
        _set_bits(self._bits.reshape(-1), self._cells)

    def links(self, groups: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (set index, matching set indices, overlaps) for pairs at or above the threshold.

        Each pair from different ``groups`` that meets the Jaccard threshold is yielded once. All
        sets traverse the tree together as probes, and the overlap counted along an edge is reused
        for every path below it. A probe is pruned from a subtree when either side has too few
        members left to reach the required overlap.
        """
        groups = groups[self._sets]
        n_paths = len(self._paths)
        stack = (
            [(0, n_paths, 0, np.arange(n_paths), np.zeros(n_paths, int))]
            if n_paths
            else []
        )
        while stack:
            low, high, depth, probes, overlaps = stack.pop()
            active = probes < high - 1
            if (groups[low:high] == groups[low]).all():
                active &= groups[probes] != groups[low]
            if not active.any():
                continue
            branch_depths = self._forks[low : high - 1]
            end = branch_depths.min() if len(branch_depths) else self._lengths[low]
            probes, overlaps = self._walk(
                low, high, depth, end, probes[active], overlaps[active]
            )
            if len(probes) and len(branch_depths):
                child_bounds = [
                    low,
                    *(low + 1 + np.flatnonzero(branch_depths == end)),
                    high,
                ]
                stack += [
                    (*child, end, probes, overlaps) for child in pairwise(child_bounds)
                ]
            elif len(probes):
                yield self._sets[low], self._sets[probes], overlaps

    def _walk(
        self,
        low: int,
        high: int,
        depth: int,
        end: int,
        probes: np.ndarray,
        overlaps: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance probes along an edge; return those that can still match, and their overlaps."""
        path, (numerator, denominator) = (
            self._paths[low],
            self._threshold.as_integer_ratio(),
        )
        max_length = self._lengths[low:high].max()
        min_size = self._sizes[low:high].min()
        # An unrelated probe has missed too many members by this depth, so prune there first.
        prune_depth = (
            depth + max_length - min_required_overlap(min_size, self._threshold) + 1
        )
        for stop in (prune_depth, end) if prune_depth < end else (end,):
            overlaps = overlaps + self._count_members(probes, path[depth:stop])
            next_bits = self._row_starts[probes] + (path[stop - 1] + 1 if stop else 0)
            n_remaining = self._cell_ends[probes] - self._cells.searchsorted(next_bits)
            max_overlaps = overlaps + np.minimum(n_remaining, max_length - stop)
            can_match = max_overlaps * (denominator + numerator) >= numerator * (
                self._sizes[probes] + min_size
            )
            probes = probes[can_match]
            overlaps = overlaps[can_match]
            depth = stop
        return probes, overlaps

    def _count_members(
        self, probes: np.ndarray, members: np.ndarray
    ) -> np.ndarray | int:
        """Count how many of ``members`` (sorted ascending) each probe contains."""
        if not len(members):
            return 0
        first, last = members[0] // 64, members[-1] // 64
        mask = np.zeros(last - first + 1, np.uint64)
        _set_bits(mask, members - 64 * first)
        return np.bitwise_count(self._bits[probes, first : last + 1] & mask).sum(
            1, dtype=int
        )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length


def _set_bits(words: np.ndarray, positions: np.ndarray) -> None:
    np.add.at(
        words, positions // 64, np.uint64(1) << (positions % 64).astype(np.uint64)
    )
