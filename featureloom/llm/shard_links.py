"""Per-task search for similarity links between vectors, within one shard or across two."""

import math
from typing import NamedTuple

import numpy as np

from featureloom.llm.components import find_local_roots
from featureloom.llm.hnsw import HnswGraph

# HNSW graphs use single precision, so candidates are selected with this tolerance, then verified.
_MARGIN = 1e-4

# Number of cosine similarities computed per batch in an exact scan.
_SCAN_CELLS = 2**21


class NeighborSearchConfig(NamedTuple):
    """Similarity threshold and recall settings for the neighbor search.

    The beam width starts at ``beam`` and doubles until an audit against brute force reaches
    ``recall``. An audit uses up to ``audit_queries`` real queries and as many synthetic probes.
    Each link is searched from both endpoints, so link recall exceeds that of a single search.
    """

    threshold: float = 0.9
    recall: float = 0.95
    beam: int = 32
    audit_queries: int = 256


class RecallAudit(NamedTuple):
    """The selected beam width and its recall; ``beam`` is None if an exact scan was required."""

    beam: int | None
    recall: float


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to keep its squared norm in range, preserving cosines."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1))[1][:, None])


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Normalize ``scaled`` rows to unit length and cast them to single precision."""
    return (vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(np.float32)


class ShardLinks:
    """Accumulates link counts (``n_links``) and component ``roots`` for a task's vectors.

    Each vector represents ``copies`` rows. The full edge list is never materialized, so dense
    clusters need no extra memory.
    """

    def __init__(
        self, vectors: np.ndarray, copies: np.ndarray, config: NeighborSearchConfig
    ):
        self._vectors = scaled(vectors)
        self._copies = copies
        self._rule = config
        self._norms = np.linalg.norm(self._vectors, axis=1)
        self._units = normalize_rows(self._vectors)
        self.n_links = np.zeros(len(vectors), np.int64)
        self.roots = np.arange(len(vectors))

    def find(
        self, searches: list[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]
    ) -> list[RecallAudit]:
        """Run each (queries, shard nodes, HNSW layers) search and return the recall audits.

        A query whose beam is saturated with matches may have more than the beam can hold, so it
        falls back to an exact scan of the shard.
        """
        is_scanned = np.zeros(len(self.roots), bool)
        pairs = [np.zeros((2, 0), int)]
        audits = []
        for queries, shard, layers in searches:
            graph = HnswGraph(self._units[shard], layers)
            audits.append(self._widen_beam(graph, queries, shard))
            if (beam := audits[-1].beam) is None:
                is_scanned[queries] = True
                continue
            nodes, is_match, is_scanned[queries] = self._search(
                graph, self._units[queries], beam
            )
            pairs.append(
                np.stack([queries[is_match.nonzero()[0]], shard[nodes[is_match]]])
            )

        left, right = np.unique(np.sort(np.hstack(pairs), 0), axis=1)
        needs_verification = (left != right) & ~is_scanned[left] & ~is_scanned[right]
        self._verify(left[needs_verification], right[needs_verification])
        for queries, shard, _ in searches:
            self._scan(queries[is_scanned[queries]], shard, is_scanned[shard])
        return audits

    def _search(
        self, graph: HnswGraph, queries: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's candidate nodes, their match mask and a beam saturation flag."""
        nodes, cosines = graph.search(queries, beam)
        is_match = cosines >= self._rule.threshold - _MARGIN
        return nodes, is_match, 2 * is_match.sum(1) >= beam

    def _widen_beam(
        self, graph: HnswGraph, queries: np.ndarray, shard: np.ndarray
    ) -> RecallAudit:
        """Double the beam width until it meets the recall target or costs as much as a scan."""
        sampled_queries = queries[:: math.ceil(len(queries) / self._rule.audit_queries)]
        audit_vectors = np.vstack(
            [self._units[sampled_queries], self._probes(graph.vectors)]
        )
        batches = np.array_split(
            audit_vectors, len(audit_vectors) * len(shard) // _SCAN_CELLS + 1
        )
        cutoff = self._rule.threshold - _MARGIN
        n_true = np.concatenate(
            [(batch @ graph.vectors.T >= cutoff).sum(1) for batch in batches]
        )

        beam = self._rule.beam
        while True:
            _, is_match, is_saturated = self._search(
                graph, audit_vectors[n_true > 0], beam
            )
            recalls = np.where(
                is_saturated, 1, np.minimum(is_match.sum(1) / n_true[n_true > 0], 1)
            )
            recall = recalls.mean() if len(recalls) else 1.0
            if recall >= self._rule.recall:
                return RecallAudit(beam, float(recall))
            beam *= 2
            if beam * graph.layers[0].shape[1] >= len(shard):
                return RecallAudit(None, 1.0)

    def _probes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Build worst-case queries by rotating sampled nodes to the similarity threshold."""
        rng = np.random.default_rng(len(unit_vectors))
        targets = unit_vectors[
            rng.integers(len(unit_vectors), size=self._rule.audit_queries)
        ]
        orthogonal = rng.standard_normal(targets.shape)
        orthogonal -= targets * np.vecdot(orthogonal, targets)[:, None]
        orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1), 1e-12)[:, None]
        cosine = self._rule.threshold
        return normalize_rows(cosine * targets + math.sqrt(1 - cosine**2) * orthogonal)

    def _verify(self, left: np.ndarray, right: np.ndarray) -> None:
        """Count and union the pairs whose double-precision cosine meets the threshold."""
        n_batches = len(left) * self._vectors.shape[1] // _SCAN_CELLS + 1
        batches = np.array_split(np.stack([left, right]), n_batches, axis=1)
        dot_products = [np.vecdot(*self._vectors[batch]) for batch in batches]
        cosines = np.concatenate(dot_products) / (
            self._norms[left] * self._norms[right]
        )
        left, right = (
            nodes[cosines >= self._rule.threshold] for nodes in (left, right)
        )
        np.add.at(self.n_links, left, self._copies[right])
        np.add.at(self.n_links, right, self._copies[left])
        self._unite(left, right)

    def _scan(
        self, queries: np.ndarray, shard: np.ndarray, is_scanned: np.ndarray
    ) -> None:
        """Compare queries with every node in a shard by brute force.

        Nodes flagged in ``is_scanned`` count their links in their own scan.
        """
        candidates = self._vectors[shard].T
        for batch in np.array_split(
            queries, len(queries) * len(shard) // _SCAN_CELLS + 1
        ):
            norms = np.outer(self._norms[batch], self._norms[shard])
            cosines = self._vectors[batch] @ candidates / norms
            linked = (cosines >= self._rule.threshold) & (batch[:, None] != shard)
            self.n_links[batch] += linked @ self._copies[shard]
            self.n_links[shard] += np.where(is_scanned, 0, self._copies[batch] @ linked)
            rows, columns = (
                linked & (self.roots[batch][:, None] != self.roots[shard])
            ).nonzero()
            self._unite(batch[rows], shard[columns])

    def _unite(self, left: np.ndarray, right: np.ndarray) -> None:
        self.roots = find_local_roots(
            len(self.roots), self.roots[left], self.roots[right]
        )[self.roots]
