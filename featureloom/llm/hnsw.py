"""Hierarchical navigable small world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Nodes are inserted in random order, so each layer is simply a prefix of the layer below.
Searches and insertions are vectorized: each step processes a whole batch.
"""

from typing import NamedTuple, Self

import numpy as np

# Memory budget per search batch for its visited nodes, and for their vectors.
_BATCH_BYTES = 16 * 2**20
_MAX_BATCH_SIZE = 1024


class HnswGraph(NamedTuple):
    """Unit vectors and per-layer adjacency lists, bottom layer first, padded with self-loops."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> Self:
        """Build the index with ``degree`` neighbors per node, or twice that in the bottom layer."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > degree:
            layer_sizes.append(-(-layer_sizes[-1] // degree))
        widths = [2 * degree] + [degree] * (len(layer_sizes) - 1)
        self_loops = (np.arange(size, dtype=np.int32)[:, None] for size in layer_sizes)
        graph = cls(
            vectors,
            [nodes.repeat(width, 1) for nodes, width in zip(self_loops, widths)],
        )

        n_inserted = 1
        while n_inserted < len(vectors):
            # Keep batches small relative to the graph, and never let one cross a layer boundary.
            batch_size = min(n_inserted // 4 + 1, graph._batch_size())
            end = min(
                n_inserted + batch_size,
                *(size for size in layer_sizes if size > n_inserted)
            )
            graph._insert(np.arange(n_inserted, end), degree, beam)
            n_inserted = end
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``beam`` nodes found per query and their cosines (-inf in empty slots)."""
        results = []
        for batch in np.array_split(queries, len(queries) // self._batch_size() + 1):
            entry_points = np.zeros(len(batch), np.int32)
            for layer in self.layers[:0:-1]:
                entry_points = self._explore(layer, batch, entry_points, 1)[0][:, 0]
            results.append(self._explore(self.layers[0], batch, entry_points, beam))
        nodes, cosines = map(np.concatenate, zip(*results))
        return nodes, cosines

    def _batch_size(self) -> int:
        bytes_per_query = max(
            len(self.vectors), self.layers[0].shape[1] * self.vectors[0].nbytes
        )
        return min(max(_BATCH_BYTES // bytes_per_query, 1), _MAX_BATCH_SIZE)

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, 0) @ queries[:, :, None])[:, :, 0]

    def _explore(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search on one layer, expanding the best unexpanded node until none remain."""
        active = np.arange(len(queries))
        visited = np.zeros(len(queries) * len(layer), bool)
        visited[active * len(layer) + entry_points] = True
        nodes = entry_points[:, None].repeat(beam, 1)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        cosines[:, :1] = self._cosines(queries, nodes[:, :1])
        in_frontier = np.isfinite(cosines)
        while len(active):
            best = np.where(in_frontier[active], cosines[active], -np.inf).argmax(1)
            in_frontier[active, best] = False
            neighbors = layer[nodes[active, best]]
            flat_idx = active[:, None] * len(layer) + neighbors
            is_new = ~visited[flat_idx]
            visited[flat_idx] = True
            neighbor_cosines = np.where(
                is_new, self._cosines(queries[active], neighbors), -np.inf
            )
            merged = np.hstack([cosines[active], neighbor_cosines])
            top_idx = merged.argpartition(-beam, 1)[:, -beam:]
            top_idx += merged.shape[1] * np.arange(len(active))[:, None]
            cosines[active] = merged.take(top_idx)
            nodes[active] = np.hstack([nodes[active], neighbors]).take(top_idx)
            in_frontier[active] = np.hstack([in_frontier[active], is_new]).take(top_idx)
            active = active[in_frontier[active].any(1)]
        return nodes, cosines

    def _insert(self, new_nodes: np.ndarray, degree: int, beam: int) -> None:
        queries = self.vectors[new_nodes]
        entry_points = np.zeros(len(new_nodes), np.int32)
        # Nodes in the same batch are not yet reachable through the graph, so compare them directly.
        k = min(degree, len(new_nodes))
        batch_neighbors = new_nodes[(queries @ queries.T).argpartition(-k, 1)[:, -k:]]
        for layer in reversed(self.layers):
            in_layer = new_nodes[0] < len(layer)
            nodes, cosines = self._explore(
                layer, queries, entry_points, beam if in_layer else 1
            )
            entry_points = nodes[np.arange(len(new_nodes)), cosines.argmax(1)]
            if in_layer:
                layer[new_nodes, :degree] = self._select(
                    new_nodes, np.hstack([nodes, batch_neighbors]), degree
                )
                self._link_back(layer, new_nodes, degree)

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray, degree: int) -> None:
        """Add reverse edges, considering up to ``degree`` new nodes that point to each target."""
        neighbors = layer[new_nodes, :degree].ravel()
        by_target = neighbors.argsort(kind="stable")
        targets, starts, counts = np.unique(
            neighbors[by_target], return_index=True, return_counts=True
        )
        positions = starts[:, None] + np.minimum(np.arange(degree), counts[:, None] - 1)
        candidates = np.hstack(
            [layer[targets], new_nodes[by_target[positions] // degree]]
        )
        for batch in np.array_split(
            np.arange(len(targets)), len(targets) // self._batch_size() + 1
        ):
            layer[targets[batch]] = self._select(
                targets[batch], candidates[batch], layer.shape[1]
            )

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, limit: int
    ) -> np.ndarray:
        """Select up to ``limit`` neighbors per node, preferring diverse ones (HNSW heuristic)."""
        candidates = np.sort(candidates, 1)
        candidates = np.where(
            np.diff(candidates, prepend=-1) == 0, nodes[:, None], candidates
        )
        cosines = self._cosines(self.vectors[nodes], candidates)
        cosines[candidates == nodes[:, None]] = -np.inf
        nearest_first = np.argsort(-cosines, 1)
        candidates, cosines = (
            np.take_along_axis(x, nearest_first, 1) for x in (candidates, cosines)
        )

        over_limit = np.flatnonzero(np.isfinite(cosines[:, limit:]).any(1))
        vectors = self.vectors[candidates[over_limit]]
        node_cosines = cosines[over_limit]
        dominated_by = vectors @ vectors.transpose(0, 2, 1) > node_cosines[:, :, None]
        is_diverse = np.ones(node_cosines.shape, bool)
        for rank in range(1, candidates.shape[1]):
            is_diverse[:, rank] = ~(
                dominated_by[:, rank, :rank] & is_diverse[:, :rank]
            ).any(1)
        candidates[over_limit] = np.take_along_axis(
            candidates[over_limit], np.argsort(~is_diverse, 1, "stable"), 1
        )
        return candidates[:, :limit]
