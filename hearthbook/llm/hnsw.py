"""A hierarchical navigable small-world (HNSW) graph over unit vectors (Malkov and Yashunin, 2018).

Graph traversal is vectorized across queries with NumPy. Nodes are also inserted in batches,
whose size grows with the graph (Manohar et al., 2024).
"""

from __future__ import annotations

import numpy as np

from hearthbook.llm.arrays import concat_ranges, run_offsets

_NO_NODE = -1
_BATCH_SIZE = 256


class Hnsw:
    """An HNSW index in which ``layers[level][node]`` is a node's adjacency list, padded with -1.

    The vectors must be in random order, because each layer holds the first ``1 / degree`` of the
    nodes in the layer below. Node 0 is the entry point.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]) -> None:
        self.vectors = vectors.astype(np.float32)
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int = 12, beam_width: int = 32) -> Hnsw:
        """Build the graph with ``degree`` neighbours per node and layer, or up to twice that with reverse edges."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= 2 * degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        graph = cls(
            vectors,
            [
                np.full((size, 2 * degree + 1), _NO_NODE, np.int32)
                for size in layer_sizes
            ],
        )
        start = 1
        while start < len(vectors):
            stop = min(
                start + min(start // 2 + 1, _BATCH_SIZE),
                *(size for size in layer_sizes if size > start),
            )
            graph._insert(np.arange(start, stop), degree, beam_width)
            start = stop
        # Connect all nodes in a ring so that search is exhaustive when the beam is as wide as the graph.
        graph.layers[0][:, -1] = np.roll(np.arange(len(vectors)), -1)
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam_width`` approximate nearest neighbours and their similarities, best first."""
        queries = queries.astype(np.float32)
        entry_points = np.zeros(len(queries), np.int64)
        for layer in self.layers[:0:-1]:
            entry_points = self._walk(layer, queries, entry_points, 1)[0][:, 0]
        return self._walk(self.layers[0], queries, entry_points, beam_width)

    def _insert(self, nodes: np.ndarray, degree: int, beam_width: int) -> None:
        entry_points = np.zeros(len(nodes), np.int64)
        for layer in reversed(self.layers):
            in_layer = nodes[0] < len(layer)
            candidates, similarities = self._walk(
                layer,
                self.vectors[nodes],
                entry_points,
                max(beam_width, degree) if in_layer else 1,
            )
            entry_points = candidates[:, 0]
            if in_layer:
                layer[nodes, :degree] = selected = self._diverse(
                    candidates, similarities, degree
                )
                is_valid = selected != _NO_NODE
                self._link_back(
                    layer,
                    selected[is_valid],
                    np.broadcast_to(nodes[:, None], selected.shape)[is_valid],
                )

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run best-first search on one layer until every node in each query's beam has been expanded."""
        active, expansions_per_step = np.arange(len(queries)), -(-beam_width // 8)
        nodes = np.full((len(queries), beam_width), _NO_NODE)
        similarities = np.full(nodes.shape, -np.inf, np.float32)
        nodes[:, 0], similarities[:, 0] = entry_points, np.vecdot(
            queries, self.vectors[entry_points]
        )
        unexpanded = nodes != _NO_NODE
        # The extra last column is a sentinel slot for missing neighbours (index -1).
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[active, entry_points] = visited[:, _NO_NODE] = True
        while len(active := active[unexpanded[active].any(axis=1)]):
            candidates = []
            for _ in range(expansions_per_step):
                best = unexpanded[active].argmax(axis=1)
                unexpanded[active, best] = False
                neighbours = np.sort(layer[nodes[active, best]], axis=1)
                seen = visited[active[:, None], neighbours]
                seen[:, 1:] |= neighbours[:, 1:] == neighbours[:, :-1]
                visited[active[:, None], neighbours] = True
                candidates.append(np.where(seen, _NO_NODE, neighbours))
            scores = [self._similarities(queries[active], part) for part in candidates]
            all_scores, candidates = np.hstack(
                [similarities[active], *scores]
            ), np.hstack(candidates)
            top_k = (
                np.argsort(-all_scores, axis=1)[:, :beam_width]
                + all_scores.shape[1] * np.arange(len(active))[:, None]
            )
            similarities[active] = all_scores.take(top_k)
            unexpanded[active] = np.hstack(
                [unexpanded[active], candidates != _NO_NODE]
            ).take(top_k)
            nodes[active] = np.hstack([nodes[active], candidates]).take(top_k)
        return nodes, similarities

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        dot_products = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == _NO_NODE, -np.inf, dot_products)

    def _diverse(
        self, candidates: np.ndarray, similarities: np.ndarray, count: int
    ) -> np.ndarray:
        """Select ``count`` neighbours from candidates sorted best first, using the HNSW diversity heuristic.

        Prefer candidates that are closer to the node than to any earlier preferred candidate.
        """
        candidate_vectors = self.vectors[candidates]
        occludes = candidate_vectors @ candidate_vectors.mT > similarities[:, None, :]
        preferred = candidates != _NO_NODE
        for i in range(candidates.shape[1] - 1):
            preferred[:, i + 1 :] &= ~(preferred[:, i, None] & occludes[:, i, i + 1 :])
        return np.take_along_axis(
            candidates, np.argsort(~preferred, axis=1, kind="stable")[:, :count], axis=1
        )

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges from ``sources`` to ``targets``, pruning adjacency lists that exceed the maximum degree."""
        max_degree = layer.shape[1] - 1
        order = np.lexsort(
            (-np.vecdot(self.vectors[sources], self.vectors[targets]), sources)
        )
        offsets = run_offsets(sources[order])
        sources = sources[order[offsets[:-1]]]
        num_added = np.minimum(np.diff(offsets), max_degree // 2)
        adjacency = np.pad(
            layer[sources, :max_degree],
            ((0, 0), (0, max_degree // 2)),
            constant_values=_NO_NODE,
        )
        degrees = (adjacency != _NO_NODE).sum(axis=1)
        slots = concat_ranges(
            np.arange(len(sources)) * adjacency.shape[1] + degrees, num_added
        )
        adjacency.flat[slots] = targets[order[concat_ranges(offsets[:-1], num_added)]]
        layer[sources, :max_degree] = adjacency[:, :max_degree]

        sources, adjacency = (
            sources[degrees + num_added > max_degree],
            adjacency[degrees + num_added > max_degree],
        )
        similarities = self._similarities(self.vectors[sources], adjacency)
        order = np.argsort(-similarities, axis=1)
        ranked = (
            np.take_along_axis(values, order, axis=1)
            for values in (adjacency, similarities)
        )
        layer[sources, :max_degree] = self._diverse(*ranked, max_degree)
