"""Per-shard hierarchical navigable small world (HNSW) index, based on Malkov and Yashunin (2016).

Inserts and searches are batched, so each step is a single vectorized operation.
"""

from dataclasses import dataclass

import numpy as np

from clickmart.llm.arrays import index_chunks

NO_NODE = -1

_BATCH_SIZE = 512


@dataclass(frozen=True)
class SmallWorld:
    """HNSW graph over unit ``vectors``, with ``layers`` of ``NO_NODE``-padded adjacency lists.

    Layers are ordered bottom up. Each holds a prefix of the nodes in the layer below, so the
    vectors must be in random order.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "SmallWorld":
        """Build a graph with ``degree`` links per vector. The bottom layer allows twice as many."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        max_degrees = [2 * degree] + [degree] * (len(layer_sizes) - 1)
        shapes = zip(layer_sizes, max_degrees, strict=True)
        graph = cls(vectors, [np.full(shape, NO_NODE, np.int32) for shape in shapes])
        start = 1
        while start < len(vectors):
            end = min(
                2 * start, start + _BATCH_SIZE, *(n for n in layer_sizes if n > start)
            )
            graph._insert(np.arange(start, end), degree, beam)
            start = end
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``beam`` approximate nearest neighbours and cosine similarities per unit query.

        A beam that covers the whole graph uses brute force, so widening it is eventually exact.
        """
        if beam >= len(self.vectors):
            similarities = queries @ self.vectors.T
            return (
                np.broadcast_to(np.arange(len(self.vectors)), similarities.shape),
                similarities,
            )
        nodes = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            nodes, _ = self._explore(layer, queries, nodes, 1)
        return self._explore(self.layers[0], queries, nodes, beam)

    def cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return each query's cosine similarity to its row of nodes; ``-inf`` for ``NO_NODE``."""
        dot_products = np.einsum(
            "qd,qnd->qn", queries, self.vectors.take(nodes, axis=0)
        )
        return np.where(nodes == NO_NODE, -np.inf, dot_products)

    def _explore(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search on one layer, expanding the nearest unexpanded node until none remain."""
        nodes = np.pad(
            entry_points,
            ((0, 0), (0, beam - entry_points.shape[1])),
            constant_values=NO_NODE,
        )
        similarities = self.cosines(queries, nodes)
        is_open = nodes != NO_NODE
        # The extra last column is a sentinel slot for NO_NODE (index -1).
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        np.put_along_axis(visited, nodes, True, axis=1)
        while (active := np.flatnonzero(is_open.any(axis=1))).size:
            nearest = is_open[active].argmax(axis=1)
            is_open[active, nearest] = False
            neighbours = layer[nodes[active, nearest]]
            neighbours[visited[active[:, None], neighbours]] = NO_NODE
            visited[active[:, None], neighbours] = True
            merged = np.hstack(
                [similarities[active], self.cosines(queries[active], neighbours)]
            )
            top_idx = (
                np.arange(len(active))[:, None],
                np.argsort(-merged, kind="stable")[:, :beam],
            )
            similarities[active] = merged[top_idx]
            nodes[active] = np.hstack([nodes[active], neighbours])[top_idx]
            is_open[active] = np.hstack([is_open[active], neighbours != NO_NODE])[
                top_idx
            ]
        return nodes, similarities

    def _insert(self, new_nodes: np.ndarray, degree: int, beam: int) -> None:
        """Link new nodes to the graph, and directly to each other as search can't find them yet."""
        queries = self.vectors[new_nodes]
        similarities = queries @ queries.T
        np.fill_diagonal(similarities, -np.inf)
        batch_neighbours = new_nodes[
            np.argsort(-similarities, kind="stable")[
                :, : min(degree, len(new_nodes) - 1)
            ]
        ]
        nodes = np.zeros((len(new_nodes), 1), np.int32)
        for layer in reversed(self.layers):
            in_layer = new_nodes[0] < len(layer)
            nodes, _ = self._explore(
                layer, queries, nodes, max(beam, degree) if in_layer else 1
            )
            if in_layer:
                layer[new_nodes, :degree] = self._varied(
                    new_nodes, np.hstack([nodes, batch_neighbours]), degree
                )
                self._link_back(layer, new_nodes)

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add backlinks to the new nodes, pruning neighbour lists above the maximum degree."""
        max_degree = layer.shape[1]
        neighbours = layer[new_nodes]
        needs_backlink = (neighbours != NO_NODE) & (
            layer[neighbours] != new_nodes[:, None, None]
        ).all(axis=2)
        sources = new_nodes[np.nonzero(needs_backlink)[0]]
        targets = neighbours[needs_backlink]
        order = np.lexsort(
            (
                -self.cosines(self.vectors[new_nodes], neighbours)[needs_backlink],
                targets,
            )
        )
        unique_targets, first_idx, target_idx = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        rank = np.arange(len(order)) - first_idx[target_idx]
        backlinks = np.full((len(unique_targets), max_degree // 2), NO_NODE, np.int32)
        within_limit = rank < backlinks.shape[1]
        backlinks[target_idx[within_limit], rank[within_limit]] = sources[order][
            within_limit
        ]
        candidates = -np.sort(-np.hstack([layer[unique_targets], backlinks]))
        layer[unique_targets] = candidates[:, :max_degree]
        overflow_rows = np.flatnonzero(candidates[:, max_degree] != NO_NODE)
        for rows in (
            overflow_rows[batch]
            for batch in index_chunks(len(overflow_rows), _BATCH_SIZE)
        ):
            layer[unique_targets[rows]] = self._varied(
                unique_targets[rows], candidates[rows], max_degree
            )

    def _varied(
        self, nodes: np.ndarray, candidates: np.ndarray, num_neighbours: int
    ) -> np.ndarray:
        """Select neighbours, nearest first, using the HNSW diversity heuristic.

        Candidates closer to an already selected neighbour than to the node are ranked last. This
        preserves links that lead out of a dense cluster.
        """
        similarities = self.cosines(self.vectors[nodes], candidates)
        order = np.arange(len(nodes))[:, None], np.argsort(-similarities, kind="stable")
        candidates = candidates[order]
        similarities = similarities[order]
        vectors = self.vectors[candidates]
        dominates = (
            vectors @ vectors.transpose(0, 2, 1).copy() > similarities[:, None, :]
        )
        is_pruned = candidates == NO_NODE
        for i in range(candidates.shape[1] - 1):
            is_pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~is_pruned[:, i, None]
        selected_idx = np.argsort(is_pruned, kind="stable")[:, :num_neighbours]
        return np.take_along_axis(candidates, selected_idx, axis=1)
