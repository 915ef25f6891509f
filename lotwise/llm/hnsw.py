"""Hierarchical navigable small-world (HNSW) index over one shard's unit vectors (Malkov and Yashunin, 2018).

Nodes arrive in random order, and each layer holds the first `1 / degree` of the nodes in the layer below. A layer is a
matrix with one row of neighbours per node, padded with -1. Inserts and searches are batched and vectorised with NumPy.
"""

from dataclasses import dataclass

import numpy as np

from lotwise.llm.words import lengths_to_offsets, concat_ranges

BATCH_SIZE = 512
COSINES_PER_CHUNK = 1 << 18

# Number of vector pairs that fit in the CPU cache.
CACHED_PAIRS = 448

# Between sorts, beam search expands one node per this many beam entries.
WIDTH_PER_EXPANSION = 16

# Tuning tries beam widths in this range, growing by 25% each step, and measures recall@k with k = TUNED_NEAREST.
MIN_WIDTH = 64
MAX_WIDTH = 2048
TUNED_NEAREST = 5

# Beam entries are bit-packed so that they sort by distance: distance bits, then node id, then an expanded flag.
EMPTY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class TuningResult:
    """A beam `width`, its measured `recall`, and the mean number of `cosines` computed per query."""

    width: int
    recall: float
    cosines: float


@dataclass
class Graph:
    """An HNSW graph over unit vectors. `layers[0]` is the base layer, with up to `2 * degree` neighbours per node.

    The first `size` points have been inserted. `cosines` counts the cosine similarities computed across all searches.
    """

    points: np.ndarray
    layers: list[np.ndarray]
    size: int
    cosines: int = 0

    @classmethod
    def build(
        cls, points: np.ndarray, degree: int, width: int, held_back: int = 0
    ) -> "Graph":
        """Build a graph from all but the last `held_back` points. `width` is the beam width (efConstruction)."""
        graph = cls(
            points,
            [
                np.full(shape, -1, np.int32)
                for shape in _layer_shapes(len(points), degree)
            ],
            size=1,
        )
        graph.grow(len(points) - held_back, width)
        return graph

    @classmethod
    def from_flat(
        cls, points: np.ndarray, neighbours: np.ndarray, degree: int
    ) -> "Graph":
        """Reconstruct a graph from the output of `flat_neighbours`."""
        shapes = _layer_shapes(len(points), degree)
        layers = np.split(
            neighbours,
            lengths_to_offsets(
                [n_nodes * max_degree for n_nodes, max_degree in shapes]
            )[1:-1],
        )
        return cls(
            points,
            [layer.reshape(shape) for layer, shape in zip(layers, shapes, strict=True)],
            len(points),
        )

    def grow(self, target_size: int, width: int) -> None:
        """Insert points in order until the graph has `target_size` nodes."""
        for level in reversed(range(len(self.layers))):
            while self.size < (level_end := min(target_size, len(self.layers[level]))):
                batch_end = min(self.size + BATCH_SIZE, 2 * self.size, level_end)
                self._insert(
                    np.arange(self.size, batch_end),
                    level,
                    self.layers[0].shape[1] // 2,
                    width,
                )
                self.size = batch_end

    def flat_neighbours(self) -> np.ndarray:
        """Flatten all layers into a single array."""
        return np.concatenate([layer.ravel() for layer in self.layers])

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Return the `width` approximate nearest neighbours of each unit vector, nearest first and padded with -1."""
        nearest = np.zeros((len(queries), 1), np.int64)
        for level, layer in reversed(list(enumerate(self.layers))):
            nearest = self._beam_search(
                layer, queries, nearest, layer.shape[1] if level else width
            )
        return nearest

    def tune(self, target_recall: float) -> TuningResult:
        """Find the smallest beam width that reaches `target_recall` against brute-force search.

        The points not yet inserted serve as queries. If no width is sufficient, e.g. when points are indistinguishable
        in float32, fall back to a beam that covers all points.
        """
        queries = self.points[self.size :]
        points = self.points[: self.size]
        k = min(TUNED_NEAREST, self.size)
        width = MIN_WIDTH
        ground_truth = [
            np.argpartition(-((points - query) ** 2).sum(axis=1), -k)[-k:]
            for query in queries
        ]
        while ground_truth and width <= min(MAX_WIDTH, self.size):
            cosines_before, results = self.cosines, self.search(queries, width)
            recall = np.mean(
                [np.isin(*pair) for pair in zip(ground_truth, results, strict=True)]
            )
            if recall >= target_recall:
                return TuningResult(
                    width, recall, (self.cosines - cosines_before) / len(queries)
                )
            width += width // 4
        return TuningResult(len(self.points), 1.0, float(len(self.points)))

    def _insert(
        self, nodes: np.ndarray, top_level: int, degree: int, width: int
    ) -> None:
        points = self.points[nodes]
        # Nodes in this batch are not yet reachable through the graph, so compare them pairwise.
        similarity = np.where(nodes[:, None] > nodes, points @ points.T, -np.inf)
        order = np.argsort(-similarity, axis=1, kind="stable")[:, :degree]
        batch_neighbours = np.where(nodes[order] < nodes[:, None], nodes[order], -1)

        nearest = np.zeros((len(nodes), 1), np.int64)
        for level, layer in reversed(list(enumerate(self.layers))):
            nearest = self._beam_search(
                layer, points, nearest, degree if level > top_level else width
            )
            if level <= top_level:
                layer[nodes, :degree] = selected = self._diverse(
                    nodes, np.hstack([nearest, batch_neighbours]), degree
                )
                row, col = np.nonzero(selected >= 0)
                self._link_back(layer, selected[row, col], nodes[row])

    def _link_back(
        self, layer: np.ndarray, nodes: np.ndarray, new_neighbours: np.ndarray
    ) -> None:
        """Add reverse edges from `nodes` to `new_neighbours`, pruning any node that exceeds the maximum degree."""
        max_degree = layer.shape[1]
        order = np.argsort(nodes, kind="stable")
        unique_nodes, row, counts = np.unique(
            nodes[order], return_inverse=True, return_counts=True
        )
        merged = np.hstack(
            [
                layer[unique_nodes],
                np.full((len(unique_nodes), counts.max()), -1, np.int32),
            ]
        )
        merged[row, concat_ranges(np.full(len(counts), max_degree), counts)] = (
            new_neighbours[order]
        )
        merged = -np.sort(-merged, axis=1)
        layer[unique_nodes] = merged[:, :max_degree]
        degrees = (merged >= 0).sum(axis=1)
        rows_to_prune = np.argsort(-degrees, kind="stable")[
            : np.count_nonzero(degrees > max_degree)
        ]
        while len(rows_to_prune):
            n_candidates = degrees[rows_to_prune[0]]
            rows, rows_to_prune = np.split(
                rows_to_prune, [max(1, COSINES_PER_CHUNK // n_candidates**2)]
            )
            layer[unique_nodes[rows]] = self._diverse(
                unique_nodes[rows], merged[rows, :n_candidates], max_degree
            )

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """Select up to `k` neighbours per node, nearest first, using the HNSW diversity heuristic.

        Candidates closer to an already selected neighbour than to the node are pruned and only fill spare capacity
        (keepPrunedConnections). Without them, vectors clustered around a common centre would link only to that centre.
        """
        vectors = self.points.take(candidates, axis=0)
        rows = np.arange(len(nodes))
        similarity = np.matvec(vectors, self.points[nodes])
        prune_mask = vectors @ np.ascontiguousarray(vectors.mT) > similarity[:, None]
        scores = np.where(candidates >= 0, similarity, -np.inf)
        selected = np.full((len(nodes), k), -1, np.int32)
        is_pruned = np.zeros(candidates.shape, bool)
        for rank in range(k):
            best = (scores - np.float32(4) * is_pruned).argmax(axis=1)
            selected[:, rank] = np.where(
                scores[rows, best] > -np.inf, candidates[rows, best], -1
            )
            is_pruned |= prune_mask[rows, best]
            scores[rows, best] = -np.inf
        return selected

    def _beam_search(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Expand each query's nearest unexpanded nodes, a few at a time, until its `width` nearest are all expanded."""
        # Column 0 is a sentinel for the -1 padding.
        visited = np.zeros(
            (len(queries), min(len(layer), self.size + BATCH_SIZE) + 1), bool
        )
        visited[:, 0] = True
        beams, active, frontier = (
            np.full((len(queries), width), EMPTY),
            np.arange(len(queries)),
            [entry_points],
        )
        while len(active):
            row, entries = np.hstack(
                [self._visit(queries, active, nodes, visited) for nodes in frontier]
            )
            closer_idx = np.flatnonzero(entries < beams[active[row], -1])
            closer_idx = closer_idx[np.argsort(row[closer_idx], kind="stable")]
            counts = np.bincount(row[closer_idx], minlength=len(active))
            merged = np.hstack(
                [beams[active], np.full((len(active), counts.max()), EMPTY)]
            )
            merged[
                row[closer_idx], concat_ranges(np.full(len(active), width), counts)
            ] = entries[closer_idx]
            merged = np.sort(merged, axis=1, kind="stable")[:, :width]

            rows, is_unexpanded, frontier = np.arange(len(active)), merged & 1 == 0, []
            still_active = is_unexpanded.any(axis=1)
            for _ in range(max(1, width // WIDTH_PER_EXPANSION)):
                col = is_unexpanded.argmax(axis=1)
                is_unexpanded[rows, col] = False
                merged[rows, col] |= 1
                frontier.append(
                    layer[_unpack_node_ids(merged[rows, col][still_active])]
                )
            beams[active], active = merged, active[still_active]
        return np.where(beams == EMPTY, -1, _unpack_node_ids(beams))

    def _visit(
        self,
        queries: np.ndarray,
        active: np.ndarray,
        frontier: np.ndarray,
        visited: np.ndarray,
    ) -> np.ndarray:
        """Mark `frontier` as visited and return the row index and packed beam entry of each newly visited node."""
        flat_idx = (frontier + (active * visited.shape[1] + 1)[:, None]).ravel()
        unvisited_idx = np.flatnonzero(~visited.take(flat_idx))
        visited.put(flat_idx, True)
        row = unvisited_idx // frontier.shape[1]
        nodes = frontier.take(unvisited_idx).astype(np.int64)
        query_idx = active[row]
        cosines = np.empty(len(nodes), np.float32)
        for chunk in (
            slice(start, start + CACHED_PAIRS)
            for start in range(0, len(nodes), CACHED_PAIRS)
        ):
            operands = self.points.take(nodes[chunk], axis=0), queries.take(
                query_idx[chunk], axis=0
            )
            np.einsum("ij,ij->i", *operands, out=cosines[chunk])
        self.cosines += len(nodes)
        return np.stack(
            [
                row,
                np.abs(1 - cosines).view(np.int32).astype(np.int64) << 32 | nodes << 1,
            ]
        )


def _unpack_node_ids(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1


def _layer_shapes(n_nodes: int, degree: int) -> list[tuple[int, int]]:
    shapes = [(n_nodes, 2 * degree)]
    while (n_nodes := n_nodes // degree) > 1:
        shapes.append((n_nodes, degree))
    return shapes
