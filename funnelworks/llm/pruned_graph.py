"""Vectorized construction and search of a proximity graph over one shard of unit vectors.

The graph has a single layer and uses robust pruning (Subramanya et al., "DiskANN", 2019): a node
keeps an edge only if none of its closer neighbors is much closer to the edge's target. This leaves
short edges in all directions plus a few long-range ones, so greedy search converges in a few hops.
"""

import numpy as np

from funnelworks.llm.batches import sizes_to_offsets, concat_ranges

_LLOYD_STEPS = 8
_MEDOIDS = 8
_QUERY_BLOCK = 512
_MAX_SCORED_VALUES = 1 << 18


def k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Compute up to `k` cluster centroids. The result is deterministic."""
    initial_indices = np.random.default_rng(0).choice(
        len(points), min(k, len(points)), replace=False
    )
    centroids = points[initial_indices]
    for _ in range(_LLOYD_STEPS):
        blocks = np.array_split(points, 1 + len(points) // 2048)
        assignments = np.concatenate(
            [score_centers(block, centroids).argmax(axis=1) for block in blocks]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def score_centers(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Score each point against each centroid. Closer centroids score higher."""
    return points @ centroids.T - (centroids**2).sum(axis=1) / 2


def find_medoids(unit_vectors: np.ndarray) -> np.ndarray:
    """Return the nodes nearest to the k-means centroids, for use as search entry points."""
    return np.unique((k_means(unit_vectors, _MEDOIDS) @ unit_vectors.T).argmax(axis=1))


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's `k` highest scores, or all indices if there are fewer."""
    k = min(k, scores.shape[1])
    return np.argpartition(scores, -k, axis=1)[:, -k:]


def build_pruned_edges(
    unit_vectors: np.ndarray, degree: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select up to `degree` edges per node from its nearest neighbors and random candidates.

    The edges are returned in CSR format as (offsets, targets).
    """
    num_nodes = len(unit_vectors)
    nodes = np.arange(len(unit_vectors))[:, None]
    sq_dists = np.maximum(0, 2 - 2 * unit_vectors @ unit_vectors.T)
    np.fill_diagonal(sq_dists, np.inf)
    random_nodes = np.random.default_rng(0).integers(
        num_nodes, size=(num_nodes, degree)
    )
    candidates = np.hstack([top_k_indices(-sq_dists, 2 * degree), random_nodes])
    candidates = np.take_along_axis(
        candidates, np.argsort(sq_dists[nodes, candidates], axis=1), axis=1
    )
    edge_sq_dists = sq_dists[nodes, candidates]
    np.fill_diagonal(sq_dists, 0)

    keep_mask = np.isfinite(edge_sq_dists)
    for i in range(candidates.shape[1] - 1):
        neighbor_sq_dists = sq_dists[candidates[:, i, None], candidates[:, i + 1 :]]
        keep_mask[:, i + 1 :] &= ~keep_mask[:, i, None] | (
            alpha**2 * neighbor_sq_dists > edge_sq_dists[:, i + 1 :]
        )
    keep_mask &= np.cumsum(keep_mask, axis=1) <= degree
    return sizes_to_offsets(keep_mask.sum(axis=1)), candidates[keep_mask]


class Graph:
    """A proximity graph over unit vectors. Searches treat its edges as undirected."""

    def __init__(
        self, unit_vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ):
        self._units = unit_vectors
        adjacency = np.eye(len(unit_vectors), dtype=bool)
        adjacency[sources, targets] = adjacency[targets, sources] = True
        self._degrees = np.count_nonzero(adjacency, axis=1)
        self._starts = sizes_to_offsets(self._degrees)[:-1]
        self._neighbors = np.flatnonzero(adjacency) % len(unit_vectors)

    def within_range(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        min_cosine: float,
        beam_width: int,
    ) -> np.ndarray:
        """Return, per query node, a mask of the nodes found with similarity >= `min_cosine`."""
        matches = np.zeros((len(queries), len(self._units)), bool)
        for start in range(0, len(queries), _QUERY_BLOCK):
            block = queries[start : start + _QUERY_BLOCK]
            mask = matches[start : start + _QUERY_BLOCK]
            seen = self._walk(block, entry_points, min_cosine, beam_width, mask)
            # Greedy search can get stuck in a dense cluster, but a query always matches itself.
            mask[np.arange(len(block)), block] = True
            self._expand(block, min_cosine, seen, mask)
        return matches

    def _walk(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        min_cosine: float,
        beam_width: int,
        matches: np.ndarray,
    ) -> np.ndarray:
        """Run greedy beam search, visiting the best unvisited node in the beam until none remain."""
        seen = np.zeros_like(matches)
        active = np.arange(len(queries))
        beam_scores = np.full((len(queries), 0), -np.inf, np.float32)
        # Node ids aligned with `beam_scores`, set to -1 once visited.
        beam_nodes = np.zeros((len(queries), 0), np.int64)
        rows = np.repeat(active, len(entry_points))
        nodes = np.tile(entry_points, len(queries))
        while len(active):
            unseen = ~seen[active[rows], nodes]
            rows, nodes = rows[unseen], nodes[unseen]
            scores = self._cosines(queries[active[rows]], nodes)
            seen[active[rows], nodes] = True
            matches[active[rows[scores >= min_cosine]], nodes[scores >= min_cosine]] = (
                True
            )

            counts = np.bincount(rows, minlength=len(active))
            columns = concat_ranges(np.full(len(active), beam_scores.shape[1]), counts)
            padding = ((0, 0), (0, counts.max()))
            beam_scores = np.pad(beam_scores, padding, constant_values=-np.inf)
            beam_nodes = np.pad(beam_nodes, padding, constant_values=-1)
            beam_scores[rows, columns], beam_nodes[rows, columns] = scores, nodes
            top_k = top_k_indices(beam_scores, beam_width)
            beam_scores = np.take_along_axis(beam_scores, top_k, 1)
            beam_nodes = np.take_along_axis(beam_nodes, top_k, 1)

            has_unvisited = (beam_nodes >= 0).any(axis=1)
            active = active[has_unvisited]
            beam_scores = beam_scores[has_unvisited]
            beam_nodes = beam_nodes[has_unvisited]
            best_indices = np.arange(len(active)), np.where(
                beam_nodes >= 0, beam_scores, -np.inf
            ).argmax(axis=1)
            current_nodes = beam_nodes[best_indices]
            beam_nodes[best_indices] = -1
            rows = np.repeat(np.arange(len(active)), self._degrees[current_nodes])
            nodes = self._neighbors[
                concat_ranges(self._starts[current_nodes], self._degrees[current_nodes])
            ]
        return seen

    def _expand(
        self,
        queries: np.ndarray,
        min_cosine: float,
        seen: np.ndarray,
        matches: np.ndarray,
    ) -> None:
        """Extend `matches` breadth-first beyond the beam until no new nodes are in range."""
        frontier = matches
        while frontier.any():
            # Pack one bit per query so each edge is traversed for all queries at once.
            neighbor_bits = np.packbits(frontier, axis=0).T[self._neighbors]
            reached_bits = np.bitwise_or.reduceat(neighbor_bits, self._starts).T
            unseen = (
                np.unpackbits(reached_bits, axis=0, count=len(queries)).view(bool)
                & ~seen
            )
            seen |= unseen
            rows, nodes = np.nonzero(unseen)
            frontier = np.zeros_like(matches)
            frontier[rows, nodes] = self._cosines(queries[rows], nodes) >= min_cosine
            matches |= frontier

    def _cosines(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        scores = np.empty(len(a), np.float32)
        batch_size = max(1, _MAX_SCORED_VALUES // self._units.shape[1])
        for start in range(0, len(a), batch_size):
            left, right = (
                self._units.take(nodes[start : start + batch_size], axis=0)
                for nodes in (a, b)
            )
            scores[start : start + batch_size] = np.einsum("ij,ij->i", left, right)
        return scores
