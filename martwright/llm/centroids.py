"""In-memory components of the vector index: balanced centroids and their search graph."""

from __future__ import annotations

import math

import numpy as np

_BALANCING_STEPS = 10
_NUM_NEAREST_NEIGHBOURS = 16

# Minimum number of nearest visited centroids that a search expands and returns.
_BEAM_WIDTH = 8


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with a single matrix product.

    This loses precision for points that are very close together.
    """
    sq_norm_sums = np.add.outer((points**2).sum(axis=1), (others**2).sum(axis=1))
    return np.maximum(sq_norm_sums - 2 * points @ others.T, 0)


def fit_balanced_centroids(
    sample: np.ndarray, num_centroids: int, seed: int
) -> np.ndarray:
    """Fit centroids of equal-sized clusters using bisecting k-means with fixed split sizes."""
    rng = np.random.default_rng(seed)
    centroids = []
    pending = [(sample, num_centroids)]
    while pending:
        points, num_clusters = pending.pop()
        if num_clusters == 1:
            centroids.append(points.mean(axis=0))
            continue
        split_at = len(points) * (num_clusters // 2) // num_clusters
        direction = rng.normal(size=points.shape[1])
        for _ in range(_BALANCING_STEPS):
            low, high = np.split(
                points[np.argsort(points @ direction, kind="stable")], [split_at]
            )
            direction = high.mean(axis=0) - low.mean(axis=0)
        pending += [(low, num_clusters // 2), (high, num_clusters - num_clusters // 2)]
    return np.array(centroids)


class CentroidGraph:
    """A navigable graph in which each centroid has an edge leading closer to any other centroid."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        sq_norms = (centroids**2).sum(axis=1)
        self._links = [
            _select_neighbours(node, centroids, sq_norms)
            for node in range(len(centroids))
        ]
        self._entrances = np.arange(0, len(centroids), math.isqrt(len(centroids)))

    def lists_to_probe(self, query: np.ndarray, ratio: float) -> np.ndarray:
        """Search the graph for centroids within ``ratio`` times the nearest centroid's distance.

        The ``_BEAM_WIDTH`` nearest visited centroids are always included.
        """
        distances = np.full(len(self.centroids), np.inf)
        expanded = np.zeros(len(self.centroids), bool)
        visited = frontier = self._entrances
        while frontier.size:
            distances[frontier] = np.linalg.norm(
                self.centroids[frontier] - query, axis=1
            )
            nearest = np.sort(distances[visited])[:_BEAM_WIDTH]
            radius = (
                math.inf if math.isinf(ratio) else max(nearest[-1], ratio * nearest[0])
            )
            candidates = visited[distances[visited] <= radius]
            neighbours = [
                self._links[node] for node in candidates[~expanded[candidates]]
            ]
            expanded[candidates] = True
            frontier = np.setdiff1d(np.concatenate([candidates, *neighbours]), visited)
            visited = np.concatenate([visited, frontier])
        return candidates

    def lists_to_join(
        self, vectors: np.ndarray, replicas: int, ratio: float
    ) -> list[np.ndarray]:
        """Assign each vector to its nearest centroid, replicating vectors near cluster boundaries.

        An additional centroid qualifies if it is at most ``ratio`` times as far as the nearest.
        """
        indices, distances = self._nearest(vectors, replicas)
        return [
            ids[mask]
            for ids, mask in zip(indices, distances <= ratio**2 * distances[:, :1])
        ]

    def _nearest(self, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and squared distances of up to ``k`` centroids per vector, nearest first."""
        distances = squared_distances(vectors, self.centroids)
        k = min(k, len(self.centroids))
        ids = np.argpartition(distances, k - 1, axis=1)[:, :k]
        distances = np.take_along_axis(distances, ids, axis=1)
        order = np.argsort(distances, axis=1)
        return np.take_along_axis(ids, order, axis=1), np.take_along_axis(
            distances, order, axis=1
        )


def _select_neighbours(
    node: int, centroids: np.ndarray, sq_norms: np.ndarray
) -> np.ndarray:
    """Select a centroid's nearest neighbours, plus farther ones no earlier edge leads closer to.

    Nearest-neighbour edges alone would leave a dense, isolated group of centroids unreachable.
    """
    distances = sq_norms + sq_norms[node] - 2 * (centroids @ centroids[node])
    candidates = np.argsort(distances)
    candidates = candidates[candidates != node]
    neighbours = set(candidates[:_NUM_NEAREST_NEIGHBOURS])
    while candidates.size:
        neighbour, rest = candidates[0], candidates[1:]
        neighbours.add(neighbour)
        neighbour_distances = (
            sq_norms[rest]
            + sq_norms[neighbour]
            - 2 * (centroids[rest] @ centroids[neighbour])
        )
        candidates = rest[neighbour_distances >= distances[rest]]
    return np.array(sorted(neighbours), np.int64)
