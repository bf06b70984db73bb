"""Exact nearest-centroid search that uses the triangle inequality to skip distance computations.

See Orchard, "A fast nearest-neighbor search algorithm" (1991).
"""

from typing import NamedTuple

import numpy as np

from pricelens.llm.arrays import max_abs


class NearestCentroids(NamedTuple):
    """Each point's nearest centroid and squared distance to it, plus the total number of distances computed."""

    clusters: np.ndarray
    distances: np.ndarray
    measured: int


def _overflow_safe_dtype(width: int, max_magnitude: int) -> type:
    """Return int64 if it can hold four times any squared distance, otherwise ``object`` for Python integers."""
    return np.int64 if 4 * width * (2 * max_magnitude) ** 2 < 2**63 else object


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


class OrchardIndex:
    """Index of integer centroids that stores, for each one, a list of all centroids sorted by distance."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        widened = centroids.astype(
            _overflow_safe_dtype(centroids.shape[1], max_abs(centroids))
        )
        pairwise_dists = np.array(
            [_squared_norms(widened - centroid) for centroid in widened]
        )
        self._neighbours = np.argsort(pairwise_dists, axis=1, kind="stable").astype(
            np.int32
        )
        self._gaps = np.take_along_axis(pairwise_dists, self._neighbours, axis=1)

    def nearest(
        self, points: np.ndarray, initial_clusters: np.ndarray
    ) -> NearestCentroids:
        """Find the exact nearest centroid for each point, breaking ties by lowest index.

        Each point scans the neighbour list of its current best centroid and switches lists when it finds a better one.
        The scan stops at the first neighbour more than twice as far from that centroid as the point is, since neither
        it nor any later neighbour can be as close. No distance is computed twice, and each step is vectorized across
        points. ``initial_clusters`` affects only the amount of work, not the assignments.
        """
        dtype = _overflow_safe_dtype(
            points.shape[1], max(max_abs(points), max_abs(self.centroids))
        )
        centroids = self.centroids.astype(dtype)
        num_centroids = len(self.centroids)
        best = initial_clusters.astype(np.int32)
        active = np.arange(len(points))
        best_dists = _squared_norms(points - centroids[best])
        cursors = np.zeros(len(points), np.int32)
        visited = np.zeros((len(points), num_centroids), bool)
        visited[active, best] = True
        while len(active):
            active = active[
                self._gaps[best[active], cursors[active]] <= 4 * best_dists[active]
            ]
            neighbours = self._neighbours[best[active], cursors[active]]
            cursors[active] += 1
            unvisited = ~visited[active, neighbours]
            rows = active[unvisited]
            candidates = neighbours[unvisited]
            visited[rows, candidates] = True
            dists = _squared_norms(points[rows] - centroids[candidates])
            is_better = (dists < best_dists[rows]) | (dists == best_dists[rows]) & (
                candidates < best[rows]
            )
            improved = rows[is_better]
            best[improved], best_dists[improved], cursors[improved] = (
                candidates[is_better],
                dists[is_better],
                0,
            )
            active = active[cursors[active] < num_centroids]
        return NearestCentroids(best, best_dists, np.count_nonzero(visited))
