"""Inverted multi-index cells. Each cell is a pair of centroids, one for each half of a vector."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

KMEANS_STEPS = 12
VECTORS_PER_BATCH = 4096
CALIBRATION_QUERIES = 256


class Codebooks(NamedTuple):
    """Centroids for the two subvectors. Cell `i * len(second) + j` pairs centroids i and j."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def train(cls, sample: np.ndarray, centroids: int, seed: int) -> Codebooks:
        rng = np.random.default_rng(seed)
        return cls(
            *(
                _fit_kmeans(half, min(centroids, len(half)), rng)
                for half in _split_subvectors(sample)
            )
        )

    @property
    def cell_count(self) -> int:
        return len(self.first) * len(self.second)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        first_codes, second_codes = map(
            _find_nearest_centroids, _split_subvectors(vectors), self
        )
        return first_codes * len(self.second) + second_codes

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells in ascending order of summed distance to `query`. The heap holds only the search frontier."""
        distances = [half[0] for half in self._distances(query[None])]
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        row_costs, column_costs = (np.sort(half).tolist() for half in distances)
        frontier = [(row_costs[0] + column_costs[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row] * len(columns) + columns[column]
            if column + 1 < len(columns):
                heapq.heappush(
                    frontier,
                    (row_costs[row] + column_costs[column + 1], row, column + 1),
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    frontier, (row_costs[row + 1] + column_costs[0], row + 1, 0)
                )

    def share_for_recall(self, sample: np.ndarray, k: int, recall: float) -> float:
        """Estimate the fraction of the sample to scan to achieve `recall` on the `k` true nearest neighbours."""
        rows, columns = np.divmod(self.assign(sample), len(self.second))
        scan_fractions = []
        squared_norms = np.square(sample).sum(axis=1)
        for query in sample[:CALIBRATION_QUERIES]:
            row_costs, column_costs = (half[0] for half in self._distances(query[None]))
            costs = row_costs[rows] + column_costs[columns]
            neighbours = np.argsort(squared_norms - 2 * (sample @ query))[1 : k + 1]
            scan_fractions += list((costs < costs[neighbours, None]).mean(axis=1))
        return (
            float(np.quantile(scan_fractions, recall, method="higher"))
            if scan_fractions
            else 1.0
        )

    def _distances(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        return map(_relative_distances, _split_subvectors(vectors), self)


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _relative_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each vector's squared norm, which does not affect the centroid ranking."""
    return np.square(centroids).sum(axis=1) - 2 * (vectors @ centroids.T)


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(vectors, len(vectors) // VECTORS_PER_BATCH + 1)
    return np.concatenate(
        [_relative_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _fit_kmeans(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = vectors[rng.choice(len(vectors), num_clusters, replace=False)]
    for _ in range(KMEANS_STEPS):
        assignments = _find_nearest_centroids(vectors, centroids)
        cluster_ids, sizes = np.unique(assignments, return_counts=True)
        centroids[cluster_ids] = (
            np.add.reduceat(vectors[np.argsort(assignments)], sizes.cumsum() - sizes)
            / sizes[:, None]
        )
    return centroids
