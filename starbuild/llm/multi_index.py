"""Cell assignment and query traversal order for an inverted multi-index.

Based on Babenko and Lempitsky, "The Inverted Multi-Index" (2012). Each half of a vector is
quantised with a separate codebook, and the pair of centroids identifies the vector's cell.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12
_ROW_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Codebooks:
    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> Codebooks:
        """Run k-means on each half of the vectors. The sample must be in random order."""
        return cls(
            *(
                _fit_kmeans(subvectors, n_centroids)
                for subvectors in np.hsplit(sample, 2)
            )
        )

    @property
    def n_cells(self) -> int:
        return len(self.first) * len(self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = np.hsplit(vectors, 2)
        return _find_nearest_centroids(first, self.first) * len(
            self.second
        ) + _find_nearest_centroids(second, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells in order of the summed distance from each query half to its centroid.

        The distance is the negated inner product. Both codebooks are sorted by distance and the
        heap holds only the frontier of the visited region, so the first cells are cheap to produce.
        """
        first, second = np.hsplit(query, 2)
        rows, row_distances = _sort_centroids_by_distance(self.first, first)
        columns, column_distances = _sort_centroids_by_distance(self.second, second)
        frontier = [(row_distances[0] + column_distances[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield rows[i] * len(columns) + columns[j]
            if j + 1 < len(columns):
                heapq.heappush(
                    frontier, (row_distances[i] + column_distances[j + 1], i, j + 1)
                )
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(
                    frontier, (row_distances[i + 1] + column_distances[0], i + 1, 0)
                )


def _sort_centroids_by_distance(
    centroids: np.ndarray, subvector: np.ndarray
) -> tuple[list[int], list[float]]:
    distances = -(centroids @ subvector)
    order = np.argsort(distances, kind="stable")
    return order.tolist(), distances[order].tolist()


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(vectors, len(vectors) // _ROW_BATCH_SIZE + 1)
    return np.concatenate(
        [(batch @ centroids.T - half_squared_norms).argmax(axis=1) for batch in batches]
    )


def _fit_kmeans(vectors: np.ndarray, n_centroids: int) -> np.ndarray:
    _, unique_idx = np.unique(vectors, axis=0, return_index=True)
    centroids = vectors[np.sort(unique_idx)[:n_centroids]]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(vectors, centroids)
        counts = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, component, len(centroids)) for component in vectors.T]
        )
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids
