"""Maintain nearest-centroid assignments for a block of integer vectors, rescanning only those that may have changed.

Implements the heap method of Hamerly and Drake, "Accelerating Lloyd's Algorithm for k-Means Clustering". A vector's gap
is the distance to its second-nearest centroid minus the distance to its assigned one. When centroids move, the gap
shrinks by at most the assigned centroid's shift plus the largest shift of any other, a bound shared by the whole
cluster. Each cluster accumulates this drift, and its heap is keyed by each vector's gap plus the cumulative drift when
the gap was measured. Entries never need updating: an entry expires once the cluster's drift reaches its key.
"""

import heapq
from collections.abc import Iterable

import numpy as np

# A heap entry is a single integer: the fixed-point key in the high bits and the block row index in the low bits.
_ROW_BITS = 16
_KEY_UNITS = 256
_LARGEST_KEY = 2**46
MAX_BLOCK_ROWS = 1 << _ROW_BITS

# Keys are reduced by more than the maximum rounding error, so ties are always rescanned.
_EPSILON = 1e-9


def _upcast_for_distances(
    vectors: np.ndarray, other_vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both matrices to int64, or to Python integers if their squared distances could overflow int64."""
    max_diff = sum(
        max(-int(matrix.min(initial=0)), int(matrix.max(initial=0)))
        for matrix in (vectors, other_vectors)
    )
    dtype = np.int64 if vectors.shape[1] * max_diff**2 < 2**63 else object
    return vectors.astype(dtype), other_vectors.astype(dtype)


def paired_distances(vectors: np.ndarray, other_vectors: np.ndarray) -> np.ndarray:
    """Return the exact squared distances between corresponding rows of two matrices."""
    vectors, other_vectors = _upcast_for_distances(vectors, other_vectors)
    return np.square(vectors - other_vectors).sum(axis=1)


def pairwise_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the exact squared distance from each vector to each centroid."""
    vectors, centroids = _upcast_for_distances(vectors, centroids)
    return (
        np.square(vectors).sum(axis=1)[:, None]
        - 2 * (vectors @ centroids.T)
        + np.square(centroids).sum(axis=1)
    )


def compute_centroid_drift(
    old_centroids: np.ndarray, new_centroids: np.ndarray
) -> np.ndarray:
    """Return a per-cluster upper bound on how much a centroid update can shrink a vector's gap."""
    shifts = np.sqrt(paired_distances(old_centroids, new_centroids).astype(float))
    second_largest, largest = np.sort(np.append(shifts, 0))[-2:]
    return shifts + np.where(shifts == largest, second_largest, largest)


def _to_fixed_point(keys: np.ndarray) -> np.ndarray:
    return np.clip(keys * _KEY_UNITS, 0, _LARGEST_KEY).astype(np.int64) << _ROW_BITS


class GapHeaps:
    """Per-cluster min-heaps over the rows of one vector block. Each row is in the heap of its assigned cluster."""

    def __init__(self, vectors: np.ndarray, heaps: Iterable[list[int]]):
        self.vectors, self.heaps = vectors, list(heaps)

    def assign(
        self, rows: np.ndarray, centroids: np.ndarray, drift: np.ndarray
    ) -> np.ndarray:
        """Scan all centroids for ``rows``, push each row onto its nearest cluster's heap and return the cluster IDs."""
        squared_distances = pairwise_distances(self.vectors[rows], centroids)
        clusters = squared_distances.argmin(axis=1)
        distances = np.sqrt(squared_distances.astype(float))
        nearest_idx = np.arange(len(rows)), clusters
        upper_bounds, distances[nearest_idx] = distances[nearest_idx], np.inf
        entries = (
            _to_fixed_point(
                (distances.min(axis=1) + drift[clusters]) * (1 - _EPSILON)
                - upper_bounds
            )
            | rows
        )
        for cluster, entry in zip(clusters.tolist(), entries.tolist()):
            heapq.heappush(self.heaps[cluster], entry)
        return clusters

    def pop_expired(self, drift: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pop the entries whose gap the cumulative ``drift`` may have closed and return their rows and cluster IDs."""
        entries, clusters = [], []
        for cluster, threshold in enumerate(
            (_to_fixed_point(drift) + MAX_BLOCK_ROWS).tolist()
        ):
            heap = self.heaps[cluster]
            while heap and heap[0] < threshold:
                entries.append(heapq.heappop(heap))
            clusters += [cluster] * (len(entries) - len(clusters))
        return np.array(entries, np.int64) % MAX_BLOCK_ROWS, np.array(
            clusters, np.int64
        )

    def clusters(self) -> np.ndarray:
        """Return the cluster ID of every row."""
        clusters = np.empty(len(self.vectors), np.int32)
        for cluster, heap in enumerate(self.heaps):
            clusters[np.array(heap, np.int64) % MAX_BLOCK_ROWS] = cluster
        return clusters

    def totals(self, rows: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        """Aggregate ``rows`` by cluster, returning each cluster's element-wise vector sum followed by its row count."""
        vectors, _ = _upcast_for_distances(self.vectors[rows], self.vectors[:0])
        totals = np.zeros((len(self.heaps), vectors.shape[1] + 1), object)
        for cluster in np.unique(clusters):
            members = vectors[clusters == cluster]
            totals[cluster] = [*members.sum(axis=0).tolist(), len(members)]
        return totals
