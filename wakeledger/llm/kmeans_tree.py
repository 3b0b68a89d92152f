"""Hierarchical k-means tree (Muja and Lowe, 2009). Stores only centroids, not the data points."""

import heapq
from collections import deque

import numpy as np


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances. Rounding error scales with the row norms."""
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) / 2 - points @ centroids.T).argmin(axis=1)


def _kmeans(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Return the centroids of up to ``k`` non-empty clusters, and each point's cluster label.

    Runs Lloyd's algorithm until an assignment repeats. Barring rounding errors, this only happens
    at convergence.
    """
    centroids = points[rng.permutation(len(points))[:k]]
    seen = set()
    while True:
        labels = _nearest(points, centroids)
        non_empty = np.flatnonzero(np.bincount(labels))
        if (assignment_hash := hash(labels.tobytes())) in seen:
            return centroids[non_empty], np.searchsorted(non_empty, labels)
        seen.add(assignment_hash)
        membership = (labels == non_empty[:, None]).astype(points.dtype)
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)


class KMeansTree:
    """K-means tree in breadth-first order. The children of node ``n`` start at ``children[n]``."""

    def __init__(self, centroids: np.ndarray, children: np.ndarray):
        self.centres, self.children = centroids, children
        leaf_nodes = np.flatnonzero(np.diff(children) == 0).tolist()
        self._leaves = {node: leaf_id for leaf_id, node in enumerate(leaf_nodes)}

    @classmethod
    def fit(cls, points: np.ndarray, branching: int, leaf_size: int) -> "KMeansTree":
        """Split ``branching`` ways until each leaf has at most ``leaf_size`` distinct points."""
        rng = np.random.default_rng(0)
        centroids = [points.mean(axis=0)]
        children = [1]
        pending = deque([np.unique(points, axis=0)])
        while pending:
            node_points = pending.popleft()
            k = min(branching, -(-len(node_points) // leaf_size))
            child_centroids, labels = (
                _kmeans(node_points, k, rng) if k > 1 else ((), None)
            )
            if len(child_centroids) > 1:
                centroids.extend(child_centroids)
                pending.extend(
                    node_points[labels == child]
                    for child in range(len(child_centroids))
                )
            children.append(len(centroids))
        return cls(np.array(centroids), np.array(children, np.int32))

    @property
    def n_leaves(self) -> int:
        return len(self._leaves)

    def _below(self, node: int) -> tuple[int, np.ndarray]:
        start, end = self.children[node : node + 2].tolist()
        return start, self.centres[start:end]

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the nearest child."""
        leaf_ids = np.zeros(len(points), np.int32)
        pending = [(0, np.arange(len(points)))]
        while pending:
            node, indices = pending.pop()
            if node in self._leaves:
                leaf_ids[indices] = self._leaves[node]
                continue
            start, centroids = self._below(node)
            labels = _nearest(points[indices], centroids)
            pending += [
                (start + child, indices[labels == child])
                for child in set(labels.tolist())
            ]
        return leaf_ids

    def best_bins(self, query: np.ndarray, n_visits: int) -> list[int]:
        """Return the first ``n_visits`` leaves of a best-bin-first search by centroid distance."""
        queue, visited = [(0.0, 0)], []
        while queue and len(visited) < n_visits:
            _, node = heapq.heappop(queue)
            if node in self._leaves:
                visited.append(self._leaves[node])
                continue
            start, centroids = self._below(node)
            for child, distance in enumerate(
                ((centroids - query) ** 2).sum(axis=1).tolist(), start
            ):
                heapq.heappush(queue, (distance, child))
        return visited
