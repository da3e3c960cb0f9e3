"""Exact nearest-centroid search in a vantage-point tree (Yianilos, SODA 1993), for integer vectors.

Square roots are only used for pruning, with a tolerance that errs toward visiting extra nodes. The nearest centroid is
selected using integer arithmetic only.
"""

import numpy as np

_NO_CHILD = -1

# Well above the relative floating-point error of a square root and a subtraction.
_DISTANCE_TOLERANCE = 1e-12

# Approximate number of array elements held in memory while searching one block of vectors.
_BLOCK_ELEMENTS = 1 << 19


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute exact squared Euclidean distances along the last axis."""
    differences = np.subtract(vectors, others, dtype=np.int64)
    return np.einsum("...d,...d->...", differences, differences)


class VantagePointTree:
    """Nearest-neighbour index over centroids, with up to `leaf_size` centroids per leaf.

    An internal node stores one centroid, the vantage point, and splits the rest at the median distance from it.
    A child's shell is the minimum and maximum distance of its centroids from that vantage point.
    """

    def __init__(self, centroids: np.ndarray, leaf_size: int):
        self.centroids = centroids
        self._leaf_size = max(leaf_size, 2)
        nodes: list[tuple] = []
        self._root = self._grow(np.arange(len(centroids)), nodes)
        self._members, self._children, self._shells = map(np.array, zip(*nodes))
        self._n_leaves = (len(nodes) + 1) // 2

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid index and squared distance. Ties go to the lowest index."""
        indices, distances = np.full((2, len(vectors)), np.iinfo(np.int64).max)
        block_size = max(
            1, _BLOCK_ELEMENTS // (self._leaf_size * vectors.shape[1] + self._n_leaves)
        )
        for start in range(0, len(vectors), block_size):
            rows = slice(start, start + block_size)
            self._search(vectors[rows], indices[rows], distances[rows])
        return indices, distances

    def _grow(self, indices: np.ndarray, nodes: list[tuple]) -> int:
        """Build a subtree, append its (members, children, shells) tuples to `nodes`, and return its root index."""
        children = [_NO_CHILD] * 2
        shells = np.zeros((2, 2))
        if len(indices) > self._leaf_size:
            points = self.centroids[indices]
            vantage_index = squared_distances(points, points[0]).argmax()
            radii = np.delete(
                np.sqrt(squared_distances(points, points[vantage_index])), vantage_index
            )
            halves = np.array_split(np.argsort(radii, kind="stable"), 2)
            children = [
                self._grow(np.delete(indices, vantage_index)[half], nodes)
                for half in halves
            ]
            indices, shells = indices[[vantage_index]], [
                radii[half[[0, -1]]] for half in halves
            ]
        nodes.append((np.resize(np.sort(indices), self._leaf_size), children, shells))
        return len(nodes) - 1

    def _search(
        self, vectors: np.ndarray, best_indices: np.ndarray, best_distances: np.ndarray
    ) -> None:
        """Run a best-first search, updating `best_indices` and `best_distances` in place.

        Vectors advance in lockstep, each with its own priority queue of nodes ordered by lower bound. A vector stops
        once its smallest bound exceeds its best distance. A node whose bound equals that distance is still visited,
        since it may contain a tie with a lower index.
        """
        rows = np.arange(len(vectors))
        queues = np.full((len(rows), self._n_leaves), self._root)
        queue_sizes = np.ones(len(rows), np.int64)
        lower_bounds = np.full(queues.shape, np.inf)
        lower_bounds[:, 0] = 0

        def update_nearest(rows: np.ndarray, members: np.ndarray) -> np.ndarray:
            member_distances = squared_distances(
                vectors[rows, None], self.centroids[members]
            )
            index = members[np.arange(len(rows)), member_distances.argmin(axis=1)]
            distance = member_distances.min(axis=1)
            is_better = (distance < best_distances[rows]) | (
                (distance == best_distances[rows]) & (index < best_indices[rows])
            )
            best_indices[rows[is_better]], best_distances[rows[is_better]] = (
                index[is_better],
                distance[is_better],
            )
            return distance

        while len(rows):
            slots = lower_bounds[rows, : queue_sizes[rows].max()].argmin(axis=1)
            is_active = lower_bounds[rows, slots] <= np.sqrt(best_distances[rows]) * (
                1 + _DISTANCE_TOLERANCE
            )
            rows, slots = rows[is_active], slots[is_active]
            nodes, node_bounds = queues[rows, slots], lower_bounds[rows, slots]
            lower_bounds[rows, slots] = np.inf

            is_leaf = self._children[nodes, 0] == _NO_CHILD
            update_nearest(rows[is_leaf], self._members[nodes[is_leaf]])
            internal_rows, slots, nodes, node_bounds = (
                array[~is_leaf] for array in (rows, slots, nodes, node_bounds)
            )
            radius = np.sqrt(update_nearest(internal_rows, self._members[nodes, :1]))[
                :, None
            ]
            min_radius = self._shells[nodes, :, 0]
            max_radius = self._shells[nodes, :, 1]
            child_bounds = np.maximum(
                min_radius - radius, radius - max_radius
            ) - _DISTANCE_TOLERANCE * (radius + max_radius)
            child_slots = internal_rows[:, None], np.column_stack(
                [slots, queue_sizes[internal_rows]]
            )
            queues[child_slots], lower_bounds[child_slots] = self._children[
                nodes
            ], np.maximum(child_bounds, node_bounds[:, None])
            queue_sizes[internal_rows] += 1
