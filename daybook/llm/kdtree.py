"""A kd-tree for incremental nearest-neighbour search."""

import heapq
from collections.abc import Iterator

import numpy as np


class KdTree:
    """Splits points at the median of their widest axis until a leaf has at most ``leaf_size``.

    The leaves' bounding boxes cover the entire space. A node's children are ``child`` and
    ``child + 1``, and all distances are squared.
    """

    def __init__(self, points: np.ndarray, leaf_size: int) -> None:
        unbounded = np.full(points.shape[1], np.inf)
        nodes = [(np.arange(len(points)), -unbounded, unbounded)]
        self.child: list[int] = []
        self.members: dict[int, np.ndarray] = {}
        for node, (indices, low, high) in enumerate(nodes):
            node_points = points[indices]
            if (
                len(indices) <= leaf_size
                or not (spread := np.ptp(node_points, axis=0)).any()
            ):
                self.child.append(0)
                self.members[node] = indices
                continue
            axis_mask = np.arange(len(spread)) == spread.argmax()
            values = node_points[:, spread.argmax()]
            split = max(np.median(values), values[values > values.min()].min())
            self.child.append(len(nodes))
            nodes.append(
                (indices[values < split], low, np.where(axis_mask, split, high))
            )
            nodes.append(
                (indices[values >= split], np.where(axis_mask, split, low), high)
            )
        self.low = np.array([low for _, low, _ in nodes])
        self.high = np.array([high for _, _, high in nodes])

    def leaves_of(self, queries: np.ndarray) -> np.ndarray:
        """Return the leaf that contains each query point."""
        child = np.array(self.child)
        nodes = np.zeros(len(queries), np.int64)
        while len(active := np.flatnonzero(child[nodes])):
            left_child = child[nodes[active]]
            nodes[active] = left_child + (queries[active] >= self.high[left_child]).any(
                axis=1
            )
        return nodes

    def leaves_near(
        self, queries: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield leaves with the indices of queries within ``sq_radii`` of their bounding box."""
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node, indices = stack.pop()
            indices = indices[self._gaps(node, queries[indices]) <= sq_radii[indices]]
            if len(indices) and (child := self.child[node]):
                stack += [(child, indices), (child + 1, indices)]
            elif len(indices):
                yield node, indices

    def nearest_first(
        self, points: np.ndarray, query: np.ndarray, initial_batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices and distances of the tree's ``points`` in batches, nearest batch first.

        Batches double in size. A node is expanded only if it could hold a point of the next batch.
        """
        box_distances = self._gaps(slice(None), query).tolist()
        frontier, k = [(0.0, 0)], initial_batch_size
        indices = np.empty(0, np.int64)
        distances = np.empty(0)
        while frontier or len(indices):
            cutoff = (
                np.partition(distances, k - 1)[k - 1] if len(indices) >= k else np.inf
            )
            leaf_members, remaining = [], k
            while (
                frontier
                and frontier[0][0] <= cutoff
                and (remaining > 0 or cutoff < np.inf)
            ):
                _, node = heapq.heappop(frontier)
                if child := self.child[node]:
                    heapq.heappush(frontier, (box_distances[child], child))
                    heapq.heappush(frontier, (box_distances[child + 1], child + 1))
                else:
                    leaf_members.append(self.members[node])
                    remaining -= len(leaf_members[-1])
            if leaf_members:
                offsets = points[new_indices := np.concatenate(leaf_members)] - query
                indices = np.append(indices, new_indices)
                distances = np.append(
                    distances, np.einsum("ij,ij->i", offsets, offsets)
                )
            else:
                in_batch = distances <= cutoff
                yield indices[in_batch], distances[in_batch]
                indices = indices[~in_batch]
                distances = distances[~in_batch]
                k = 2 * k

    def _gaps(self, nodes: int | slice, queries: np.ndarray) -> np.ndarray:
        offsets = queries - np.clip(queries, self.low[nodes], self.high[nodes])
        return np.square(offsets).sum(axis=1)
