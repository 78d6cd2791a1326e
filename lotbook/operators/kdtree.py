"""An array-backed k-d tree with vectorized queries. Each task uses it to search its partition of the points."""

import numpy as np

# Prevents floating-point error from excluding a point that lies exactly on the search radius.
_TOLERANCE_FACTOR = 1 + 1e-9


class KdTree:
    """Partitions space into boxes. A point on a split belongs to the upper child, and the outer boxes are unbounded."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.order = np.arange(len(points))
        infinite_bounds = np.full(points.shape[1], np.inf)
        boxes = [(0, len(points), -infinite_bounds, infinite_bounds)]
        splits = []
        while len(splits) < len(boxes):
            start, end, low, high = boxes[len(splits)]
            point_idx = self.order[start:end]
            split = (
                _choose_split(points[point_idx]) if end - start > leaf_size else None
            )
            if split is None:
                splits.append((0, 0.0, 0))
                continue
            axis, threshold = split
            is_below = points[point_idx, axis] < threshold
            self.order[start:end] = np.concatenate(
                [point_idx[is_below], point_idx[~is_below]]
            )
            middle = start + is_below.sum()
            axis_mask = np.arange(len(low)) == axis
            splits.append((axis, threshold, len(boxes)))
            boxes.append((start, middle, low, np.where(axis_mask, threshold, high)))
            boxes.append((middle, end, np.where(axis_mask, threshold, low), high))
        self.start, self.end, self.low, self.high = map(np.array, zip(*boxes))
        # ``child`` is the index of the lower child, or 0 for a leaf. The upper child is at the next index.
        self.axis, self.cut, self.child = map(np.array, zip(*splits))
        self.points = points[self.order]

    def leaf_of(self, queries: np.ndarray) -> np.ndarray:
        node = np.zeros(len(queries), dtype=np.int64)
        while len(active_idx := np.flatnonzero(self.child[node])):
            parent = node[active_idx]
            node[active_idx] = self.child[parent] + (
                queries[active_idx, self.axis[parent]] >= self.cut[parent]
            )
        return node

    def leaves_within(
        self, queries: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return aligned arrays of query and leaf indices for every leaf box that intersects a query's radius."""
        query_idx = np.arange(len(queries))
        node = np.zeros(len(queries), dtype=np.int64)
        matches = [(query_idx[:0], node[:0])]
        while len(query_idx):
            nearest_in_box = np.clip(
                queries[query_idx], self.low[node], self.high[node]
            )
            in_radius = (
                np.linalg.norm(queries[query_idx] - nearest_in_box, axis=1)
                <= radius[query_idx] * _TOLERANCE_FACTOR
            )
            is_leaf = self.child[node] == 0
            matches.append((query_idx[in_radius & is_leaf], node[in_radius & is_leaf]))
            query_idx = query_idx[in_radius & ~is_leaf]
            lower_child = self.child[node[in_radius & ~is_leaf]]
            query_idx = np.concatenate([query_idx, query_idx])
            node = np.concatenate([lower_child, lower_child + 1])
        return tuple(map(np.concatenate, zip(*matches)))

    def radius_holding(
        self, queries: np.ndarray, k: int, window: int = 64
    ) -> np.ndarray:
        """Return an upper bound on the distance from each query to its k-th nearest point."""
        if len(self.points) < k:
            return np.full(len(queries), np.inf)
        window = min(max(window, k), len(self.points))
        leaf = self.leaf_of(queries)
        window_start = np.clip(
            (self.start[leaf] + self.end[leaf] - window) // 2,
            0,
            len(self.points) - window,
        )
        distances = np.linalg.norm(
            self.points[window_start[:, None] + np.arange(window)] - queries[:, None],
            axis=2,
        )
        return np.partition(distances, k - 1, axis=1)[:, k - 1]

    def nearest(
        self, queries: np.ndarray, k: int, max_distance: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query index, id and distance of the k nearest points within ``max_distance``; lower ids win ties."""
        radius = np.minimum(max_distance, self.radius_holding(queries, k))
        query_idx, leaf = self.leaves_within(queries, radius)
        sizes = self.end[leaf] - self.start[leaf]
        point_idx = np.arange(sizes.sum()) + np.repeat(
            self.end[leaf] - np.cumsum(sizes), sizes
        )
        query_idx = np.repeat(query_idx, sizes)
        distance = np.linalg.norm(self.points[point_idx] - queries[query_idx], axis=1)
        candidates = np.flatnonzero(distance <= radius[query_idx] * _TOLERANCE_FACTOR)
        ranked = candidates[
            np.lexsort(
                (
                    ids[self.order[point_idx[candidates]]],
                    distance[candidates],
                    query_idx[candidates],
                )
            )
        ]
        top_k = ranked[
            np.arange(len(ranked))
            - np.searchsorted(query_idx[ranked], query_idx[ranked])
            < k
        ]
        return query_idx[top_k], ids[self.order[point_idx[top_k]]], distance[top_k]


def _choose_split(points: np.ndarray) -> tuple[int, float] | None:
    """Return the widest axis and a near-median threshold with points on both sides, or None if all points are equal."""
    ranges = np.ptp(points, axis=0)
    if not ranges.any():
        return None
    axis = int(ranges.argmax())
    values = points[:, axis]
    median = np.partition(values, len(values) // 2)[len(values) // 2]
    is_below = values < median
    is_above = values > median
    return axis, float(
        median if is_below.sum() >= is_above.sum() else values[is_above].min()
    )
