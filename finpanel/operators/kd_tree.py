"""K-d tree partitioning and search routines that run inside the nearest-neighbour tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BLOCK_POINTS = 128
_MIN_SPLIT_FRACTION = 0.4


class KdTreePartitioner:
    """A k-d tree of ``depth`` levels, split at sample medians. Node n has children 2n, 2n + 1."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        self.axes = np.zeros(2**depth, dtype=int)
        self.cuts = np.zeros(2**depth)
        points_by_node = {1: sample}
        for node in range(1, 2**depth):
            points = points_by_node.pop(node)
            if len(points):
                self.axes[node], self.cuts[node] = _find_best_split(points)
            is_right = points[:, self.axes[node]] >= self.cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~is_right],
                points[is_right],
            )

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf cell containing each point."""
        return self.within_reach(points, np.zeros(len(points)))[1]

    def within_reach(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point's index with its own cell and all cells strictly within its radius."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=int)
        cell_offsets = np.zeros(points.shape)
        for _ in range(self.depth):
            split_offsets = points[rows, self.axes[nodes]] - self.cuts[nodes]
            far_offsets = cell_offsets.copy()
            far_offsets[np.arange(len(rows)), self.axes[nodes]] = split_offsets
            crosses_split = np.linalg.norm(far_offsets, axis=1) < radii[rows]
            near_children = 2 * nodes + (split_offsets >= 0)
            rows = np.concatenate([rows, rows[crosses_split]])
            nodes = np.concatenate([near_children, near_children[crosses_split] ^ 1])
            cell_offsets = np.concatenate([cell_offsets, far_offsets[crosses_split]])
        return rows, nodes


def _find_best_split(points: np.ndarray) -> tuple[int, float]:
    """Choose the highest-variance axis with a balanced split, or else the most balanced split.

    Points tied at the median cannot be separated, so thresholds are tried below and above them.
    """
    candidates = []
    for axis, values in enumerate(points.T):
        median = np.median(values)
        for threshold in (median, np.nextafter(median, np.inf)):
            right_fraction = np.mean(values >= threshold)
            balance = min(right_fraction, 1 - right_fraction)
            candidates.append(
                (
                    min(balance, _MIN_SPLIT_FRACTION),
                    values.std(),
                    balance,
                    axis,
                    threshold,
                )
            )
    return max(candidates)[-2:]


def find_k_nearest(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distances and indexes of each query's ``k`` nearest points, padded with inf and -1.

    Points are grouped into small blocks. A query skips any block whose bounding box is no closer
    than its current k-th nearest point.
    """
    leaves = list(_blocks(points))
    box_min = np.array([points[leaf].min(axis=0) for leaf in leaves])
    box_max = np.array([points[leaf].max(axis=0) for leaf in leaves])
    distances = np.full((len(queries), k), np.inf)
    indexes = np.full((len(queries), k), -1)
    for block in _blocks(queries):
        batch = queries[block, None]
        box_distances = np.linalg.norm(batch - np.clip(batch, box_min, box_max), axis=2)
        for leaf_index in np.argsort(box_distances.min(axis=0), kind="stable"):
            lower_bounds = box_distances[:, leaf_index]
            radii = distances[block, -1]
            if lower_bounds.min() >= radii.max():
                break
            rows, leaf = block[lower_bounds < radii], leaves[leaf_index]
            if not len(rows):
                continue
            leaf_distances = np.linalg.norm(queries[rows, None] - points[leaf], axis=2)
            all_distances = np.hstack([distances[rows], leaf_distances])
            all_indexes = np.hstack(
                [indexes[rows], np.broadcast_to(leaf, leaf_distances.shape)]
            )
            top_k = np.argsort(all_distances, axis=1)[:, :k]
            distances[rows] = np.take_along_axis(all_distances, top_k, axis=1)
            indexes[rows] = np.take_along_axis(all_indexes, top_k, axis=1)
    return distances, indexes


def _blocks(points: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the point indexes of compact blocks by bisecting along the highest-variance axis."""
    stack = [np.arange(len(points))]
    while stack:
        indexes = stack.pop()
        if len(indexes) <= _BLOCK_POINTS:
            yield indexes
        else:
            axis = points[indexes].std(axis=0).argmax()
            stack += np.array_split(
                indexes[np.argsort(points[indexes, axis], kind="stable")], 2
            )
