"""A k-d tree over encoded rows, used to partition rows and to find nearest neighbours within each task.

A point is a row's normal scores followed by its level codes. The squared distance between two points is that
of their scores, plus 2 (the squared distance between two one-hot blocks) for each code that differs.
"""

from __future__ import annotations

import numpy as np

_LEVEL_PENALTY = 2.0
# Also search boxes slightly beyond the radius, so that floating-point error cannot exclude a tie.
_TOLERANCE_FACTOR = 1 + 1e-9


def squared_lengths(deltas: np.ndarray, n_scores: int) -> np.ndarray:
    """Compute squared distances from the coordinate differences along the last axis."""
    total = np.zeros(deltas.shape[:-1])
    for axis in range(deltas.shape[-1]):
        total += (
            deltas[..., axis] ** 2
            if axis < n_scores
            else _LEVEL_PENALTY * (deltas[..., axis] != 0)
        )
    return total


class BoxTree:
    """Partitions the whole space into leaf boxes that each hold at most ``leaf_size`` of the distinct ``points``.

    ``members`` maps each leaf's node id to the indices of its points.
    """

    def __init__(self, points: np.ndarray, n_scores: int, leaf_size: int) -> None:
        self.n_scores, self.members = n_scores, {}
        n_dims = points.shape[1]
        low = [np.where(np.arange(n_dims) < n_scores, -np.inf, 0)]
        high = [np.full(n_dims, np.inf)]
        node_rows, splits = [np.arange(len(points))], []
        for node, rows in enumerate(node_rows):
            if len(rows) <= leaf_size:
                self.members[node] = rows
                splits.append((0, 0, 0))
                continue
            axis, threshold = self._split(points[rows])
            splits.append((len(node_rows), axis, threshold))
            is_left = points[rows, axis] < threshold
            node_rows += [rows[is_left], rows[~is_left]]
            low += [
                low[node],
                np.where(np.arange(n_dims) == axis, threshold, low[node]),
            ]
            high += [
                np.where(
                    np.arange(n_dims) == axis,
                    threshold - (axis >= n_scores),
                    high[node],
                ),
                high[node],
            ]
        self._low = np.array(low)
        self._high = np.array(high)
        self._first_child, self._axis, self._cut = map(
            np.array, zip(*splits, strict=True)
        )

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the leaf that contains each point."""
        node = np.zeros(len(points), np.int64)
        while len(active := np.flatnonzero(self._first_child[node])):
            parent = node[active]
            node[active] = self._first_child[parent] + (
                points[active, self._axis[parent]] >= self._cut[parent]
            )
        return node

    def shrink_to(self, points: np.ndarray) -> None:
        """Shrink each node's search bounds to its bounding box. ``points`` must be those the tree was built from."""
        for node in reversed(range(len(self._low))):
            if child := self._first_child[node]:
                self._low[node] = np.minimum(self._low[child], self._low[child + 1])
                self._high[node] = np.maximum(self._high[child], self._high[child + 1])
            elif len(leaf_points := points[self.members[node]]):
                self._low[node], self._high[node] = leaf_points.min(
                    axis=0
                ), leaf_points.max(axis=0)

    def comes_within(
        self, points: np.ndarray, boxes: np.ndarray, squared_radii: np.ndarray
    ) -> np.ndarray:
        """Return whether each box is within the search radius of its corresponding point."""
        deltas = points - points.clip(self._low[boxes], self._high[boxes])
        return (
            squared_lengths(deltas, self.n_scores) <= squared_radii * _TOLERANCE_FACTOR
        )

    def within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return point indices and leaf ids for every leaf within a point's search radius, sorted by point index."""
        row = np.arange(len(points))
        node = np.zeros(len(points), np.int64)
        matches = []
        while len(row):
            in_radius = self.comes_within(points[row], node, squared_radii[row])
            row, node, child = (
                row[in_radius],
                node[in_radius],
                self._first_child[node[in_radius]],
            )
            matches.append((row[child == 0], node[child == 0]))
            row = np.repeat(row[child > 0], 2)
            node = (child[child > 0, None] + [0, 1]).ravel()
        rows, boxes = map(np.concatenate, zip(*matches, strict=True))
        order = np.argsort(rows, kind="stable")
        return rows[order], boxes[order]

    def _split(self, points: np.ndarray) -> tuple[int, float]:
        """Return the axis with the largest spread and a threshold near the median that leaves neither side empty."""
        spreads = points.var(axis=0)
        spreads[self.n_scores :] = np.mean(points != points[len(points) // 2], axis=0)[
            self.n_scores :
        ]
        axis = int(spreads.argmax())
        values = np.sort(points[:, axis])
        return axis, max(
            values[len(values) // 2], values[values.searchsorted(values[0], "right")]
        )
