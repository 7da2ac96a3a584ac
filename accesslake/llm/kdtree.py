"""A kd-tree in numpy arrays: balanced cells of points, and how far a point is from each."""

from __future__ import annotations

import numpy as np


class KdTree:
    """Splits ``points`` (rows) at medians of their widest dimension until 2**depth cells are left."""

    def __init__(self, points: np.ndarray, depth: int) -> None:
        self.depth = depth
        self.axis = np.zeros(1 << depth, np.int64)  # of inner node i; its children are 2i and 2i + 1, the root is 1
        self.value = np.zeros(1 << depth)
        dimensions = points.shape[1]
        low = {1: np.full(dimensions, -np.inf)}
        high = {1: np.full(dimensions, np.inf)}
        held = {1: points}
        for node in range(1, 1 << depth):
            own = held.pop(node)
            if len(own):
                self.axis[node] = np.ptp(own, axis=0).argmax()
                self.value[node] = np.median(own[:, self.axis[node]])
            axis, value = self.axis[node], self.value[node]
            right = own[:, axis] >= value
            held[2 * node], held[2 * node + 1] = own[~right], own[right]
            low[2 * node], high[2 * node + 1] = low[node], high[node]
            high[2 * node], low[2 * node + 1] = high.pop(node).copy(), low.pop(node).copy()
            high[2 * node][axis] = min(high[2 * node][axis], value)
            low[2 * node + 1][axis] = max(low[2 * node + 1][axis], value)
        cells = range(1 << depth, 2 << depth)
        self.low, self.high = np.stack([low[c] for c in cells]), np.stack([high[c] for c in cells])

    def cells(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (points[np.arange(len(points)), self.axis[node]] >= self.value[node])
        return node - (1 << self.depth)


def distances_to_boxes(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from a point to the nearest place of each box."""
    return (np.maximum(0.0, np.maximum(low - point, point - high)) ** 2).sum(axis=1)
