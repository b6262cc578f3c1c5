"""Gradient-boosted decision trees for a binary label, small enough to train in a job's driver."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees of fixed depth over binned features, fitted to the log loss by Newton steps.

    Every level of a tree asks its best question at each node; a node without a useful
    question sends everything left.
    """

    def __init__(self, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 32, ridge: float = 1.0):
        self.trees, self.depth, self.rate, self.bins, self.ridge = trees, depth, rate, bins, ridge

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[1:-1])) for c in x.T]
        binned = self._binned(x)
        self.start = float(np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)))
        margin = np.full(len(y), self.start)
        inner, leaves = 2 ** self.depth - 1, 2 ** self.depth
        self.feature = np.zeros((self.trees, inner), np.int64)
        self.cut = np.full((self.trees, inner), self.bins, np.int64)
        self.value = np.zeros((self.trees, leaves))
        for t in range(self.trees):
            p = 1 / (1 + np.exp(-margin))
            pull, weight = y - p, p * (1 - p)
            node = np.zeros(len(y), np.int64)
            for level in range(self.depth):
                first, width = 2 ** level - 1, 2 ** level
                gains = np.zeros((x.shape[1], width, self.bins + 1))
                for f in range(x.shape[1]):
                    cell = (node - first) * (self.bins + 1) + binned[:, f]
                    g = np.bincount(cell, pull, width * (self.bins + 1)).reshape(width, -1)
                    h = np.bincount(cell, weight, width * (self.bins + 1)).reshape(width, -1)
                    left_g, left_h = g.cumsum(1), h.cumsum(1)
                    right_g, right_h = g.sum(1, keepdims=True) - left_g, h.sum(1, keepdims=True) - left_h
                    gains[f] = left_g ** 2 / (left_h + self.ridge) + right_g ** 2 / (right_h + self.ridge)
                for n in range(width):
                    f, cut = np.unravel_index(gains[:, n].argmax(), gains[:, n].shape)
                    self.feature[t, first + n], self.cut[t, first + n] = f, cut
                node = self._next(t, node, binned)
            leaf = node - inner
            self.value[t] = self.rate * np.bincount(leaf, pull, leaves) / (np.bincount(leaf, weight, leaves) + self.ridge)
            margin += self.value[t][leaf]
        return self

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, side="left") for e, c in zip(self.edges, x.T)], 1)

    def _next(self, t: int, node: np.ndarray, binned: np.ndarray) -> np.ndarray:
        right = binned[np.arange(len(node)), self.feature[t][node]] > self.cut[t][node]
        return 2 * node + 1 + right

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Log odds of label 1 for each row."""
        binned, out = self._binned(x), np.full(len(x), self.start)
        for t in range(self.trees):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = self._next(t, node, binned)
            out += self.value[t][node - (2 ** self.depth - 1)]
        return out
