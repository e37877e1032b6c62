"""Gradient-boosted trees for small feature tables, trained with numpy.

Trees are symmetric: all nodes of a level share one split, so a tree is a short
list of splits and a table of leaf values, and predicting is a few comparisons
per row. A fitted model is a small object that Spark sends along with a task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Binary classifier; ``fit`` learns it and ``predict`` gives probabilities of class 1."""

    trees: int = 40
    depth: int = 4
    rate: float = 0.3
    bins: int = 32
    base: float = 0.0
    splits: list = field(default_factory=list)
    leaves: list = field(default_factory=list)

    def fit(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        rows, width = features.shape
        if not rows:
            return self
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        score = np.full(rows, self.base)
        grid = [np.unique(np.quantile(features[:, k], np.linspace(0, 1, self.bins + 1)[1:-1])) for k in range(width)]
        binned = np.stack([np.searchsorted(grid[k], features[:, k]) for k in range(width)])
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-score))
            gradient, curvature = labels - p, p * (1 - p)
            leaf, splits = np.zeros(rows, np.int64), []
            for level in range(self.depth):
                k, at = self._best_split(binned, leaf, 1 << level, gradient, curvature)
                if k is None:
                    break
                splits.append((k, float(grid[k][at])))
                leaf = 2 * leaf + (binned[k] > at)
            sums = np.bincount(leaf, gradient, 1 << len(splits)) / (np.bincount(leaf, curvature, 1 << len(splits)) + 1)
            self.splits.append(splits)
            self.leaves.append(self.rate * sums)
            score += self.rate * sums[leaf]
        return self

    def _best_split(self, binned, leaf, n_leaves, gradient, curvature):
        best, gain = (None, None), 1e-6
        for k, column in enumerate(binned):
            size = self.bins + 1
            shape = (n_leaves, size)
            g = np.bincount(leaf * size + column, gradient, n_leaves * size).reshape(shape).cumsum(axis=1)
            h = np.bincount(leaf * size + column, curvature, n_leaves * size).reshape(shape).cumsum(axis=1)
            total_g, total_h = g[:, -1:], h[:, -1:]
            gains = (g**2 / (h + 1) + (total_g - g) ** 2 / (total_h - h + 1) - total_g**2 / (total_h + 1)).sum(axis=0)
            at = int(gains[: column.max()].argmax()) if column.max() else 0
            if column.max() and gains[at] > gain:
                best, gain = (k, at), gains[at]
        return best

    def predict(self, features: np.ndarray) -> np.ndarray:
        score = np.full(len(features), self.base)
        for splits, values in zip(self.splits, self.leaves):
            leaf = np.zeros(len(features), np.int64)
            for k, bound in splits:
                leaf = 2 * leaf + (features[:, k] > bound)
            score += values[leaf]
        return 1 / (1 + np.exp(-score))
