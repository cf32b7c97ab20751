"""Histogram gradient-boosted trees for two classes, scored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Trees:
    """Complete binary trees of one depth. Node i of a level has the children 2i and 2i + 1."""

    depth: int
    base: float
    feature: np.ndarray  # trees x inner nodes, level by level
    threshold: np.ndarray
    value: np.ndarray  # trees x leaves

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for every row, one tree and level at a time."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            for level in range(self.depth):
                at = node + (1 << level) - 1
                node = 2 * node + (x[rows, feature[at]] > threshold[at])
            total += value[node]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.1,
        shrink: float = 2.0, least: float = 2.0) -> Trees:
    """Fit trees to logistic loss. Splits are sought between the quantile bins of each feature."""
    rows, columns = x.shape
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, BINS + 1)[1:-1])) for j in range(columns)]
    binned = np.stack([np.searchsorted(e, x[:, j], "left") for j, e in enumerate(edges)], 1)
    cut = np.full((columns, BINS), np.inf)
    for j, e in enumerate(edges):
        cut[j, :len(e)] = e
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    total = np.full(rows, base)
    inner, leaves = (1 << depth) - 1, 1 << depth
    model = Trees(depth, base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                  np.zeros((trees, leaves)))
    slots = binned + np.arange(columns) * BINS
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight, node = y - p, p * (1 - p), np.zeros(rows, np.int64)
        for level in range(depth):
            nodes, size = 1 << level, columns * BINS
            flat = (node[:, None] * size + slots).ravel()
            g, h = (np.bincount(flat, np.repeat(v, columns), nodes * size).reshape(nodes, columns, BINS)
                    .cumsum(2) for v in (gradient, weight))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = (g**2 / (h + shrink) + (all_g - g)**2 / (all_h - h + shrink) - all_g**2 / (all_h + shrink))
            gain[(h < least) | (all_h - h < least) | np.isinf(cut)[None]] = 0
            best = gain.reshape(nodes, -1).argmax(1)
            splits = gain.reshape(nodes, -1).max(1) > 1e-9
            feature, threshold = best // BINS, np.where(splits, cut.ravel()[best], np.inf)
            at = slice(nodes - 1, 2 * nodes - 1)
            model.feature[tree, at], model.threshold[tree, at] = feature, threshold
            node = 2 * node + (x[np.arange(rows), feature[node]] > threshold[node])
        g, h = np.bincount(node, gradient, leaves), np.bincount(node, weight, leaves)
        model.value[tree] = rate * g / (h + shrink)
        total += model.value[tree][node]
    return model
