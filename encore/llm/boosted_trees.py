"""Histogram gradient-boosted trees for yes-or-no labels, kept as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees: node n of a tree has the children 2n+1 and 2n+2.

    ``feature`` and ``threshold`` are (trees, inner nodes); a row goes right
    where its value exceeds the threshold. ``leaf`` is (trees, leaves).
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for every row of ``x``."""
        inner = self.feature.shape[1]
        rows, total = np.arange(len(x)), np.full(len(x), self.start)
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while inner and len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 48,
              penalty: float = 5.0) -> BoostedTrees:
    """Fit by second-order boosting of the log loss on features cut into quantile bins."""
    n, width = x.shape
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if n else np.zeros(1) for f in range(width)]
    binned = np.stack([np.searchsorted(cuts[f], x[:, f], "left") for f in range(width)], axis=1)
    share = np.clip(y.mean() if n else 0.5, 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf, margin = np.zeros((trees, inner + 1)), np.full(n, start)
    columns = np.arange(width) * bins
    for t in range(trees if n else 0):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, size = 2**level - 1, 2**level
            at = ((node - first)[:, None] * width * bins + columns + binned).ravel()
            g, h = (np.bincount(at, np.repeat(v, width), size * width * bins).reshape(size, width, bins) for v in (gradient, weight))
            gl, hl = g.cumsum(axis=2)[:, :, :-1], h.cumsum(axis=2)[:, :, :-1]
            g0, h0 = g.sum(axis=2)[:, :, None], h.sum(axis=2)[:, :, None]
            gain = gl**2 / (hl + penalty) + (g0 - gl) ** 2 / (h0 - hl + penalty) - g0**2 / (h0 + penalty)
            best = gain.reshape(size, -1).argmax(axis=1)
            for k in range(size):
                f, cut = divmod(int(best[k]), bins - 1)
                if gain[k, f, cut] > 1e-6 and cut < len(cuts[f]):
                    feature[t, first + k], threshold[t, first + k] = f, cuts[f][cut]
            node = 2 * node + 1 + (x[np.arange(n), feature[t, node]] > threshold[t, node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (gradient, weight))
        leaf[t] = rate * g / (h + penalty)
        margin += leaf[t][node - inner]
    return BoostedTrees(feature, threshold, leaf, start)
