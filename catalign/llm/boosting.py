"""Gradient-boosted trees over binned features, kept as flat arrays.

All trees have the same depth, so a tree is two rows of numbers: node ``i`` sends a
row to node ``2i+1``, or to ``2i+2`` if the row's feature exceeds the node's cut.
Rows are scored together, one array step per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """``feature`` and ``cut``: trees x inner nodes. ``value``: trees x leaves, in log odds."""

    base: float
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, cut, value in zip(self.feature, self.cut, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            out += value[node - len(feature)]
        return out

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(x)))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15, bins: int = 64,
        least: float = 5.0) -> Trees:
    """Trees that lower the logistic loss. ``least`` is added to each leaf's weight, which shrinks small leaves.

    With no rows, or rows of one label only, every score is the smoothed share of label 1.
    """
    n, width = x.shape
    inner = 2**depth - 1
    share = (y.sum() + 1) / (n + 2)
    model = Trees(float(np.log(share / (1 - share))), np.zeros((trees, inner), np.int64),
                  np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if not 0 < y.sum() < n:
        return model
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(width)], axis=1)
    raw = np.full(n, model.base)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-raw))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            at = (node - first)[:, None] * width * bins + np.arange(width) * bins + binned
            size = count * width * bins
            g = np.bincount(at.ravel(), np.repeat(gradient, width), size).reshape(count, width, bins).cumsum(axis=2)
            h = np.bincount(at.ravel(), np.repeat(weight, width), size).reshape(count, width, bins).cumsum(axis=2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + least) + (all_g - g)**2 / (all_h - h + least) - all_g**2 / (all_h + least)
            best = gain[:, :, :-1].reshape(count, -1).argmax(axis=1)
            feature, cut = np.divmod(best, bins - 1)
            useful = gain[np.arange(count), feature, cut] > 1e-9
            model.feature[tree, first:first + count] = feature
            model.cut[tree, first:first + count] = np.where(useful, edges[cut, feature], np.inf)
            node = 2 * node + 1 + (x[np.arange(n), model.feature[tree, node]] > model.cut[tree, node])
        leaf = node - inner
        model.value[tree] = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + least)
        raw += model.value[tree][leaf]
    return model
