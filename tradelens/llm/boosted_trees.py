"""Histogram gradient-boosted trees for two classes, in numpy.

Features are cut into at most ``bins`` quantile bins; every tree grows level by
level to a fixed depth, so a fitted model is three rectangular arrays and a
prediction walks all rows through one tree with vectorised steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeModel:
    """``feature`` and ``threshold``: (trees, inner nodes); ``leaf``: (trees, leaves)."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        rows, total = np.arange(len(x)), np.full(len(x), self.start)
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def _cuts(column: np.ndarray, bins: int) -> np.ndarray:
    """At most ``bins - 1`` cuts near the quantiles, each halfway between two values of the column."""
    values = np.unique(column)
    halfway = (values[1:] + values[:-1]) / 2
    at = np.searchsorted(values, np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))
    return halfway[np.unique(np.minimum(at, len(halfway) - 1))] if len(halfway) else halfway


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
              bins: int = 64, penalty: float = 1.0, least_weight: float = 2.0) -> TreeModel:
    """Fit with logistic loss; without both classes the model is a constant."""
    y = y.astype(float)
    inner, n_features = 2**depth - 1, x.shape[1]
    share = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(share / (1 - share)))
    if not len(y) or y.min() == y.max():
        return TreeModel(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)
    cuts = [_cuts(column, bins) for column in x.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T, strict=True)], 1)
    offset = binned + np.arange(n_features) * bins
    total = np.full(len(y), start)
    model = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * (n_features * bins) + offset).ravel()
            g, h = (np.bincount(cell, np.repeat(v, n_features), width * n_features * bins)
                    .reshape(width, n_features, bins).cumsum(2) for v in (gradient, weight))
            rest_g, rest_h = g[:, :, -1:] - g, h[:, :, -1:] - h
            gain = g**2 / (h + penalty) + rest_g**2 / (rest_h + penalty) - g[:, :, -1:]**2 / (h[:, :, -1:] + penalty)
            gain[(h < least_weight) | (rest_h < least_weight)] = 0
            for k, best in enumerate(gain.reshape(width, -1).argmax(1)):
                f, b = divmod(int(best), bins)
                if gain[k, f, b] > 1e-9 and b < len(cuts[f]):
                    feature[first + k], threshold[first + k] = f, cuts[f][b]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > threshold[node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (gradient, weight))
        leaf = rate * g / (h + penalty)
        total += leaf[node - inner]
        model.append((feature, threshold, leaf))
    return TreeModel(*(np.stack(part) for part in zip(*model, strict=True)), start)
