"""Histogram gradient-boosted trees for a two-class label, in numpy.

``fit`` grows each tree level by level from gradient histograms over binned
feature values.  ``Trees`` holds all trees flattened into equal-sized arrays, so
scoring walks every row through a tree with a few array operations per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """``feature[t, node] < 0`` marks a leaf; children of ``node`` are ``2*node+1`` and ``2*node+2``."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                used = feature[node]
                right = x[rows, np.maximum(used, 0)] > threshold[node]
                node = np.where(used < 0, node, 2 * node + 1 + right)
            total += value[node]
        return 1 / (1 + np.exp(-total))


def cut_points(column: np.ndarray, most: int) -> np.ndarray:
    """At most ``most`` thresholds, each halfway between two values that occur."""
    values = np.unique(column)
    if len(values) > most:
        values = np.unique(np.quantile(values, np.linspace(0, 1, most + 1)))
    return (values[1:] + values[:-1]) / 2


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15,
        leaf_rows: int = 20, smoothing: float = 1.0) -> Trees:
    """Trees that separate ``y == 1`` from ``y == 0``.

    Without rows, or with one label only, every score is the (smoothed) share of label 1.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    base, nodes = float(np.log(share / (1 - share))), 2 ** (depth + 1) - 1
    flat = Trees(base, np.full((trees, nodes), -1, np.int64), np.zeros((trees, nodes)), np.zeros((trees, nodes)), depth)
    if len(y) == 0 or y.min() == y.max():
        return flat
    n, m = x.shape
    edges = [cut_points(column, bins - 1) for column in x.T]
    # a value's bin counts the edges below it, so "bin > k" is "value > edges[k]"
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T, strict=True)])
    total = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            here = node >= first  # rows whose node was not split stay on a level above
            place = (node[here] - first) * bins
            best = np.full(width, 1e-6)
            for f in range(m):
                cell = place + binned[f, here]
                g, h, c = (np.bincount(cell, w, width * bins).reshape(width, bins).cumsum(1)
                           for w in (gradient[here], weight[here], None))
                gain = _gain(g, h, smoothing) + _gain(g[:, -1:] - g, h[:, -1:] - h, smoothing) - _gain(g[:, -1:], h[:, -1:], smoothing)
                gain[(c < leaf_rows) | (c[:, -1:] - c < leaf_rows)] = 0
                gain = gain[:, :len(edges[f])]
                if not gain.shape[1]:
                    continue
                cut = gain.argmax(1)
                for k in np.flatnonzero(gain[np.arange(width), cut] > best):
                    best[k] = gain[k, cut[k]]
                    flat.feature[t, first + k], flat.threshold[t, first + k] = f, edges[f][cut[k]]
            used = flat.feature[t, node]
            right = x[np.arange(n), np.maximum(used, 0)] > flat.threshold[t, node]
            node = np.where((used < 0) | ~here, node, 2 * node + 1 + right)
        flat.value[t] = rate * np.bincount(node, gradient, nodes) / (np.bincount(node, weight, nodes) + smoothing)
        total += flat.value[t, node]
    return flat


def _gain(g: np.ndarray, h: np.ndarray, smoothing: float) -> np.ndarray:
    return g * g / (h + smoothing)
