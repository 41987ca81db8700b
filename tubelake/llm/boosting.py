"""Gradient-boosted trees for yes-or-no labels, with monotonic constraints, as flat numpy node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """Complete trees of one depth: node i of a tree has children 2i + 1 (value <= threshold) and 2i + 2."""
    base: float
    feature: np.ndarray    # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes
    leaf: np.ndarray       # trees x leaves

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range((inner + 1).bit_length() - 1):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(x), -40, 40)))


def train(x: np.ndarray, y: np.ndarray, monotone: dict[int, int] | None = None, trees: int = 60, depth: int = 3,
          rate: float = 0.2, bins: int = 64, smoothing: float = 1.0) -> Forest:
    """Fits trees to labels y (0 or 1) by the logistic loss, on histograms of `bins` quantile bins per feature.

    `monotone` maps a feature to +1 or -1: the score never falls, or never rises,
    as that feature grows. Labels of one kind only, or no rows, give a constant score.
    """
    n, width = x.shape
    share = (y.sum() + 0.5) / (n + 1)
    base, inner = float(np.log(share / (1 - share))), 2 ** depth - 1
    if n == 0 or y.min() == y.max():
        return Forest(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for f in range(width)]
    binned = np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)], axis=1)
    sign = np.array([(monotone or {}).get(f, 0) for f in range(width)])
    forest = Forest(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    score = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for i in range(inner):
            low, high = bounds[i]
            at = np.flatnonzero(node == i)
            bounds[2 * i + 1] = bounds[2 * i + 2] = low, high
            best = 1e-6
            for f in range(width):
                g = np.cumsum(np.bincount(binned[at, f], slope[at], len(edges[f]) + 1))
                h = np.cumsum(np.bincount(binned[at, f], bend[at], len(edges[f]) + 1))
                if len(g) < 2:
                    continue
                left = np.clip(g[:-1] / (h[:-1] + smoothing), low, high)
                right = np.clip((g[-1] - g[:-1]) / (h[-1] - h[:-1] + smoothing), low, high)
                whole = np.clip(g[-1] / (h[-1] + smoothing), low, high)

                def gain(value, g, h):
                    return g * value - 0.5 * (h + smoothing) * value ** 2
                gains = gain(left, g[:-1], h[:-1]) + gain(right, g[-1] - g[:-1], h[-1] - h[:-1]) - gain(whole, g[-1], h[-1])
                gains[(sign[f] * (right - left) < 0) | (h[:-1] < 1e-3) | (h[-1] - h[:-1] < 1e-3)] = 0
                k = int(gains.argmax())
                if gains[k] > best:
                    best = gains[k]
                    forest.feature[t, i], forest.threshold[t, i] = f, edges[f][k]
                    middle = (left[k] + right[k]) / 2
                    bounds[2 * i + 1] = (low, middle) if sign[f] > 0 else (middle, high) if sign[f] < 0 else (low, high)
                    bounds[2 * i + 2] = (middle, high) if sign[f] > 0 else (low, middle) if sign[f] < 0 else (low, high)
            node[at] = 2 * i + 1 + (x[at, forest.feature[t, i]] > forest.threshold[t, i])
        for leaf in range(inner + 1):
            at = node == leaf + inner
            value = slope[at].sum() / (bend[at].sum() + smoothing)
            forest.leaf[t, leaf] = rate * np.clip(value, *bounds[leaf + inner])
        score += forest.leaf[t, node - inner]
    return forest
