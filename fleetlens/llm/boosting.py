"""Gradient-boosted trees over binned features, kept as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Trees:
    """Complete trees of one depth, level by level: the children of node i are 2i+1 and 2i+2.

    ``value`` holds the log-odds that each leaf adds to ``base``.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of each row; all trees take each step together."""
        inner = self.feature.shape[1]
        total = np.full(len(x), self.base)
        tree = np.arange(len(self.feature))
        for low in range(0, len(x), 4096):
            rows = x[low:low + 4096]
            node = np.zeros((len(rows), len(tree)), np.int64)
            for _ in range((inner + 1).bit_length() - 1):
                right = (np.take_along_axis(rows, self.feature[tree, node], 1)
                         > self.threshold[tree, node])
                node = 2 * node + 1 + right
            total[low:low + 4096] += self.value[tree, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
              least_leaf: float = 1.0, penalty: float = 1.0) -> Trees:
    """Fit ``trees`` trees to labels of 0 and 1 by the second-order gain of histogram splits.

    ``least_leaf`` is the least sum of second derivatives in a leaf.  Without rows of both
    labels all rows score the share of label 1, smoothed by one row of each.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    inner, leaves = 2**depth - 1, 2**depth
    model = Trees(float(np.log(share / (1 - share))), np.zeros((trees, inner), np.int64),
                  np.full((trees, inner), np.inf), np.zeros((trees, leaves)))
    if len(np.unique(y)) < 2:
        return model
    width = x.shape[1]
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in
             range(width)]
    binned = np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)], 1)
    cells = binned + BINS * np.arange(width)
    score = np.full(len(y), model.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            nodes, size = 2**level, width * BINS
            flat = (cells + size * node[:, None]).ravel()
            sums = [np.bincount(flat, np.repeat(v, width), nodes * size).reshape(
                nodes, width, BINS).cumsum(axis=2) for v in (slope, bend)]
            left_g, left_h = sums
            all_g, all_h = left_g[..., -1:], left_h[..., -1:]
            gain = (left_g**2 / (left_h + penalty) + (all_g - left_g)**2
                    / (all_h - left_h + penalty) - all_g**2 / (all_h + penalty))
            gain[(left_h < least_leaf) | (all_h - left_h < least_leaf)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            feature, cut = np.divmod(best, BINS)
            splits = gain.reshape(nodes, -1)[np.arange(nodes), best] > 1e-9
            at = nodes - 1 + np.arange(nodes)
            model.feature[t, at] = feature
            model.threshold[t, at] = [edges[f][c] if s else np.inf
                                      for f, c, s in zip(feature, cut, splits)]
            right = splits[node] & (binned[np.arange(len(y)), feature[node]] > cut[node])
            node = 2 * node + right
        g, h = (np.bincount(node, v, leaves) for v in (slope, bend))
        model.value[t] = rate * g / (h + penalty)
        score += model.value[t][node]
    return model
