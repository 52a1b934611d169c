"""Gradient-boosted trees for two classes, trained on a bounded sample in memory."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 32


class Trees(NamedTuple):
    """Complete binary trees: split feature and threshold per inner node, value per leaf."""

    bias: float
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of features."""
        score = np.full(len(rows), self.bias)
        every = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            score += value[node - (2 ** self.depth - 1)]
        return 1 / (1 + np.exp(-score))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.2,
              penalty: float = 1.0) -> Trees:
    """Fit to the log loss. Rows of one class alone, or no rows, give a constant model."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(share / (1 - share)))
    inner = 2 ** depth - 1
    features = np.zeros((trees, inner), dtype=np.int64)
    thresholds = np.full((trees, inner), np.inf)
    values = np.zeros((trees, inner + 1))
    if not len(rows) or labels.min() == labels.max():
        return Trees(bias, depth, features[:0], thresholds[:0], values[:0])
    edges = np.quantile(rows, np.arange(1, BINS) / BINS, axis=0).T
    binned = np.stack([np.searchsorted(edge, column) for edge, column in zip(edges, rows.T)])
    score = np.full(len(rows), bias)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        gradient, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            sums = np.zeros((2, len(binned), count, BINS))
            for number, column in enumerate(binned):
                cell = (node - first) * BINS + column
                for kind, part in enumerate((gradient, weight)):
                    sums[kind, number] = np.bincount(cell, part, count * BINS).reshape(count, BINS)
            left = np.cumsum(sums, axis=3)
            total = left[..., -1:]
            gain = (left[0] ** 2 / (left[1] + penalty) + (total[0] - left[0]) ** 2 / (total[1] - left[1] + penalty)
                    - total[0] ** 2 / (total[1] + penalty))[..., :-1]
            best = gain.transpose(1, 0, 2).reshape(count, -1).argmax(axis=1)
            feature, cut = np.divmod(best, BINS - 1)
            features[tree, first:first + count] = feature
            thresholds[tree, first:first + count] = edges[feature, cut]
            at = node - first
            node = 2 * node + 1 + (binned[feature[at], np.arange(len(rows))] > cut[at])
        leaf = node - inner
        values[tree] = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + penalty)
        score += values[tree][leaf]
    return Trees(bias, depth, features, thresholds, values)
