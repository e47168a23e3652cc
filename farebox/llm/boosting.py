"""Gradient-boosted trees for small tables, evaluated on whole feature matrices."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of fixed depth; node k has children 2k + 1 and 2k + 2."""

    depth: int
    bias: float
    features: list[np.ndarray] = field(default_factory=list)
    cuts: list[np.ndarray] = field(default_factory=list)
    leaves: list[np.ndarray] = field(default_factory=list)

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.bias)
        rows = np.arange(len(x))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, features[node]] > cuts[node])
            total += leaves[node - (2 ** self.depth - 1)]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.2,
                      bins: int = 32, l2: float = 1.0) -> BoostedTrees:
    """Logistic boosting with Newton steps; splits lie on up to ``bins`` quantiles of each feature."""
    base = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    model = BoostedTrees(depth, float(np.log(base / (1 - base))))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)], axis=1)
    total = np.full(len(y), model.bias)
    inner = 2 ** depth - 1
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        features, cuts = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        node = np.zeros(len(y), dtype=np.int64)
        for k in range(inner):
            rows = np.flatnonzero(node == k)
            best = 1e-6
            for f, e in enumerate(edges):
                g = np.bincount(binned[rows, f], slope[rows], len(e) + 1).cumsum()
                h = np.bincount(binned[rows, f], curve[rows], len(e) + 1).cumsum()
                gain = g ** 2 / (h + l2) + (g[-1] - g) ** 2 / (h[-1] - h + l2) - g[-1] ** 2 / (h[-1] + l2)
                at = int(np.argmax(gain[:-1])) if len(e) else 0
                if len(e) and gain[at] > best:
                    best, features[k], cuts[k] = gain[at], f, e[at]
            node[rows] = 2 * k + 1 + (x[rows, features[k]] > cuts[k])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + l2)
        total += value[leaf]
        model.features.append(features)
        model.cuts.append(cuts)
        model.leaves.append(value)
    return model
