"""Histogram gradient-boosted trees for two classes, held as flat arrays.

Values are binned by quantiles, trees grow level by level, and every tree is complete: node i has the
children 2i + 1 and 2i + 2, so scoring a whole batch is a few array lookups per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    base: float
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray
    leaf: np.ndarray  # (trees, leaves)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of features."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while len(rows) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, least: float = 2.0) -> Trees:
    """Fit trees to rows of features and labels 0 or 1. `least`: the smallest weight of a child."""
    n, width = rows.shape
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if n else np.zeros(0) for f in range(width)]
    binned = np.stack([np.searchsorted(c, rows[:, f], side="left") for f, c in enumerate(cuts)], axis=1) if width else rows
    share = float(np.clip(labels.mean() if n else 0.5, 1e-3, 1 - 1e-3))
    base = float(np.log(share / (1 - share)))
    inner, total = 2**depth - 1, np.full(n, base)
    model = Trees(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    offset = np.arange(width) * bins
    for t in range(trees if n else 0):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            at = ((node - first)[:, None] * width * bins + offset + binned).ravel()
            g, h = (np.bincount(at, np.repeat(x, width), count * width * bins).reshape(count, width, bins).cumsum(axis=2) for x in (slope, weight))
            g_all, h_all = g[:, :1, -1:], h[:, :1, -1:]
            gain = g**2 / (h + 1) + (g_all - g) ** 2 / (h_all - h + 1) - g_all**2 / (h_all + 1)
            gain[(h < least) | (h_all - h < least)] = -np.inf
            best = gain.reshape(count, -1).argmax(axis=1)
            for i, b in enumerate(best.tolist()):
                f, cut = divmod(b, bins)
                if gain[i, f, cut] > 1e-6 and cut < len(cuts[f]):
                    model.feature[t, first + i], model.threshold[t, first + i] = f, cuts[f][cut]
            node = 2 * node + 1 + (rows[np.arange(n), model.feature[t, node]] > model.threshold[t, node])
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, weight, inner + 1)
        model.leaf[t] = rate * g / (h + 1)
        total += model.leaf[t][leaf]
    return model
