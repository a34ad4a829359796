"""Gradient-boosted trees for binary labels, kept as flat NumPy node arrays.

The trees are fitted on a bounded sample and then score whole batches at once:
all rows step down one level together.  A feature may be constrained so that
the score never falls (+1) or never rises (-1) as the feature grows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Trees:
    """Complete binary trees of equal depth: node ``i`` has the children 2i+1 and 2i+2."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    cut: np.ndarray  # go right if the value is above the cut
    value: np.ndarray  # trees x leaves

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        margin, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(int(np.log2(inner + 1))):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            margin += value[node - inner]
        return 1 / (1 + np.exp(-margin))


def constant(p: float) -> Trees:
    """A model without splits, for samples that hold a single class or nothing."""
    p = min(max(p, 1e-6), 1 - 1e-6)
    return Trees(float(np.log(p / (1 - p))), np.zeros((0, 1), int), np.zeros((0, 1)), np.zeros((0, 2)))


def fit(
    x: np.ndarray,
    y: np.ndarray,
    monotone: list[int],
    trees: int = 40,
    depth: int = 4,
    rate: float = 0.25,
    l2: float = 5.0,
) -> Trees:
    """Fit to rows ``x`` with labels ``y`` (0 or 1); ``monotone`` has -1, 0 or +1 per feature."""
    if len(y) == 0 or y.min() == y.max():
        return constant(float(y.mean()) if len(y) else 0.5)
    n, width = x.shape
    inner, sign = 2**depth - 1, np.array(monotone)
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0, method="lower").T
    binned = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T)], axis=1)
    base = float(np.log(y.mean() / (1 - y.mean())))
    margin = np.full(n, base)
    features, limits, values = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        grad, hess = y - p, p * (1 - p)
        feature, cut = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * width + np.arange(width)) * BINS + binned
            shape = (count, width, BINS)
            g, h = (
                np.bincount(cell.ravel(), np.repeat(w, width), count * width * BINS).reshape(shape).cumsum(axis=2)
                for w in (grad, hess)
            )
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            bounds = low[first : first + count, None, None], high[first : first + count, None, None]
            left = np.clip(g / (h + l2), *bounds)
            right = np.clip((all_g - g) / (all_h - h + l2), *bounds)

            def gain(v, g, h):
                return v * g - v * v * (h + l2) / 2

            whole = np.clip(all_g / (all_h + l2), *bounds)
            won = gain(left, g, h) + gain(right, all_g - g, all_h - h) - gain(whole, all_g, all_h)
            won[(sign[None, :, None] * (right - left) < 0) | (h < 1) | (all_h - h < 1)] = -1
            won[:, :, -1] = -1
            best = won.reshape(count, -1).argmax(axis=1)
            for k, b in enumerate(best):
                i, (f, c) = first + k, divmod(int(b), BINS)
                low[2 * i + 1 : 2 * i + 3], high[2 * i + 1 : 2 * i + 3] = low[i], high[i]
                if won[k, f, c] <= 1e-9:
                    continue
                feature[i], cut[i] = f, cuts[f, c]
                middle = (left[k, f, c] + right[k, f, c]) / 2
                if sign[f] > 0:
                    high[2 * i + 1] = low[2 * i + 2] = middle
                elif sign[f] < 0:
                    low[2 * i + 1] = high[2 * i + 2] = middle
            node = 2 * node + 1 + (x[np.arange(n), feature[node]] > cut[node])
        leaf = node - inner
        g, h = (np.bincount(leaf, w, inner + 1) for w in (grad, hess))
        value = rate * np.clip(g / (h + l2), low[inner:], high[inner:])
        margin += value[leaf]
        features.append(feature)
        limits.append(cut)
        values.append(value)
    return Trees(base, np.array(features), np.array(limits), np.array(values))
