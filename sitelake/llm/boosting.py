"""Gradient-boosted trees for small numeric tables, such as a page's elements."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Thresholds that a split can choose from, per feature.
CUTS = 32


@dataclass(frozen=True)
class Trees:
    """Full trees of one depth: each level halves the rows by ``feature`` and ``cut``, and ``value`` has the leaves."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def margins(self, x: np.ndarray) -> np.ndarray:
        """The log-odds of label 1 for each row."""
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        depth = self.value.shape[1].bit_length() - 1
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            at = np.zeros(len(x), dtype=np.int64)
            for _ in range(depth):
                at = 2 * at + 1 + (x[rows, feature[at]] > cut[at])
            total += value[at - len(value) + 1]
        return total


def fit(x: np.ndarray, y: np.ndarray, *, trees: int = 40, depth: int = 4, rate: float = 0.3, l2: float = 1.0) -> Trees:
    """Fit trees to 0/1 labels by the gradients of the logistic loss."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, CUTS + 1)[:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)], axis=1)
    inner, width = 2 ** depth - 1, CUTS + 1
    made, margin = [], np.zeros(len(x))
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, bend = y - chance, chance * (1 - chance)
        feature, cut = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        at = np.zeros(len(x), dtype=np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            best = np.full(count, 1e-9)
            for f, column in enumerate(binned.T):
                spot = (at - first) * width + column
                g = np.bincount(spot, slope, count * width).reshape(count, width).cumsum(axis=1)
                h = np.bincount(spot, bend, count * width).reshape(count, width).cumsum(axis=1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g * g / (h + l2) + (all_g - g) ** 2 / (all_h - h + l2) - all_g ** 2 / (all_h + l2)
                gain = gain[:, :len(cuts[f])]
                pick = gain.argmax(axis=1)
                better = gain[np.arange(count), pick] > best
                best[better] = gain[better, pick[better]]
                feature[first:first + count][better] = f
                cut[first:first + count][better] = cuts[f][pick[better]]
            at = 2 * at + 1 + (x[np.arange(len(x)), feature[at]] > cut[at])
        leaf = at - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + l2)
        margin += value[leaf]
        made.append((feature, cut, value))
    return Trees(*(np.stack(part) for part in zip(*made)))
