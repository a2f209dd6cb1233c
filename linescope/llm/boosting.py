"""Gradient-boosted trees for small tables of binned features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class Trees:
    """Complete trees in heap order: a row goes right where its feature exceeds the cut."""

    start: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The probability of the positive class for each row of binned features."""
        score = np.full(len(rows), self.start)
        each = np.arange(len(rows))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves, strict=True):
            at = np.zeros(len(rows), dtype=np.int64)
            while at.size and at[0] < len(features):
                at = 2 * at + 1 + (rows[each, features[at]] > cuts[at])
            score += leaves[at - len(features)]
        return 1 / (1 + np.exp(-score))


def fit_trees(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None, rounds: int = 60, depth: int = 3, rate: float = 0.2, ridge: float = 1.0) -> Trees:
    """Fit boosted trees by logistic loss; `rows` holds integers from 0 to BINS - 1.

    `weights` says how often each row counts; without it, once.
    """
    weights = np.ones(len(rows)) if weights is None else weights
    share = np.clip(np.average(labels, weights=weights) if len(labels) else 0.0, 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    score = np.full(len(rows), start)
    inner, features, cuts, leaves = 2**depth - 1, [], [], []
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = weights * (chance - labels), weights * chance * (1 - chance)
        at = np.zeros(len(rows), dtype=np.int64)
        feature, cut = np.zeros(inner, dtype=np.int64), np.full(inner, BINS)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            gains = []
            for column in rows.T:
                slot = (at - first) * BINS + column
                g, h = (np.bincount(slot, w, minlength=width * BINS).reshape(width, BINS).cumsum(axis=1) for w in (slope, bend))
                whole = [x[:, -1:] for x in (g, h)]
                gains.append(g**2 / (h + ridge) + (whole[0] - g) ** 2 / (whole[1] - h + ridge) - whole[0] ** 2 / (whole[1] + ridge))
            best = np.stack(gains, axis=1).reshape(width, -1)
            chosen = best.argmax(axis=1)
            feature[first : first + width], cut[first : first + width] = chosen // BINS, chosen % BINS
            at = 2 * at + 1 + (rows[np.arange(len(rows)), feature[at]] > cut[at])
        at -= inner
        leaf = -rate * np.bincount(at, slope, minlength=inner + 1) / (np.bincount(at, bend, minlength=inner + 1) + ridge)
        score += leaf[at]
        for into, value in ((features, feature), (cuts, cut), (leaves, leaf)):
            into.append(value)
    return Trees(start, np.array(features), np.array(cuts), np.array(leaves))
