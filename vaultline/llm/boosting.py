"""Gradient-boosted decision trees for small tables of numbers."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from vaultline.llm.labelled import sigmoid

DEPTH = 3


@dataclass
class BoostedTrees:
    """Trees whose every level tests one (feature, limit) pair, so a row's leaf
    is the number its test results spell."""

    start: float = 0.0
    tests: list[list[tuple[int, float]]] = field(default_factory=list)
    leaves: list[np.ndarray] = field(default_factory=list)

    @staticmethod
    def _leaf(x: np.ndarray, tests: list[tuple[int, float]]) -> np.ndarray:
        place = np.zeros(len(x), np.int64)
        for feature, limit in tests:
            place = place * 2 + (x[:, feature] > limit)
        return place

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        total = np.full(len(x), self.start)
        for tests, leaves in zip(self.tests, self.leaves, strict=True):
            total += leaves[self._leaf(x, tests)]
        return sigmoid(total)


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, rate: float = 0.2, penalty: float = 2.0) -> BoostedTrees:
    """Boost ``trees`` trees on the logistic loss."""
    share = np.clip(y.mean(), 0.01, 0.99)
    model = BoostedTrees(float(np.log(share / (1 - share))))
    limits = [(f, v) for f in range(x.shape[1]) for v in np.unique(np.quantile(x[:, f], np.linspace(0, 1, 17)[:-1]))]
    above = np.array([x[:, f] > v for f, v in limits])
    passed, rows = above.astype(np.float32), np.arange(len(x))
    total = np.full(len(x), model.start)
    for _ in range(trees):
        p = sigmoid(total)
        slope, curve = y - p, p * (1 - p)
        place, tests = np.zeros(len(x), np.int64), []
        for level in range(DEPTH):
            # Sums of slopes and curves in each leaf, on both sides of every limit.
            sums = np.zeros((len(x), 2, 2**level), np.float32)
            sums[rows, 0, place], sums[rows, 1, place] = slope, curve
            high = (passed @ sums.reshape(len(x), -1)).reshape(-1, 2, 2**level)
            low = sums.sum(0, dtype=np.float64) - high
            gains = sum((side[:, 0] ** 2 / (np.maximum(side[:, 1], 0) + penalty)).sum(1) for side in (high, low))
            best = int(np.argmax(gains))
            tests.append(limits[best])
            place = place * 2 + above[best]
        size = 2**DEPTH
        leaves = rate * np.bincount(place, slope, size) / (np.bincount(place, curve, size) + penalty)
        model.tests.append(tests)
        model.leaves.append(leaves)
        total += leaves[place]
    return model
