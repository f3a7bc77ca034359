"""Small linear support vector machines, fitted with numpy on a bounded sample."""

from __future__ import annotations

from itertools import combinations

import numpy as np


def fit_svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0, steps: int = 200) -> np.ndarray:
    """Weights (bias last) that minimise the squared hinge loss of ``y`` in {-1, 1}, both classes weighing the same."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())) * cost
    rate = 1.0 / (1.0 + 2.0 * cost * float((x * x).sum(axis=1).max(initial=1.0)))
    w = np.zeros(x.shape[1])
    ahead, momentum = w, 1.0
    for _ in range(steps):  # Nesterov's accelerated gradient
        slack = np.maximum(0.0, 1.0 - y * (x @ ahead))
        new = ahead - rate * (ahead - 2.0 * x.T @ (share * slack * y))
        after = (1.0 + np.sqrt(1.0 + 4.0 * momentum * momentum)) / 2.0
        ahead, w, momentum = new + (momentum - 1.0) / after * (new - w), new, after
    return w


class OneVersusOne:
    """A linear machine for every pair of classes; most won pairs decide."""

    def __init__(self, x: np.ndarray, labels: list[str]):
        self.classes = sorted(set(labels))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        at = np.array([self.classes.index(v) for v in labels])
        rows = []
        for a, b in self.pairs:
            chosen = (at == a) | (at == b)
            rows.append(fit_svm(x[chosen], np.where(at[chosen] == a, 1.0, -1.0)))
        self.weights = np.array(rows) if rows else np.zeros((0, x.shape[1] + 1))

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        """The class of one row and a confidence from 0.5 to 1 that falls with its closest pair."""
        if not self.pairs:
            return self.classes[0], 1.0
        margins = self.weights[:, :-1] @ x + self.weights[:, -1]
        wins, sums = np.zeros(len(self.classes)), np.zeros(len(self.classes))
        for (a, b), m in zip(self.pairs, margins):
            wins[a if m >= 0 else b] += 1
            sums[a] += m
            sums[b] -= m
        best = max(range(len(self.classes)), key=lambda c: (wins[c], sums[c]))
        own = [m if a == best else -m for (a, b), m in zip(self.pairs, margins) if best in (a, b)]
        return self.classes[best], float(1.0 / (1.0 + np.exp(-4.0 * max(0.0, min(own)))))
