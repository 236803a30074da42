"""Small linear models that are fitted in one task on a bounded sample."""

from __future__ import annotations

import numpy as np


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class SparseRows:
    """Rows of active features with values, stored one after another."""

    def __init__(self, rows: list[np.ndarray], size: int):
        self.features = np.concatenate([np.zeros(0, np.int64), *rows])
        self.owners = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.count, self.size = len(rows), size

    def take(self, chosen: np.ndarray) -> SparseRows:
        """The rows where ``chosen`` is true, in order."""
        part = object.__new__(SparseRows)
        kept = chosen[self.owners]
        part.features = self.features[kept]
        part.owners = (np.cumsum(chosen) - 1)[self.owners[kept]]
        part.count, part.size = int(chosen.sum()), self.size
        return part

    def only(self, features: np.ndarray) -> SparseRows:
        """The rows without the features that are false in ``features``."""
        part = object.__new__(SparseRows)
        kept = features[self.features]
        part.features, part.owners = self.features[kept], self.owners[kept]
        part.count, part.size = self.count, self.size
        return part

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, weights[self.features], self.count)

    def back(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.features, values[self.owners], self.size)


def fit_sparse(rows: SparseRows, extra: np.ndarray, labels: np.ndarray, steps: int = 60,
               smoothing: float = 0.5) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regression on feature presence plus dense ``extra`` columns.

    Each feature is scaled by its log ratio of document rates between the two
    classes (Wang and Manning, 2012), so features that say nothing stay out.
    Returns the weights of the features and of ``extra`` with the bias last.
    """
    positive, negative = labels.sum(), (1 - labels).sum()
    with_label = (rows.back(labels.astype(float)) + smoothing) / (positive + 2 * smoothing)
    without = (rows.back(1.0 - labels) + smoothing) / (negative + 2 * smoothing)
    seen = rows.back(np.ones(rows.count))
    ratio = np.log(with_label / without) * (seen / (seen + 5))     # rare features count less
    ratio[np.abs(ratio) < 1] = 0
    rows = rows.only(ratio != 0)
    dense = np.column_stack([extra, np.ones(rows.count)])
    weights, dense_weights = np.zeros(rows.size), np.zeros(dense.shape[1])
    squares, dense_squares = np.full(rows.size, 1e-6), np.full(dense.shape[1], 1e-6)
    balance = np.where(labels == 1, 0.5 / max(positive, 1), 0.5 / max(negative, 1))
    for _ in range(steps):                                         # AdaGrad on the whole sample
        error = balance * (sigmoid(rows.times(weights * ratio) + dense @ dense_weights) - labels)
        slope, dense_slope = rows.back(error) * ratio + 1e-5 * weights, dense.T @ error
        squares += slope ** 2
        dense_squares += dense_slope ** 2
        weights -= 0.3 * slope / np.sqrt(squares)
        dense_weights -= 0.3 * dense_slope / np.sqrt(dense_squares)
    return (weights * ratio).astype(np.float32), dense_weights
