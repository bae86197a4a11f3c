"""Logistic regression on sparse features with soft labels, fitted by Newton's method."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from playmart.llm.label_model import logistic

_GRADIENT_TOLERANCE = 1e-6
_MAX_STEPS = 200


class SparseMatrix(NamedTuple):
    """A sparse matrix in COO format: the row, column and value of each non-zero entry."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `weights`, whose extra last entry is the bias."""
        products = self.values * weights.take(self.columns)
        return np.bincount(self.rows, products, self.shape[0]) + weights[-1]

    def mean_row(self, factors: np.ndarray) -> np.ndarray:
        """Average the rows after appending a 1 for the bias and scaling each by its factor."""
        sums = np.bincount(
            self.columns, self.values * factors.take(self.rows), self.shape[1]
        )
        return np.append(sums, factors.sum()) / self.shape[0]


def fit_soft_labels(
    features: SparseMatrix, soft_labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the weights (bias last) that minimise L2-penalised cross-entropy to `soft_labels`."""

    def loss(weights: np.ndarray) -> float:
        margins = features.margins(weights)
        cross_entropy = np.mean(np.logaddexp(0, margins) - soft_labels * margins)
        return cross_entropy + penalty / 2 * weights @ weights

    def hessian_matvec(vector: np.ndarray) -> np.ndarray:
        variance = predicted * (1 - predicted)
        return features.mean_row(variance * features.margins(vector)) + penalty * vector

    weights = np.zeros(features.shape[1] + 1)
    for _ in range(_MAX_STEPS):
        predicted = logistic(features.margins(weights))
        gradient = features.mean_row(predicted - soft_labels) + penalty * weights
        if np.linalg.norm(gradient) < _GRADIENT_TOLERANCE:
            return weights
        step = _solve_conjugate_gradient(hessian_matvec, gradient)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    raise RuntimeError(f"the scorer did not converge in {_MAX_STEPS} steps")


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve `matvec(x) = rhs` by conjugate gradients, to a relative residual of at most 0.1."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (residual_norm_sq := residual @ residual) > 0.01 * rhs @ rhs:
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / residual_norm_sq * direction
    return solution
