"""Positive-unlabelled (PU) learning of a linear classifier (Kiryo et al., 2017).

Unlabelled rows are a mixture in which the fraction ``prior`` is positive. Their negative-class
loss, minus ``prior`` times that of the labelled positives, therefore estimates the loss of the true
negatives. A flexible model can push that estimate below zero by overfitting the labelled positives.
When that happens, the non-negative risk estimator takes a gradient ascent step on it instead.
"""

from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A sparse matrix with ``n_rows`` rows, in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's dot product with ``weights``, whose last entry is the intercept."""
        products = np.bincount(
            self.rows, self.values * weights[self.columns], self.n_rows
        )
        return products + weights[-1]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_non_negative_pu(
    positives: SparseRows,
    unlabelled: SparseRows,
    prior: float,
    initial_weights: np.ndarray,
    *,
    penalty: float = 3e-5,
    n_steps: int = 150,
    step_size: float = 0.3,
) -> np.ndarray:
    """Minimise the non-negative risk under sigmoid loss with Adam, from ``initial_weights``.

    Features are assumed to indicate the positive class, so weights are clipped at zero. ``penalty``
    sets the L2 regularisation strength. The intercept is neither clipped nor regularised.
    """
    weights = initial_weights.astype(float)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, n_steps + 1):
        pos_loss, pos_grad = _negative_class_loss_and_gradient(positives, weights)
        unlabelled_loss, unlabelled_grad = _negative_class_loss_and_gradient(
            unlabelled, weights
        )
        neg_risk = unlabelled_loss - prior * pos_loss
        neg_grad = unlabelled_grad - prior * pos_grad
        gradient = neg_grad - prior * pos_grad if neg_risk >= 0 else -neg_grad
        gradient[:-1] += penalty * prior * weights[:-1]
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        weights -= (
            step_size
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _negative_class_loss_and_gradient(
    matrix: SparseRows, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean loss and its gradient, treating every row as a negative."""
    scores = sigmoid(matrix.margins(weights))
    margin_grads = scores * (1 - scores) / matrix.n_rows
    gradient = np.bincount(
        matrix.columns, matrix.values * margin_grads[matrix.rows], len(weights) - 1
    )
    return scores.mean(), np.append(gradient, margin_grads.sum())
