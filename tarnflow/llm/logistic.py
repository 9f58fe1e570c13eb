"""Logistic regression for the bounded samples that the classifiers are trained on."""

from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 60
LBFGS_HISTORY_SIZE = 10


@dataclass
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format that supports left and right multiplication by a vector."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]
    # Makes NumPy defer ``vector @ self`` to ``__rmatmul__``.
    __array_ufunc__ = None

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


@dataclass(frozen=True)
class LinearModel:
    """A linear model of log-odds."""

    weights: np.ndarray
    intercept: float

    def margin(self, features: np.ndarray | SparseMatrix) -> np.ndarray:
        return features @ self.weights + self.intercept


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def fit_logistic(
    features: np.ndarray | SparseMatrix,
    targets: np.ndarray,
    penalty: float = 1.0,
    offset: np.ndarray | float = 0.0,
) -> LinearModel:
    """Fit soft labels with L-BFGS, minimizing total log loss plus ``penalty`` / 2 times the weights' squared L2 norm.

    ``offset`` is a base margin added to each row. The intercept is regularized just enough to stay finite, so
    a model fitted on empty input predicts probability 0.5.
    """
    penalties = np.append(np.full(features.shape[1], penalty), 0.01)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        margin = features @ params[:-1] + params[-1] + offset
        residuals = sigmoid(margin) - targets
        loss = (
            np.sum(np.logaddexp(0, margin) - targets * margin)
            + penalties @ params**2 / 2
        )
        return (
            loss,
            np.append(residuals @ features, residuals.sum()) + penalties * params,
        )

    params, history = np.zeros(len(penalties)), []
    loss, gradient = loss_and_gradient(params)
    for _ in range(MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        if -(step @ gradient) <= 1e-7 * (1 + loss):
            break
        while (trial := loss_and_gradient(params + step))[0] > loss + 1e-4 * (
            step @ gradient
        ):
            step /= 2
        history = [*history, (step, trial[1] - gradient)][-LBFGS_HISTORY_SIZE:]
        params, (loss, gradient) = params + step, trial
    return LinearModel(params[:-1], float(params[-1]))


def _apply_inverse_hessian(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion over the stored ``(step, gradient difference)`` pairs."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ gradient / (step @ grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    gradient = gradient * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        gradient = gradient + (alpha - grad_diff @ gradient / (step @ grad_diff)) * step
    return gradient
