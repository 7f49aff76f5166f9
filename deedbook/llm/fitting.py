"""Optimisation and calibration routines shared by the small models."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def log_loss(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the summed binary cross-entropy and its gradient with respect to the logits."""
    return (
        float((np.logaddexp(0, logits) - targets * logits).sum()),
        sigmoid(logits) - targets,
    )


def fit_calibration(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling weights that map each row's scores to a probability. The last weight is the intercept.

    Targets are smoothed with one pseudo-count per class to avoid overconfidence on small or perfectly separable
    datasets. With no examples, every probability is 0.5.
    """
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.column_stack([features, np.ones(len(labels))])

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, logit_grad = log_loss(design_matrix @ weights, targets)
        return loss, design_matrix.T @ logit_grad

    return minimize(objective, design_matrix.shape[1], ridge=1e-3, steps=200)


def apply_calibration(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return sigmoid((features * weights[:-1]).sum(axis=1) + weights[-1])


def minimize(
    objective: Objective, n_params: int, ridge: float, steps: int
) -> np.ndarray:
    """Minimise a convex loss plus the L2 penalty ``ridge / 2 * ||weights||^2`` with L-BFGS, starting from zero."""

    def regularized_objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        data_loss, data_grad = objective(params)
        return data_loss + ridge / 2 * _dot(params, params), data_grad + ridge * params

    weights = np.zeros(n_params)
    loss, gradient = regularized_objective(weights)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=6)
    for _ in range(steps):
        update = _descent_direction(gradient, history)
        if -_dot(gradient, update) <= 1e-7 * (1 + loss):
            break
        while (trial := regularized_objective(weights + update))[
            0
        ] > loss + 1e-4 * _dot(gradient, update):
            update /= 2
        grad_diff = trial[1] - gradient
        if (curvature := _dot(update, grad_diff)) > 0:
            history.append((update, grad_diff, curvature))
        weights, (loss, gradient) = weights + update, trial
    return weights


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the quasi-Newton step from past updates and gradient differences (L-BFGS two-loop recursion)."""
    if not history:
        return -gradient / max(1.0, np.sqrt(_dot(gradient, gradient)))
    direction, alphas = -gradient, []
    for update, grad_diff, curvature in reversed(history):
        alphas.append(_dot(update, direction) / curvature)
        direction -= alphas[-1] * grad_diff
    _, grad_diff, curvature = history[-1]
    direction *= curvature / _dot(grad_diff, grad_diff)
    for update, grad_diff, curvature in history:
        direction += (alphas.pop() - _dot(grad_diff, direction) / curvature) * update
    return direction


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Return the dot product. Unlike ``a @ b``, this is single-threaded, so results do not depend on the core count."""
    return float(np.einsum("i,i", a, b))
