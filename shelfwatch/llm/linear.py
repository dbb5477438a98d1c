"""Logistic regression on a sample that fits into memory."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LinearModel:
    """A set of binary linear classifiers, each with one weight column and one bias."""

    weights: np.ndarray
    bias: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds, with one row per example and one column per classifier."""
        return features @ self.weights + self.bias


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflowing on extreme values."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimize a convex function using L-BFGS with a backtracking line search.

    ``objective`` must return the function's value and gradient.
    """
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(steps):
        direction, alphas = -gradient, []
        for update, grad_delta in reversed(history):
            alphas.append(np.vdot(update, direction) / np.vdot(update, grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            direction = (
                direction
                * np.vdot(*history[-1])
                / np.vdot(history[-1][1], history[-1][1])
            )
        for update, grad_delta in history:
            direction = direction + update * (
                alphas.pop()
                - np.vdot(grad_delta, direction) / np.vdot(update, grad_delta)
            )

        for step_size in 0.25 ** np.arange(12):
            update = step_size * direction
            new_loss, new_gradient = objective(params + update)
            if new_loss <= loss + 1e-4 * np.vdot(gradient, update):
                break
        if (
            loss - new_loss <= 1e-5 * loss
            or np.vdot(update, new_gradient - gradient) <= 0
        ):
            break
        history.append((update, new_gradient - gradient))
        params = params + update
        loss = new_loss
        gradient = new_gradient
    return params


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float, steps: int = 60
) -> LinearModel:
    """Fit one classifier per column of ``targets`` (values in [0, 1]), with an L2 ``penalty`` on the summed loss."""
    feature_means = features.mean(axis=0, dtype=np.float32)
    centred = np.subtract(features, feature_means, dtype=np.float32)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        log_odds = centred @ weights.astype(np.float32) + params[-1]
        errors = (sigmoid(log_odds) - targets).astype(np.float32)
        loss = np.sum(
            np.logaddexp(0, log_odds) - targets * log_odds
        ) + penalty / 2 * np.vdot(weights, weights)
        return loss, np.vstack(
            [(errors.T @ centred).T + penalty * weights, errors.sum(axis=0)]
        )

    solution = _minimize_lbfgs(
        objective, np.zeros((features.shape[1] + 1, targets.shape[1])), steps
    ).astype(np.float32)
    return LinearModel(solution[:-1], solution[-1] - feature_means @ solution[:-1])
