"""Minimize smooth loss functions for small models trained on in-memory samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 10
_MIN_STEP_SIZE = 1e-10
_SUFFICIENT_DECREASE = 1e-4
_TOLERANCE = 1e-7


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    prior: np.ndarray,
    l2_strength: float,
    max_iterations: int = 100,
) -> np.ndarray:
    """Run L-BFGS on a loss and its gradient, with L2 regularization toward ``prior``."""

    def regularized_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = loss_fn(params)
        deviation = params - prior
        return (
            loss + l2_strength * np.vdot(deviation, deviation) / 2,
            gradient + l2_strength * deviation,
        )

    params, history = prior.astype(float), deque(maxlen=_HISTORY_SIZE)
    loss, gradient = regularized_loss(params)
    for _ in range(max_iterations):
        direction = _compute_search_direction(gradient, history)
        step = 1.0
        armijo_slope = _SUFFICIENT_DECREASE * np.vdot(gradient, direction)
        while (trial := regularized_loss(params + step * direction))[
            0
        ] > loss + step * armijo_slope:
            if (step := step / 2) < _MIN_STEP_SIZE:
                return params
        params = params + step * direction
        if loss - trial[0] <= _TOLERANCE * max(1.0, loss):
            break
        history.append((step * direction, trial[1] - gradient))
        loss, gradient = trial
    return params


def _compute_search_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion to the recent parameter and gradient deltas."""
    if not history:
        return -gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = -gradient, []
    for param_delta, grad_delta in reversed(history):
        alphas.append(
            np.vdot(param_delta, direction) / np.vdot(param_delta, grad_delta)
        )
        direction = direction - alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    direction = (
        direction * np.vdot(param_delta, grad_delta) / np.vdot(grad_delta, grad_delta)
    )
    for param_delta, grad_delta in history:
        correction = alphas.pop() - np.vdot(grad_delta, direction) / np.vdot(
            param_delta, grad_delta
        )
        direction = direction + correction * param_delta
    return direction
