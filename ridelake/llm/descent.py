"""Minimise a smooth convex loss subject to lower bounds, where each evaluation scans a table.

Uses L-BFGS with the two-metric projection of Bertsekas, "Projected Newton methods for optimization
problems with simple constraints" (1982). The line search evaluates several step sizes per pass.
"""

from collections import deque
from collections.abc import Callable

import numpy as np

_STEP_LENGTHS = np.array([2, 1, 0.4, 0.1, 0.01])
_HISTORY_SIZE = 20
_TOLERANCE = 5e-3
_MAX_PASSES = 1000


def minimise(
    objective: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]],
    initial_point: np.ndarray,
    lower_bounds: np.ndarray,
) -> np.ndarray:
    """Return the point that minimises the loss, or raise ``RuntimeError`` on non-convergence.

    ``objective`` takes one point per row and returns each one's loss, gradient and Hessian diagonal.
    """
    point = initial_point
    step_scale = 1.0
    history = deque(maxlen=_HISTORY_SIZE)
    [loss], [gradient], [hessian_diag] = objective(point[None])
    for _ in range(_MAX_PASSES):
        if np.abs(np.minimum(gradient, point - lower_bounds)).max() < _TOLERANCE:
            return point
        scaled_gradient = gradient / hessian_diag
        is_free = point - scaled_gradient > lower_bounds
        free_history = [(s * is_free, y * is_free) for s, y in history]
        ascent_direction = np.where(
            is_free,
            _lbfgs_direction(gradient * is_free, hessian_diag, free_history),
            scaled_gradient,
        )
        trial_points = np.maximum(
            lower_bounds, point - np.outer(step_scale * _STEP_LENGTHS, ascent_direction)
        )
        losses, gradients, hessian_diags = objective(trial_points)
        best = losses.argmin()
        if losses[best] < loss:
            history.append((trial_points[best] - point, gradients[best] - gradient))
            point = trial_points[best]
            loss = losses[best]
            step_scale = 1.0
            gradient = gradients[best]
            hessian_diag = hessian_diags[best]
        else:
            step_scale *= _STEP_LENGTHS[-1] / 4
    raise RuntimeError(f"The loss reached no minimum in {_MAX_PASSES} passes")


def _lbfgs_direction(
    gradient: np.ndarray,
    hessian_diag: np.ndarray,
    history: list[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion.

    ``history`` holds ``(s, y)`` pairs: the change in position and in gradient at each earlier step.
    """
    history = [(s, y) for s, y in history if s @ y > 1e-12]
    alphas = []
    for s, y in reversed(history):
        alphas.append(s @ gradient / (s @ y))
        gradient = gradient - alphas[-1] * y
    direction = gradient / hessian_diag
    if history:
        s, y = history[-1]
        direction *= s @ y / (y @ (y / hessian_diag))
    for (s, y), alpha in zip(history, reversed(alphas)):
        direction += (alpha - y @ direction / (s @ y)) * s
    return direction
