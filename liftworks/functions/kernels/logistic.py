"""Newton steps for ridge logistic regression, using a pre-aggregated gradient and Hessian."""

import numpy as np

_TOLERANCE = 1e-10


def newton_step(
    rows: np.ndarray,
    columns: np.ndarray,
    curvature: np.ndarray,
    ridge: np.ndarray,
    slope: np.ndarray,
) -> np.ndarray:
    """Solve ``(curvature + diag(ridge)) @ step = slope`` by preconditioned conjugate gradients.

    ``rows``, ``columns`` and ``curvature`` hold the Hessian in sparse COO format, so memory use
    is linear in the number of non-zero entries.
    """
    diagonal = np.bincount(rows, curvature * (rows == columns)) + ridge
    step = np.zeros(len(slope))
    residual = slope.copy()
    direction = residual / diagonal
    error = initial_error = residual @ direction
    while error > initial_error * _TOLERANCE**2:
        hessian_product = (
            np.bincount(rows, curvature * direction[columns]) + ridge * direction
        )
        step_size = error / (direction @ hessian_product)
        step += step_size * direction
        residual -= step_size * hessian_product
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / previous_error * direction
    return step


def damped_step_size(max_logit_change: float) -> float:
    """Return a step size guaranteed to reduce the loss, provided the full step changes no logit
    by more than ``max_logit_change`` (Sun and Tran-Dinh, 2019)."""
    return np.log1p(max_logit_change) / max_logit_change if max_logit_change else 1.0
