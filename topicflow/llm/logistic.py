"""Logistic regression on small dense feature tables, for calibration and few-feature models."""

from __future__ import annotations

import numpy as np


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, ridge: float = 1e-2) -> np.ndarray:
    """Coefficients by Newton's method with a small ridge penalty."""
    weight = np.ones(len(y)) if weight is None else weight
    b = np.zeros(x.shape[1])
    for _ in range(30):
        p = sigmoid(x @ b)
        slope = x.T @ (weight * (y - p)) - ridge * b
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(b))
        step = np.linalg.solve(curve, slope)
        b += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return b
