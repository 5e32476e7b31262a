"""Small linear models, fitted to bounded samples."""

from __future__ import annotations

import numpy as np


def newton(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float, hinge: bool) -> np.ndarray:
    """Weights (the last is the bias) of a squared-hinge machine or a logistic
    regression; ``y`` is 1 or -1."""
    x = np.hstack([x, np.ones((len(x), 1))])
    keep = np.full(x.shape[1], ridge)
    keep[-1] = 1e-6
    w = np.zeros(x.shape[1])

    def loss(w: np.ndarray) -> float:
        m = y * (x @ w)
        return float((weight * (np.maximum(1 - m, 0) ** 2 / 2 if hinge else np.logaddexp(0, -m))).sum() + (keep * w * w).sum() / 2)

    for _ in range(50):
        m = y * (x @ w)
        p = 1 / (1 + np.exp(np.clip(m, -500, 500)))
        slope, bend = (-np.maximum(1 - m, 0), (m < 1) * 1.0) if hinge else (-p, p * (1 - p))
        step = np.linalg.solve((x.T * (weight * bend)) @ x + np.diag(keep), x.T @ (weight * slope * y) + keep * w)
        size, before = 1.0, loss(w)
        while loss(w - size * step) > before and size > 1e-6:
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-6:
            break
    return w


def balanced(y: np.ndarray) -> np.ndarray:
    """Weights that give both labels the same total."""
    return np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)) * len(y)
