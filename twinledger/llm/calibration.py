"""Probability calibration for raw classifier scores."""

from __future__ import annotations

import numpy as np

_NEWTON_STEPS = 50


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_platt_scaling(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a sigmoid to held-out scores and labels, and return its slope and intercept.

    ``counts`` is the number of rows each entry represents. As in Platt (1999), targets are smoothed
    away from 0 and 1 with a pseudocount of one, so the fit stays finite when the classes are
    perfectly separable or one is missing.
    """
    positives = (labels != 0) @ counts
    negatives = (labels == 0) @ counts
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([scores, np.ones(len(scores))])
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(inputs @ coefs)
        hessian = inputs.T * (counts * probs * (1 - probs)) @ inputs + 1e-3 * np.eye(2)
        coefs += np.linalg.solve(hessian, inputs.T @ (counts * (targets - probs))) / 2
    return float(coefs[0]), float(coefs[1])
