"""Probability calibration for raw classifier margins."""

from typing import NamedTuple

import numpy as np

NEWTON_STEPS = 50


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class Calibration(NamedTuple):
    slope: float
    intercept: float

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.intercept)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit Platt scaling to held-out margins. With empty input, the result always predicts 0.5.

    Label smoothing keeps the coefficients finite when the classes are perfectly separable.
    """
    if not len(margins):
        return Calibration(0.0, 0.0)
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    mean = margins.mean()
    std = max(margins.std(), 1e-6)
    design_matrix = np.column_stack([(margins - mean) / std, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(design_matrix @ weights)
        hessian = (
            design_matrix.T * probs * (1 - probs)
        ) @ design_matrix + 1e-6 * np.eye(2)
        weights += np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
    slope = weights[0] / std
    return Calibration(float(slope), float(weights[1] - slope * mean))
