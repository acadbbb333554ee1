"""Small logistic fits on one machine, over a bounded sample of rows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class Calibration(NamedTuple):
    """Turns columns of measurements into the chance of label 1."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def chance(self, rows: np.ndarray) -> np.ndarray:
        return sigmoid((rows - self.centre) / self.scale @ self.weights[:-1] + self.weights[-1])


def calibrate(rows: np.ndarray, label: np.ndarray, counts: np.ndarray, ridge: float = 0.01) -> Calibration:
    """Newton's method with a ridge; without rows of both labels, the share of label 1 for every row.

    Each row counts as often as ``counts`` says, so that a sample with other shares of the labels gives the same chances.
    """
    columns = rows.shape[1]
    centre = rows.mean(0) if len(rows) else np.zeros(columns)
    scale = rows.std(0) + 1e-9 if len(rows) else np.ones(columns)
    weights = np.zeros(columns + 1)
    if len(set(label.tolist())) < 2:
        weights[-1] = np.log((counts @ label + 1) / (counts @ (1 - label) + 1))
        return Calibration(centre, scale, weights)
    x = np.c_[(rows - centre) / scale, np.ones(len(rows))]
    for _ in range(30):
        p = sigmoid(x @ weights)
        curve = x.T @ (x * (counts * p * (1 - p))[:, None]) + ridge * np.eye(columns + 1)
        weights = weights - np.linalg.solve(curve, x.T @ (counts * (p - label)) + ridge * weights)
    return Calibration(centre, scale, weights)
