"""Sparse logistic regression, and Platt scaling to calibrate any classifier's margins."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SparseRow = tuple[np.ndarray, np.ndarray]

_FOLDS = 4
_MIN_STEPS = 10_000
_MIN_EPOCHS = 4
_STEP_SIZE = 4.0
_NEWTON_STEPS = 50


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing mapping from margins to probabilities."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> Calibration:
        """Fit the calibration on held-out margins (Platt, 1999).

        Targets are smoothed, so separable margins do not give probabilities of 0 or 1.
        Uninformative margins fall back to the smoothed base rate, which is 0.5 for empty input.
        """
        num_pos, num_neg = labels.sum(), (~labels).sum()
        base_rate = cls(0.0, float(np.log((num_pos + 1) / (num_neg + 1))))
        if not num_pos or not num_neg:
            return base_rate
        targets = np.where(labels, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
        inputs = np.column_stack([margins, np.ones(len(margins))])

        def log_loss(params: np.ndarray) -> float:
            return (
                np.logaddexp(0, inputs @ params) - targets * (inputs @ params)
            ).sum()

        params = np.array([0.0, base_rate.intercept])
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(inputs @ params)
            hessian = (inputs.T * (probs * (1 - probs))) @ inputs + 1e-6 * np.eye(2)
            step = np.linalg.solve(hessian, inputs.T @ (probs - targets))
            params = min(
                (params - step * scale for scale in (1, 0.5, 0.1, 0.01, 0)),
                key=log_loss,
            )
        return cls(*params.tolist()) if params[0] > 0 else base_rate

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins.astype(np.float64) + self.intercept)


def fit_calibrated(
    rows: list[SparseRow], labels: np.ndarray, num_features: int
) -> tuple[np.ndarray, Calibration]:
    """Fit weights and a calibration on unit-norm sparse rows, given as (columns, values).

    One model is trained per fold. The returned weights are their mean, and the calibration is
    fitted on the out-of-fold margins.
    """
    folds = np.arange(len(rows)) % _FOLDS
    mean_weights = np.zeros(num_features, np.float32)
    margins = np.zeros(len(rows))
    for fold in range(_FOLDS):
        weights = _fit_sgd(rows, labels, np.flatnonzero(folds != fold), num_features)
        mean_weights += weights / _FOLDS
        for row in np.flatnonzero(folds == fold):
            margins[row] = weights[rows[row][0]] @ rows[row][1]
    return mean_weights, Calibration.fit(margins, labels)


def _fit_sgd(
    rows: list[SparseRow], labels: np.ndarray, train_idx: np.ndarray, num_features: int
) -> np.ndarray:
    """Minimize logistic loss by SGD, with a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(0)
    epochs = max(_MIN_EPOCHS, _MIN_STEPS // max(len(train_idx), 100))
    order = np.concatenate([rng.permutation(train_idx) for _ in range(epochs)])
    weights = np.zeros(num_features, np.float32)
    for row, learning_rate in zip(
        order, np.linspace(_STEP_SIZE, 0, len(order)), strict=True
    ):
        columns, values = rows[row]
        active_weights = weights.take(columns)
        error = float(labels[row] - sigmoid(active_weights @ values))
        weights.put(columns, active_weights + float(learning_rate * error) * values)
    return weights
