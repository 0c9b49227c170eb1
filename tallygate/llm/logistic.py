"""Logistic regression fitted with Newton's method on a bounded-size sample."""

from dataclasses import dataclass

import numpy as np

Examples = tuple[np.ndarray, np.ndarray]

L2_PENALTY = 0.02

_CALIBRATION_PENALTY = 1.0
_MAX_STEPS, _TOLERANCE = 50, 1e-4


@dataclass(frozen=True)
class LogisticModel:
    weights: np.ndarray
    intercept: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.intercept


def fit_calibrated(
    train_set: Examples, sample_weights: np.ndarray, calibration_set: Examples
) -> LogisticModel:
    """Fit a model on ``train_set``, then calibrate it on ``calibration_set`` with Platt scaling.

    Calibration is regularized, so a smaller calibration set changes the model less.
    """
    model = _fit_logistic(*train_set, sample_weights, L2_PENALTY)
    features, labels = calibration_set
    logits = model.log_odds(features)
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    correction = _fit_logistic(
        logits[:, None], targets, np.ones(len(logits)), _CALIBRATION_PENALTY, logits
    )
    scale = 1 + correction.weights[0]
    return LogisticModel(
        scale * model.weights, scale * model.intercept + correction.intercept
    )


def _fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
    offsets: np.ndarray | float = 0.0,
) -> LogisticModel:
    design = np.hstack([features, np.ones((len(features), 1))])

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights + offsets
        log_loss = sample_weights @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + penalty * weights @ weights / 2

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        probabilities = (1 + np.tanh((design @ weights + offsets) / 2)) / 2
        gradient = (
            design.T @ (sample_weights * (probabilities - targets)) + penalty * weights
        )
        weighted_design = (
            design
            * np.sqrt(sample_weights * probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + penalty * np.eye(len(weights)),
            gradient,
        )
        if gradient @ step < _TOLERANCE:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return LogisticModel(weights[:-1], weights[-1])
