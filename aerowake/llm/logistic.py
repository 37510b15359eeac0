"""Ridge logistic regression and Platt calibration, for samples that fit in memory."""

from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 50
_TOLERANCE = 1e-3
_WEAK_RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """A linear function of the features that gives the log odds of the positive class."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_calibrated(
    features: np.ndarray, labels: np.ndarray, calibration_size: int, ridge: float
) -> tuple[LinearModel, np.ndarray]:
    """Return a calibrated classifier and the leave-one-out log odds of the calibration rows.

    All rows are used for training, but only the first ``calibration_size`` for calibration. Their
    leave-one-out predictions are approximated from the Hessian, so no holdout set is needed.
    """
    base_model = _fit_logistic(features, labels, ridge)
    design = _add_intercept(features)
    logits = base_model.log_odds(features)
    probs = sigmoid(logits)
    leverage = ((design @ _inverse_hessian(design, probs, ridge)) * design).sum(axis=1)
    loo_correction = leverage * (probs - labels) / (1 - leverage * probs * (1 - probs))
    loo_logits = (logits + loo_correction)[:calibration_size, None]
    calibrator = calibrate(loo_logits, labels[:calibration_size])
    slope = calibrator.weights[0]
    return LinearModel(
        slope * base_model.weights, slope * base_model.bias + calibrator.bias
    ), calibrator.log_odds(loo_logits)


def calibrate(scores: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Fit Platt scaling from score columns to log odds, ignoring negatively weighted columns."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    smoothed_labels = np.where(
        labels > 0, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    has_positive_weight = (
        _fit_logistic(scores, smoothed_labels, _WEAK_RIDGE_PENALTY).weights > 0
    )
    return _fit_logistic(
        scores * has_positive_weight, smoothed_labels, _WEAK_RIDGE_PENALTY
    )


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, ridge: float
) -> LinearModel:
    """Fit ridge logistic regression using Newton's method with backtracking line search."""
    design = _add_intercept(features)
    penalties = _ridge_penalties(design, ridge)

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + penalties @ weights**2 / 2

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (probs - targets) + penalties * weights
        step = _inverse_hessian(design, probs, ridge) @ gradient
        if gradient @ step < _TOLERANCE:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return LinearModel(weights[:-1], float(weights[-1]))


def _add_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def _ridge_penalties(design: np.ndarray, ridge: float) -> np.ndarray:
    return np.append(np.full(design.shape[1] - 1, ridge), _WEAK_RIDGE_PENALTY)


def _inverse_hessian(design: np.ndarray, probs: np.ndarray, ridge: float) -> np.ndarray:
    """Invert the Hessian by eigendecomposition.

    This avoids OpenBLAS's threaded LU solver, which can hang in a process that has forked.
    """
    weighted_design = design * np.sqrt(probs * (1 - probs))[:, None]
    hessian = weighted_design.T @ weighted_design + np.diag(
        _ridge_penalties(design, ridge)
    )
    return np.linalg.pinv(hessian, hermitian=True)
