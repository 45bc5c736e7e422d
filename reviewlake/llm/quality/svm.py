"""Fit a naive Bayes SVM (NBSVM) on a bounded set of examples (Wang and Manning, 2012)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_SMOOTHING = 1.0
# The log-count ratio of a rarer n-gram mostly leaks the label of the example being fitted.
_MIN_EXAMPLES_PER_FEATURE = 3
_CALIBRATION_FOLDS = 3
_TOLERANCE = 0.1


class Example(NamedTuple):
    """A training example: one text's distinct feature indices, their values, and its label."""

    features: np.ndarray
    values: np.ndarray
    is_good: bool


def fit_log_odds(
    examples: Sequence[Example], feature_count: int, penalty: float
) -> tuple[np.ndarray, float]:
    """Return weights and a bias whose linear score is the log-odds of label 1. Both classes must be present.

    SVM margins are calibrated to log-odds by Platt scaling on out-of-fold predictions (Platt, 1999).
    """
    examples = sorted(examples, key=lambda example: example.is_good)
    margins = np.empty(len(examples))
    for fold in range(_CALIBRATION_FOLDS):
        train_examples = [
            example
            for i, example in enumerate(examples)
            if i % _CALIBRATION_FOLDS != fold
        ]
        weights, bias = fit_nbsvm(train_examples, feature_count, penalty)
        held_out = slice(fold, None, _CALIBRATION_FOLDS)
        margins[held_out] = [
            weights[features] @ values + bias
            for features, values, _ in examples[held_out]
        ]
    slope, intercept = _fit_platt_scaling(
        margins, np.array([example.is_good for example in examples])
    )
    weights, bias = fit_nbsvm(examples, feature_count, penalty)
    return (slope * weights).astype(np.float32), float(slope * bias + intercept)


def fit_nbsvm(
    examples: Sequence[Example], feature_count: int, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit a hinge-loss SVM on features scaled by their log-count ratios. The returned weights include the scaling."""
    ratios = log_count_ratios(examples, feature_count)
    scaled = [
        example._replace(values=example.values * ratios[example.features])
        for example in examples
    ]
    weights, bias = dual_coordinate_descent(scaled, feature_count, penalty)
    return weights * ratios, bias


def log_count_ratios(examples: Sequence[Example], feature_count: int) -> np.ndarray:
    """Return the log ratio of each feature's smoothed relative frequency in good versus bad examples."""
    counts = np.zeros((2, feature_count), np.float32)
    for features, _, is_good in examples:
        counts[int(is_good)][features] += 1
    is_frequent = counts.sum(axis=0) >= min(
        _MIN_EXAMPLES_PER_FEATURE, len(examples) // 2
    )
    smoothed = counts[:, is_frequent] + _SMOOTHING
    bad_freqs, good_freqs = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(feature_count, np.float32)
    ratios[is_frequent] = np.log(good_freqs / bad_freqs)
    return ratios


def dual_coordinate_descent(
    examples: Sequence[Example],
    feature_count: int,
    penalty: float,
    tolerance: float = _TOLERANCE,
) -> tuple[np.ndarray, float]:
    """Minimise (|w|^2 + bias^2) / 2 + penalty * hinge losses, one dual variable at a time (Hsieh et al., 2008).

    Stops after an epoch in which no projected gradient exceeds `tolerance`.
    """
    weights = np.zeros(feature_count, np.float32)
    bias = 0.0
    alphas = [0.0] * len(examples)
    hessian_diagonal = [float(values @ values) + 1 for _, values, _ in examples]
    rng = np.random.default_rng(0)
    max_gradient = np.inf
    while max_gradient > tolerance:
        max_gradient = 0.0
        for i in rng.permutation(len(examples)):
            features, values, is_good = examples[i]
            sign = 1 if is_good else -1
            gradient = sign * (float(weights.take(features) @ values) + bias) - 1
            new_alpha = min(
                max(alphas[i] - gradient / hessian_diagonal[i], 0.0), penalty
            )
            if step := sign * (new_alpha - alphas[i]):
                alphas[i] = new_alpha
                weights[features] += step * values
                bias += step
                max_gradient = max(max_gradient, abs(gradient))
    return weights, bias


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_platt_scaling(margins: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit a slope and intercept to smoothed labels. The slope is kept positive to preserve the margins' ranking."""
    good_count = is_good.sum()
    bad_count = (~is_good).sum()
    targets = np.where(
        is_good, (good_count + 1) / (good_count + 2), 1 / (bad_count + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    # The Hessian of the loss is bounded by a quarter of the Gram matrix, so these steps never overshoot.
    preconditioner = 4 * np.linalg.pinv(inputs.T @ inputs)
    coefficients, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-5:
        step = preconditioner @ (inputs.T @ (targets - sigmoid(inputs @ coefficients)))
        coefficients += step
    return (coefficients[0], coefficients[1]) if coefficients[0] > 0 else (1.0, 0.0)
