"""Penalised logistic regression on a small table of weighted rows."""

import numpy as np

_MAX_ITERATIONS = 1000


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    lasso: float = 0.0,
    ridge: float = 0.0,
) -> tuple[float, np.ndarray]:
    """Minimise mean log loss by accelerated proximal gradient descent and return (intercept, weights).

    Row `i` represents `counts[i]` samples, of which the fraction `targets[i]` is positive.
    The intercept is not penalised.
    """
    sample_weights = counts / counts.sum()
    means = sample_weights @ features
    design = np.column_stack([np.ones(len(features)), features - means])
    penalty_mask = np.arange(design.shape[1]) > 0
    step_size = 1 / (
        np.linalg.eigvalsh(design.T * sample_weights @ design)[-1] / 4 + ridge
    )
    weights = lookahead = np.zeros(design.shape[1])
    for n in range(_MAX_ITERATIONS):
        residuals = sample_weights * (sigmoid(design @ lookahead) - targets)
        updated = lookahead - step_size * (
            residuals @ design + ridge * penalty_mask * lookahead
        )
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * lasso * penalty_mask, 0
        )
        weights, lookahead = thresholded, thresholded + n / (n + 3) * (
            thresholded - weights
        )
    return float(weights[0] - means @ weights[1:]), weights[1:]
