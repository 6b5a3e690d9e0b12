"""Estimate labeler reliability without ground-truth labels (Dawid and Skene, 1979)."""

import numpy as np

from callyield.llm.logistic import sigmoid

# Prior labeler accuracy, and the strength of that prior as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.85, 20
_EM_ITERATIONS = 200


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate the log-odds that each labeler's vote is correct, using expectation-maximisation.

    Each row of `votes` holds 1, -1 or 0 (abstain) per labeler, and `counts` gives its frequency.
    Labeler errors are assumed to be independent, so agreement rates are the only evidence. A
    labeler that is no better than chance gets a weight of 0 and is ignored.
    """
    accuracy = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(_EM_ITERATIONS):
        p_positive = sigmoid(votes @ np.log(accuracy / (1 - accuracy)))[:, None]
        n_correct = counts @ ((votes > 0) * p_positive + (votes < 0) * (1 - p_positive))
        n_votes = counts @ (votes != 0)
        accuracy = np.maximum(
            (n_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (n_votes + _PRIOR_VOTES), 0.5
        )
    return np.log(accuracy / (1 - accuracy))
