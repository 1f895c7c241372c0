"""Estimate labeler accuracies from their agreement, without ground truth (Dawid and Skene, 1979; Ratner et al., 2016).

Each labeler has its own accuracy when it does not abstain, and labelers are conditionally independent. The class
prior is uniform, so that the many negative candidates cannot outweigh the rare positives.
"""

from __future__ import annotations

import numpy as np

# Prior accuracy of each labeler, and the prior's strength as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 10
# Clip accuracies so a labeler can be uninformative, but its votes are never inverted or treated as certain.
_ACCURACY_RANGE = 0.5, 0.99
_TOLERANCE = 1e-9
_MAX_STEPS = 10_000


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximisation.

    ``votes`` has one row of 1, -1 and 0 (abstain) per distinct vote pattern; ``counts`` holds each pattern's frequency.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    num_votes = counts @ np.abs(votes)
    for _ in range(_MAX_STEPS):
        p_positive = posterior(votes, accuracies)
        num_correct = (counts * p_positive) @ (votes > 0) + (
            counts * (1 - p_positive)
        ) @ (votes < 0)
        prev_accuracies = accuracies
        accuracies = np.clip(
            (num_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (num_votes + _PRIOR_VOTES),
            *_ACCURACY_RANGE,
        )
        if np.abs(accuracies - prev_accuracies).max() < _TOLERANCE:
            break
    return accuracies


def posterior(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the probability of the positive class for each row of votes."""
    return sigmoid((votes * log_odds(accuracies)).sum(axis=1))


def log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
