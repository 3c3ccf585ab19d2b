"""Weak supervision: learning without ground truth from noisy labelers that often abstain.

The label model is fitted on the distinct vote patterns and their counts. Spark aggregates that
table from the full corpus, and its size depends only on the labelers.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Priors for the vote rates and class balance, and their strength as a pseudo-count.
_VOTES_WHEN_RIGHT = 0.4
_VOTES_WHEN_WRONG = 0.02
_POSITIVE_SHARE = 0.25
_PRIOR_EXAMPLES = 20
_EM_STEPS, _DESCENT_STEPS = 200, 200
_RIDGE, _MOMENTUM = 1.0, 0.9


class LabelModel(NamedTuple):
    """Each labeler's vote rates when correct and when incorrect, and each pattern's soft label."""

    when_right: np.ndarray
    when_wrong: np.ndarray
    positive: np.ndarray

    @property
    def reliabilities(self) -> np.ndarray:
        """The precision of each labeler, assuming balanced classes."""
        return self.when_right / (self.when_right + self.when_wrong)


def fit_label_model(
    votes: np.ndarray,
    is_positive_labeler: np.ndarray,
    groups: np.ndarray,
    counts: np.ndarray,
) -> LabelModel:
    """Estimate labeler reliabilities from their agreement, using expectation-maximisation.

    Assumes that labelers are conditionally independent given the true label, and that none is
    worse than chance.

    Args:
        votes: Pattern-by-labeler matrix: 1 for a vote, 0 for an abstention, NaN if not applicable.
        is_positive_labeler: Whether each labeler votes for the positive or the negative class.
        groups: Group index of each pattern. Each group has its own class prior.
        counts: Number of examples with each pattern.
    """
    voted, abstained = votes == 1, votes == 0
    correct_rate = np.full(len(is_positive_labeler), _VOTES_WHEN_RIGHT)
    incorrect_rate = np.full(len(is_positive_labeler), _VOTES_WHEN_WRONG)
    class_priors = np.full(groups.max(initial=0) + 1, _POSITIVE_SHARE)

    def estimate_vote_rate(weights: np.ndarray, prior_rate: float) -> np.ndarray:
        n_trials = (weights * (voted | abstained)).sum(0) + _PRIOR_EXAMPLES
        return ((weights * voted).sum(0) + prior_rate * _PRIOR_EXAMPLES) / n_trials

    for _ in range(_EM_STEPS):
        signs = np.where(is_positive_labeler, 1, -1)
        log_likelihood_ratio = voted @ (signs * np.log(correct_rate / incorrect_rate))
        log_likelihood_ratio += abstained @ (
            signs * np.log((1 - correct_rate) / (1 - incorrect_rate))
        )
        p_positive = sigmoid(
            np.log(class_priors / (1 - class_priors))[groups] + log_likelihood_ratio
        )

        p_correct = np.where(
            is_positive_labeler, p_positive[:, None], 1 - p_positive[:, None]
        )
        correct_rate = estimate_vote_rate(
            counts[:, None] * p_correct, _VOTES_WHEN_RIGHT
        )
        incorrect_rate = estimate_vote_rate(
            counts[:, None] * (1 - p_correct), _VOTES_WHEN_WRONG
        )
        incorrect_rate = np.minimum(incorrect_rate, correct_rate)
        class_priors = (
            np.bincount(groups, counts * p_positive, len(class_priors))
            + _POSITIVE_SHARE * _PRIOR_EXAMPLES
        ) / (np.bincount(groups, counts, len(class_priors)) + _PRIOR_EXAMPLES)
    return LabelModel(correct_rate, incorrect_rate, p_positive)


def fit_logistic(
    pairs: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    n_features: int,
    intercept: float = 0.0,
) -> np.ndarray:
    """Fit a logistic regression on soft targets and return its weights. Unseen features get 0.

    Args:
        pairs: Sparse binary features as rows of (example index, feature index).
        counts: Sample weight of each example.
        intercept: Fixed prior log-odds.
    """
    examples, features = pairs.T
    # Scale steps by an upper bound on the curvature so that they cannot overshoot.
    weighted_nnz = counts * np.bincount(examples, minlength=len(targets))
    curvature = np.bincount(features, weighted_nnz[examples] / 4, n_features) + _RIDGE
    weights, step = np.zeros((2, n_features))
    for _ in range(_DESCENT_STEPS):
        errors = (
            sigmoid(intercept + np.bincount(examples, weights[features], len(targets)))
            - targets
        )
        gradient = (
            np.bincount(features, (counts * errors)[examples], n_features)
            + _RIDGE * weights
        )
        step = _MOMENTUM * step - gradient / curvature
        weights = weights + step
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
