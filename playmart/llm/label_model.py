"""Estimate labeller accuracies from their agreement alone, without ground-truth labels.

Every document has a latent class, good or bad, and each labeller has a per-class accuracy. Both are
estimated by expectation-maximisation (Dawid and Skene, 1979). Abstentions are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1

# Pseudo-counts of correct and incorrect votes per labeller. They assume better-than-chance
# accuracy, which prevents label switching, and keep the estimates well defined for an empty class.
_PRIOR_RIGHT, _PRIOR_WRONG = 3.0, 1.0
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 100_000


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each labeller's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit to the distinct rows of `votes` (one column per labeller), weighted by `counts`.

        A defect usually triggers only some heuristics, so the initial estimate penalises a document
        for every negative vote, regardless of how many are positive.
        """
        posteriors = 0.25 ** (votes == BAD).sum(axis=1)
        for _ in range(_MAX_ITERATIONS):
            model = cls(
                float((counts @ posteriors + 1) / (counts.sum() + 2)),
                _estimate_accuracy(votes, GOOD, counts * posteriors),
                _estimate_accuracy(votes, BAD, counts * (1 - posteriors)),
            )
            previous = posteriors
            posteriors = model.posterior(votes)
            if np.abs(posteriors - previous).max(initial=0) < _TOLERANCE:
                return model
        raise RuntimeError(
            f"the label model did not converge in {_MAX_ITERATIONS} iterations"
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each row of `votes`."""
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        prior = np.log(self.good_share / (1 - self.good_share))
        return logistic(
            prior + (votes == GOOD) @ good_weights + (votes == BAD) @ bad_weights
        )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds, including infinite values, to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _estimate_accuracy(
    votes: np.ndarray, label: int, class_counts: np.ndarray
) -> np.ndarray:
    n_correct = class_counts @ (votes == label)
    n_votes = class_counts @ (votes != ABSTAIN)
    return (n_correct + _PRIOR_RIGHT) / (n_votes + _PRIOR_RIGHT + _PRIOR_WRONG)
