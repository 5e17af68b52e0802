"""A weak-supervision label model for noisy rules (Dawid and Skene, 1979; Ratner et al., 2016).

Votes are combined without ground-truth labels. A vote is 1 for good, -1 for bad and 0 to abstain.
The model assumes that each rule has its own accuracy, that rules are conditionally independent,
and that abstentions carry no information.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Each rule has a prior of 8 correct votes in 10. This breaks the symmetry between good and bad, and
# prevents a spurious split when the corpus is small or has only good documents.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 100_000


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters: the proportion of good documents and each rule's accuracy."""

    good_share: float
    accuracies: tuple[float, ...]

    def posterior(self, votes: Sequence[Column]) -> Column:
        """Return the probability that a document is good, given its votes."""
        weighted_votes = (
            vote * float(_log_odds(accuracy))
            for vote, accuracy in zip(votes, self.accuracies)
        )
        return 1 / (
            1 + F.exp(-sum(weighted_votes, F.lit(float(_log_odds(self.good_share)))))
        )


def fit(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit by expectation-maximisation over distinct rows of ``votes``, weighted by ``counts``."""
    params = np.append(0.5, np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES))
    votes_cast = counts @ np.abs(votes)
    for _ in range(_MAX_ITERATIONS):
        logits = _log_odds(params[0]) + votes @ _log_odds(params[1:])
        expected_good = counts / (1 + np.exp(-logits))
        expected_correct = expected_good @ (votes > 0) + (counts - expected_good) @ (
            votes < 0
        )
        accuracies = np.maximum(
            (expected_correct + _PRIOR_RIGHT) / (votes_cast + _PRIOR_VOTES), 0.5
        )
        prev_params = params
        params = np.append((expected_good.sum() + 1) / (counts.sum() + 2), accuracies)
        if np.abs(params - prev_params).max() < _TOLERANCE:
            return LabelModel(float(params[0]), tuple(accuracies.tolist()))
    raise ArithmeticError("the accuracies of the rules did not settle")


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
