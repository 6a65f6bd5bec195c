"""Weak supervision label model that estimates rule accuracies from their agreement alone.

Each document has a latent label, good or bad. Each rule votes with its own accuracy, conditionally
independent of the other rules, and abstentions carry no information (Dawid and Skene 1979, Ratner
et al. 2016). Documents with the same votes are indistinguishable to the model, so it is fitted on
the count of each vote pattern.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

GOOD, ABSTAIN, BAD = 1, 0, -1

# Prior accuracy of each rule, and the strength of that prior as a pseudo-count of votes.
_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 10

_TOLERANCE = 1e-8


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


@dataclass(frozen=True)
class LabelModel:
    """Model parameters: the proportion of good documents and the accuracy of each rule."""

    good_share: float
    accuracies: tuple[float, ...]

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
    ) -> "LabelModel":
        """Run expectation-maximisation until the parameters converge."""
        model = cls(_PRIOR_ACCURACY, (_PRIOR_ACCURACY,) * n_rules)
        while True:
            previous, model = model, model._improved(pattern_counts)
            old_params, new_params = (
                (m.good_share, *m.accuracies) for m in (previous, model)
            )
            if math.dist(old_params, new_params) < _TOLERANCE:
                return model

    @property
    def bias(self) -> float:
        return _log_odds(self.good_share)

    @property
    def weights(self) -> list[float]:
        """The contribution of each rule's vote to the log odds that a document is good."""
        return list(map(_log_odds, self.accuracies))

    def _improved(self, pattern_counts: Mapping[Sequence[int], int]) -> "LabelModel":
        bias, weights = self.bias, self.weights
        n_good = _PRIOR_ACCURACY * _PRIOR_VOTES
        n_total = _PRIOR_VOTES
        n_correct = [n_good] * len(weights)
        n_votes = [n_total] * len(weights)
        for votes, count in sorted(pattern_counts.items()):
            p_good = (1 + math.tanh((bias + math.sumprod(weights, votes)) / 2)) / 2
            n_good = n_good + count * p_good
            n_total = n_total + count
            for rule, vote in enumerate(votes):
                if vote != ABSTAIN:
                    n_correct[rule] += count * (p_good if vote == GOOD else 1 - p_good)
                    n_votes[rule] += count
        # Floor accuracy at 0.5: a rule may be uninformative, but its votes are never inverted.
        return LabelModel(
            n_good / n_total, tuple(max(c / n, 0.5) for c, n in zip(n_correct, n_votes))
        )
