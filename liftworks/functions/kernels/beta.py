"""Beta posterior comparisons using numerical integration to avoid sampling noise."""

from collections.abc import Sequence

import numpy as np

_GRID_POINTS = 2048
_GRID_RADIUS_STDDEVS = 14
_BISECTIONS = 52


class Posterior:
    """Beta(1 + conversions, 1 + users - conversions), discretized on a grid around its mean."""

    def __init__(self, users: int, conversions: int):
        mean = (conversions + 1) / (users + 2)
        radius = _GRID_RADIUS_STDDEVS * np.sqrt(mean * (1 - mean) / (users + 3))
        self._edges = np.linspace(
            max(mean - radius, 0), min(mean + radius, 1), _GRID_POINTS + 1
        )
        midpoints = (self._edges[:-1] + self._edges[1:]) / 2
        log_density = conversions * np.log(midpoints) + (
            users - conversions
        ) * np.log1p(-midpoints)
        cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
        self._below_edges = np.concatenate(
            [[0.0], cumulative_mass / cumulative_mass[-1]]
        )
        quantile_levels = (np.arange(_GRID_POINTS) + 0.5) / _GRID_POINTS
        self.equally_likely_rates = np.interp(
            quantile_levels, self._below_edges, self._edges
        )

    def chance_below(self, rates: np.ndarray) -> np.ndarray:
        return np.interp(rates, self._edges, self._below_edges)


def compare_beta_posteriors(
    control: Posterior, treatment: Posterior, level: float
) -> tuple[float, float, float]:
    """Return P(treatment > control) and the central credible interval of treatment - control."""

    def difference_cdf(difference: float) -> float:
        return treatment.chance_below(control.equally_likely_rates + difference).mean()

    def quantile(probability: float) -> float:
        low, high = -1.0, 1.0
        for _ in range(_BISECTIONS):
            mid = (low + high) / 2
            low, high = (mid, high) if difference_cdf(mid) < probability else (low, mid)
        return (low + high) / 2

    return 1 - difference_cdf(0.0), quantile((1 - level) / 2), quantile((1 + level) / 2)


def chances_of_being_best(arms: Sequence[Posterior]) -> np.ndarray:
    """Return each arm's probability of having the highest conversion rate."""
    probabilities = np.empty(len(arms))
    for index, arm in enumerate(arms):
        rates = arm.equally_likely_rates
        other_cdfs = [other.chance_below(rates) for other in arms if other is not arm]
        probabilities[index] = np.prod(other_cdfs, axis=0).mean()
    return probabilities / probabilities.sum()
