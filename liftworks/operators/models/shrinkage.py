"""Empirical Bayes shrinkage of observed uplifts toward their common mean.

Each observed uplift is modeled as normal with mean ``prior_mean`` and variance equal to its
sampling variance plus ``prior_variance``. For a given prior variance the maximum-likelihood mean
has a closed form, so fitting is a one-dimensional search, and a single pass over the data evaluates
a whole grid of candidate variances.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from liftworks.functions.expressions import derive_columns, double, to_aliased_columns
from liftworks.operators.experiments.significance import HAS_VALID_COUNTS, DEFAULT_RULES

# Uplifts lie in [-1, 1], so the likelihood can only decrease for variances above 4.
_COARSE_GRID = np.concatenate([[0.0], np.geomspace(1e-16, 4.0, 96)])
_FINE_POINTS = 64
_REFINEMENTS = 3


@dataclass(frozen=True)
class Prior:
    """Parameters of the normal prior over true uplifts."""

    mean: float
    variance: float


def shrink_uplifts(
    comparisons: DataFrame, min_sample_size: int = DEFAULT_RULES.min_sample_size
) -> DataFrame:
    """Shrink each eligible comparison's uplift toward the prior mean; noisier ones shrink more."""
    observed = _compute_observed_uplifts(comparisons, min_sample_size)
    prior = fit_prior(observed)
    return derive_columns(
        observed,
        prior_mean=double(prior.mean),
        prior_variance=double(prior.variance),
        shrunken_uplift="""prior_mean + (observed_uplift - prior_mean)
                           * prior_variance / (prior_variance + sampling_variance)""",
    ).drop("sampling_variance")


def fit_prior(observed: DataFrame) -> Prior:
    """Fit the prior by maximum likelihood from ``observed_uplift`` and ``sampling_variance``."""
    scores = _evaluate_likelihood(observed, _COARSE_GRID)
    if scores is None:
        return Prior(0.0, 0.0)
    # The likelihood is too flat near a maximum to compare values, so use the sign of its slope.
    is_increasing = np.concatenate([[True], scores["slope"] > 0])
    upper_indices = np.flatnonzero(is_increasing[:-1] & ~is_increasing[1:])
    upper_idx = max(
        upper_indices, key=lambda i: scores["likelihood"][[max(i - 1, 0), i]].max()
    )
    if upper_idx == 0:
        return Prior(scores["mean"][0], 0.0)

    for _ in range(_REFINEMENTS):
        scores = _evaluate_likelihood(
            observed,
            np.linspace(*scores["variance"][[upper_idx - 1, upper_idx]], _FINE_POINTS),
        )
        upper_idx = np.clip(np.count_nonzero(scores["slope"] > 0), 1, _FINE_POINTS - 1)
    bracket = [upper_idx, upper_idx - 1]
    mean, variance = (
        np.interp(0.0, scores["slope"][bracket], scores[name][bracket])
        for name in ("mean", "variance")
    )
    return Prior(mean, variance)


def _compute_observed_uplifts(
    comparisons: DataFrame, min_sample_size: int
) -> DataFrame:
    eligible = comparisons.filter(
        f"{HAS_VALID_COUNTS} AND least(control_users, treatment_users) >= {min_sample_size}"
    )
    conversion_rates = derive_columns(
        eligible,
        control="try_divide(control_conversions, control_users)",
        treatment="try_divide(treatment_conversions, treatment_users)",
    )
    return conversion_rates.selectExpr(
        "comparison_id",
        "treatment - control AS observed_uplift",
        """try_divide(control * (1 - control), control_users)
           + try_divide(treatment * (1 - treatment), treatment_users) AS sampling_variance""",
    ).filter("sampling_variance > 0")


def _evaluate_likelihood(
    observed: DataFrame, variances: np.ndarray
) -> dict[str, np.ndarray] | None:
    """Compute the optimal mean, profile log-likelihood and slope for each candidate variance."""
    candidates = derive_columns(
        observed, variance=f"explode(array({', '.join(map(double, variances))}))"
    )
    weighted = candidates.selectExpr(
        "variance", "observed_uplift AS d", "1 / (variance + sampling_variance) AS w"
    )
    mean = "(sum(w * d) / sum(w))"

    def squared_error_expr(weight: str) -> str:
        return (
            f"(sum({weight} * d * d) - 2 * {mean} * sum({weight} * d)"
            f" + {mean} * {mean} * sum({weight}))"
        )

    scores = weighted.groupBy("variance").agg(
        *to_aliased_columns(
            mean=mean,
            likelihood=f"sum(ln(w)) - {squared_error_expr('w')}",
            slope=f"{squared_error_expr('w * w')} - sum(w)",
        )
    )
    rows = sorted(scores.collect())
    return dict(zip(scores.columns, np.array(rows).T)) if rows else None
