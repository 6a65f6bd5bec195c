"""Experiment stopping criteria: power analysis and sequential testing."""

from statistics import NormalDist

from pyspark.sql import DataFrame

from liftworks.functions.distributions import normal_cdf
from liftworks.functions.expressions import derive_columns, double
from liftworks.operators.experiments.significance import (
    HAS_BOTH_ARMS,
    PAIR_COUNT_COLUMNS,
    DEFAULT_RULES,
    DecisionRules,
    run_z_test,
)


def run_power_analysis(
    pair_counts: DataFrame,
    relative_uplift: float = 0.1,
    target_power: float = 0.8,
    rules: DecisionRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each experiment's current ``power`` and total ``users_needed`` for the given uplift.

    This distinguishes "no effect" from an underpowered test. It assumes a constant control rate
    and traffic split, and returns nulls if the uplifted rate is unchanged or reaches 100%.
    """
    target_rate_expr = f"control_rate * {double(1 + relative_uplift)}"
    power_z = double(NormalDist().inv_cdf(target_power))
    power_inputs = derive_columns(
        pair_counts.filter(HAS_BOTH_ARMS),
        users="control_users + treatment_users",
        share="treatment_users / users",
        control_rate="control_conversions / control_users",
        rate=f"if({target_rate_expr} < 1, nullif({target_rate_expr}, control_rate), NULL)",
        pooled="control_rate + share * (rate - control_rate)",
        # Critical difference and standard error for one user; both scale with 1 / sqrt(users).
        hurdle=f"{double(rules.critical_z)} * sqrt(pooled * (1 - pooled) / share / (1 - share))",
        noise="sqrt(control_rate * (1 - control_rate) / (1 - share) + rate * (1 - rate) / share)",
        lead="(abs(rate - control_rate) * sqrt(users) - hurdle) / noise",
    )
    return power_inputs.selectExpr(
        "experiment_id",
        "users",
        "control_rate",
        f"round({normal_cdf('lead')}, 6) AS power",
        f"ceil(pow((hurdle + {power_z} * noise) / (rate - control_rate), 2)) AS users_needed",
    )


def run_sequential_test(
    daily_counts: DataFrame,
    typical_uplift: float = 0.02,
    rules: DecisionRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute always-valid p-values from daily cumulative counts.

    Stopping on the first day with a fixed-horizon p < 0.05 inflates the false positive rate far
    above 5%. This uses the mixture sequential probability ratio test (Johari et al., 2017), with
    ``typical_uplift`` as the standard deviation of the normal mixing distribution. That choice
    affects only how soon an effect is detected.
    """
    mixture_variance = double(typical_uplift**2)
    daily_results = derive_columns(
        run_z_test(
            daily_counts.select("experiment_id", "as_of_date", *PAIR_COUNT_COLUMNS),
            rules,
        ),
        weight=f"{mixture_variance} / ({mixture_variance} + pooled_error * pooled_error)",
        p_today="coalesce(exp(-weight * z_score * z_score / 2) / sqrt(nullif(1 - weight, 0)), 1)",
    )
    running_min_expr = (
        "least(min(p_today) OVER (PARTITION BY experiment_id ORDER BY as_of_date), 1)"
    )
    return derive_columns(daily_results, p_so_far=running_min_expr).selectExpr(
        "experiment_id",
        "as_of_date",
        "absolute_uplift",
        "round(p_value, 6) AS p_value",
        "round(p_so_far, 6) AS always_valid_p_value",
        "p_so_far < 1 - confidence_level AS can_stop",
    )
