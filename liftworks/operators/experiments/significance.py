"""Two-proportion z-test and the resulting ship decision."""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import DataFrame

from liftworks.functions.distributions import critical_z, two_sided_p_value
from liftworks.functions.expressions import (
    derive_columns,
    double,
    to_aliased_columns,
    text,
)
from liftworks.operators.common.skew import repartition_if_small
from liftworks.vocabulary import CONTROL, DO_NOT_SHIP, INCONCLUSIVE, SHIP, TREATMENT

PAIR_COUNT_COLUMNS = (
    "control_users",
    "control_conversions",
    "treatment_users",
    "treatment_conversions",
)

HAS_BOTH_ARMS = "(control_users IS NOT NULL AND treatment_users IS NOT NULL)"

HAS_VALID_COUNTS = """(
    control_conversions BETWEEN 0 AND control_users
    AND treatment_conversions BETWEEN 0 AND treatment_users)"""

# Number of decimal places for each published statistic.
_DECIMAL_PLACES = {
    "absolute_uplift": 6,
    "relative_uplift": 4,
    "p_value": 6,
    "ci_lower": 6,
    "ci_upper": 6,
}


@dataclass(frozen=True)
class DecisionRules:
    """Variants, conversion event and statistical thresholds used for a ship decision."""

    confidence_level: float = 0.95
    min_sample_size: int = 100
    control: str = CONTROL
    treatment: str = TREATMENT
    conversion_event: str = "purchase"

    def __post_init__(self):
        if not 0 < self.confidence_level < 1:
            raise ValueError("the confidence level must lie between 0 and 1")
        if self.min_sample_size < 1:
            raise ValueError("the minimum sample size must be at least 1")

    @property
    def critical_z(self) -> float:
        """Two-sided critical z-value for the confidence level."""
        return NormalDist().inv_cdf((1 + self.confidence_level) / 2)


DEFAULT_RULES = DecisionRules()


def pivot_arms(
    arms: DataFrame,
    group_columns: Sequence[str] = ("experiment_id",),
    measures: Sequence[str] = ("users", "conversions"),
    rules: DecisionRules = DEFAULT_RULES,
    **extra_aggregates: str,
) -> DataFrame:
    """Pivot to one row per group with ``control_*`` and ``treatment_*`` columns.

    The columns of a missing arm are null. ``extra_aggregates`` are computed over all arms
    of the group.
    """
    pivot_exprs = {
        f"{role}_{measure}": f"max(if(variant = {text(variant)}, {measure}, NULL))"
        for role, variant in (
            ("control", rules.control),
            ("treatment", rules.treatment),
        )
        for measure in measures
    }
    return arms.groupBy(*group_columns).agg(
        *to_aliased_columns(**pivot_exprs, **extra_aggregates)
    )


def run_z_test(
    pair_counts: DataFrame, rules: DecisionRules = DEFAULT_RULES
) -> DataFrame:
    """Add the unrounded statistics and the decision to rows with the ``PAIR_COUNT_COLUMNS``."""
    with_rules = derive_columns(
        pair_counts,
        confidence_level=double(rules.confidence_level),
        min_sample_size=str(rules.min_sample_size),
        critical_z=double(rules.critical_z),
    )
    return _with_z_statistics(with_rules)


def _with_z_statistics(pair_counts: DataFrame) -> DataFrame:
    """Add the z-test statistics, confidence interval and decision.

    The test uses pooled variance and the interval uses unpooled variance, so they can disagree.
    """
    pooled_rate_expr = (
        "try_divide(double(control_conversions) + treatment_conversions, all_users)"
    )
    with_z_scores = derive_columns(
        pair_counts,
        has_sample="least(control_users, treatment_users) >= min_sample_size",
        all_users="double(control_users) + treatment_users",
        control_rate="coalesce(try_divide(control_conversions, control_users), 0)",
        treatment_rate="coalesce(try_divide(treatment_conversions, treatment_users), 0)",
        pooled_rate=pooled_rate_expr,
        absolute_uplift="treatment_rate - control_rate",
        relative_uplift="coalesce(try_divide(absolute_uplift, control_rate), 0)",
        pooled_error="""
            if(has_sample,
               sqrt(pooled_rate * (1 - pooled_rate) * (1 / control_users + 1 / treatment_users)),
               NULL)""",
        z_score="try_divide(absolute_uplift, pooled_error)",
        margin="""
            if(has_sample, critical_z * sqrt(
                control_rate * (1 - control_rate) / control_users
                + treatment_rate * (1 - treatment_rate) / treatment_users),
               NULL)""",
    )
    return derive_columns(
        with_z_scores,
        p_value=f"coalesce({two_sided_p_value('z_score')}, 1)",
        ci_lower="coalesce(absolute_uplift - margin, 0)",
        ci_upper="coalesce(absolute_uplift + margin, 0)",
        is_significant="p_value < 1 - confidence_level",
        decision=f"""
            CASE WHEN NOT has_sample THEN {text(INCONCLUSIVE)}
                 WHEN is_significant AND ci_lower > 0 THEN {text(SHIP)}
                 ELSE {text(DO_NOT_SHIP)} END""",
    ).drop("all_users", "pooled_rate", "margin", "critical_z")


def round_statistics(results: DataFrame) -> DataFrame:
    """Round the statistics for publication, except for the uplifts of an inconclusive test."""
    return derive_columns(
        results,
        **{
            name: f"if(has_sample, round({name}, {n}), {name})"
            for name, n in _DECIMAL_PLACES.items()
        },
    )


def compute_decisions(
    pair_counts: DataFrame, rules: DecisionRules = DEFAULT_RULES
) -> DataFrame:
    """Filter to rows with both arms and add only the rounded ``p_value`` and the ``decision``."""
    return run_z_test(pair_counts.filter(HAS_BOTH_ARMS), rules).selectExpr(
        *pair_counts.columns,
        f"round(p_value, {_DECIMAL_PLACES['p_value']}) AS p_value",
        "decision",
    )


def z_test_comparisons(comparisons: DataFrame) -> DataFrame:
    """Run a z-test on each comparison, using its own confidence level and minimum sample size.

    ``is_valid`` flags rows with valid counts and thresholds.
    """
    with_defaults = derive_columns(
        repartition_if_small(comparisons, "comparison_id"),
        confidence_level=f"coalesce(confidence_level, {double(DEFAULT_RULES.confidence_level)})",
        min_sample_size=f"coalesce(min_sample_size, {DEFAULT_RULES.min_sample_size})",
    )
    has_valid_rules = (
        "confidence_level > 0 AND confidence_level < 1 AND min_sample_size >= 1"
    )
    return _with_z_statistics(
        derive_columns(
            with_defaults,
            is_valid=f"coalesce({HAS_VALID_COUNTS} AND {has_valid_rules}, false)",
            # Clamp to at least 1 so an empty arm cannot cause division by zero in an invalid row.
            min_sample_size="greatest(min_sample_size, 1)",
            critical_z=critical_z("confidence_level"),
        )
    )


def compute_comparison_results(comparisons: DataFrame) -> DataFrame:
    """Return the rounded results of ``z_test_comparisons``, with null results for invalid rows."""
    result_columns = [*_DECIMAL_PLACES, "is_significant", "decision"]
    return round_statistics(z_test_comparisons(comparisons)).selectExpr(
        "comparison_id",
        "is_valid",
        *(f"if(is_valid, {name}, NULL) AS {name}" for name in result_columns),
    )
