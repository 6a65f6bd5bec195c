"""Experiment validity checks: duplicate assignments, sample ratio mismatch, overlap and A/A tests."""

from pyspark.sql import DataFrame

from liftworks.functions.distributions import chi_square_sf
from liftworks.functions.expressions import (
    derive_columns,
    double,
    to_aliased_columns,
    text,
    sql_string_list,
)
from liftworks.functions.hashing import assignment_digest
from liftworks.operators.common.skew import spread
from liftworks.operators.experiments.definitions import explode_variants
from liftworks.operators.experiments.outcomes import ARM_KEYS
from liftworks.operators.experiments.significance import (
    DEFAULT_RULES,
    DecisionRules,
    compute_decisions,
)
from liftworks.session import materialize
from liftworks.vocabulary import TREATMENT


def find_duplicate_assignments(assignments: DataFrame) -> DataFrame:
    """Find users with multiple complete assignments in one experiment and flag arm crossovers."""
    sort_key = "struct(assigned_at, event_id, variant)"
    per_variant = (
        assignments.filter("experiment_id IS NOT NULL AND variant IS NOT NULL")
        .groupBy(*ARM_KEYS, "user_id")
        .agg(
            *to_aliased_columns(
                times="count(*)", first=f"min({sort_key})", last=f"max({sort_key})"
            )
        )
    )
    per_user = per_variant.groupBy("experiment_id", "user_id").agg(
        *to_aliased_columns(
            assignments="sum(times)",
            variants="count(*)",
            first_variant="min(first).variant",
            last_variant="max(last).variant",
            is_crossover="count(*) > 1",
        )
    )
    return per_user.filter("assignments > 1")


def check_sample_ratios(
    enrolments: DataFrame, definitions: DataFrame, alpha: float = 0.001
) -> DataFrame:
    """Detect sample ratio mismatch with Pearson's chi-square test over positive-weight variants."""
    observed = enrolments.groupBy(*ARM_KEYS).count()
    arms = (
        explode_variants(definitions)
        .filter("weight > 0")
        .join(observed, list(ARM_KEYS), "left")
    )
    window = "OVER (PARTITION BY experiment_id)"
    expected = derive_columns(
        arms, expected=f"sum(count) {window} * weight / sum(weight) {window}"
    )
    test_stats = expected.groupBy("experiment_id").agg(
        *to_aliased_columns(
            users="sum(count)",
            chi_square="sum(pow(coalesce(count, 0) - expected, 2) / expected)",
            degrees_of_freedom="int(count(*) - 1)",
        )
    )
    test_results = derive_columns(
        test_stats.filter("users > 0 AND degrees_of_freedom > 0"),
        p_value=chi_square_sf("chi_square", "degrees_of_freedom"),
    )
    return test_results.selectExpr(
        "experiment_id",
        "users",
        "round(chi_square, 6) AS chi_square",
        "degrees_of_freedom",
        "round(p_value, 6) AS p_value",
        f"p_value < {double(alpha)} AS is_mismatch",
    )


def count_experiment_overlaps(enrolments: DataFrame) -> DataFrame:
    """Count shared users, and those in both treatments, for each pair of overlapping experiments.

    Users with identical memberships are pre-aggregated, so experiments are paired once per
    combination rather than once per user. No combination has more pairs than the result has rows.
    """
    membership = f"struct(experiment_id, variant = {text(TREATMENT)} AS is_treated)"
    combinations = materialize(
        enrolments.groupBy("user_id")
        .agg(*to_aliased_columns(memberships=f"sort_array(collect_list({membership}))"))
        .groupBy("memberships")
        .agg(*to_aliased_columns(users="count(*)"))
    )
    exploded = spread(combinations, "memberships").selectExpr(
        "*", "posexplode(memberships) AS (position, a)"
    )
    experiment_sizes = exploded.groupBy("a.experiment_id").agg(
        *to_aliased_columns(users="sum(users)")
    )
    overlaps = (
        exploded.selectExpr(
            "users",
            "a",
            "explode(slice(memberships, position + 2, size(memberships))) AS b",
        )
        .groupBy(
            *to_aliased_columns(
                experiment_a="a.experiment_id", experiment_b="b.experiment_id"
            )
        )
        .agg(
            *to_aliased_columns(
                shared_users="sum(users)",
                both_treated="sum(if(a.is_treated AND b.is_treated, users, 0))",
            )
        )
    )
    return (
        overlaps.join(experiment_sizes.toDF("experiment_a", "users_a"), "experiment_a")
        .join(experiment_sizes.toDF("experiment_b", "users_b"), "experiment_b")
        .selectExpr(
            "experiment_a",
            "experiment_b",
            "users_a",
            "users_b",
            "shared_users",
            "both_treated",
            "shared_users / (users_a + users_b - shared_users) AS jaccard",
        )
    )


def run_aa_tests(
    events: DataFrame, num_tests: int = 100, rules: DecisionRules = DEFAULT_RULES
) -> DataFrame:
    """Run A/A tests, splitting real users 50/50 by the assignment hash under dummy experiment IDs.

    There is no true effect, so the false positive rate should be about ``1 - confidence_level``.
    """
    users = events.groupBy("user_id").agg(
        *to_aliased_columns(
            is_converted=f"bool_or(event_type = {text(rules.conversion_event)})"
        )
    )
    # Add a null user, counted in neither arm, so every test is returned even for an empty event log.
    users = users.union(events.sparkSession.sql("SELECT string(NULL), false"))
    dummy_ids = sql_string_list(f"aa_{number}" for number in range(1, num_tests + 1))
    splits = derive_columns(
        spread(users, "user_id").selectExpr(
            "*", f"explode(array({dummy_ids})) AS experiment_id"
        ),
        in_control=f"{assignment_digest('experiment_id', 'user_id')} < '8'",
    )
    pair_counts = splits.groupBy("experiment_id").agg(
        *to_aliased_columns(
            control_users="count_if(in_control)",
            control_conversions="count_if(in_control AND is_converted)",
            treatment_users="count_if(NOT in_control)",
            treatment_conversions="count_if(NOT in_control AND is_converted)",
        )
    )
    return compute_decisions(pair_counts, rules)
