"""Validate sample size estimates and sequential test error rates on simulated experiments."""

import numpy as np
import pytest

from liftworks.operators.experiments import stopping
from liftworks.operators.experiments.significance import PAIR_COUNT_COLUMNS, run_z_test
from tests.building import timestamp_at, make_df

PAIR_COUNTS_SCHEMA = "experiment_id string, " + ", ".join(
    f"{name} bigint" for name in PAIR_COUNT_COLUMNS
)


def test_required_sample_size_achieves_target_power(spark):
    counts_df = make_df(
        spark, PAIR_COUNTS_SCHEMA, [("a", 3000, 600, 1000, 0), ("never", 9, 0, 9, 1)]
    )
    estimates = {
        row.experiment_id: row
        for row in stopping.run_power_analysis(counts_df).collect()
    }
    assert (estimates["never"].power, estimates["never"].users_needed) == (None, None)

    def simulate_power(sample_size):
        rng = np.random.default_rng(0)
        treatment_users = sample_size // 4
        control = rng.binomial(3 * treatment_users, 0.2, 5000)
        treatment = rng.binomial(treatment_users, 0.22, 5000)
        trials = [
            ("a", 3 * treatment_users, c, treatment_users, t)
            for c, t in zip(control, treatment)
        ]
        return run_z_test(make_df(spark, PAIR_COUNTS_SCHEMA, trials)).filter(
            "is_significant"
        ).count() / len(trials)

    assert simulate_power(4000) == pytest.approx(estimates["a"].power, abs=0.02)
    assert simulate_power(estimates["a"].users_needed) == pytest.approx(0.8, abs=0.02)


@pytest.mark.parametrize(
    ("treatment_rate", "lowest", "highest"), [(0.1, 0, 0.05), (0.12, 0.95, 1)]
)
def test_sequential_test_detects_effects_and_controls_false_positives(
    spark, treatment_rate, lowest, highest
):
    rng = np.random.default_rng(0)
    num_experiments = 400
    rows = []
    for experiment_id in range(num_experiments):
        totals = rng.binomial(500, [0.1, treatment_rate], (40, 2)).cumsum(axis=0)
        for day, (control, treatment) in enumerate(totals, 1):
            rows.append(
                (
                    str(experiment_id),
                    500 * day,
                    control,
                    500 * day,
                    treatment,
                    timestamp_at(days=day).date(),
                )
            )
    daily_results_df = stopping.run_sequential_test(
        make_df(spark, f"{PAIR_COUNTS_SCHEMA}, as_of_date date", rows)
    )

    def compute_stop_rate(condition):
        return (
            daily_results_df.filter(condition)
            .select("experiment_id")
            .distinct()
            .count()
            / num_experiments
        )

    assert lowest <= compute_stop_rate("can_stop") <= highest
    assert compute_stop_rate("p_value < 0.05") > 0.2
