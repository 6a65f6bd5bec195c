"""Validate bootstrap and Bayesian results against Monte Carlo simulation."""

import numpy as np
import pytest

from liftworks.functions.kernels import beta
from liftworks.operators.experiments.bootstrap import bootstrap_revenue
from liftworks.queries import analysis
from liftworks.queries.expected import load_expected_sql
from tests.building import (
    make_assignment,
    make_event,
    make_events_df,
    collect_sorted_rows,
)
from tests.comparison import assert_same_rows, connect

NUM_SAMPLES = 400_000


@pytest.fixture
def random():
    return np.random.default_rng(0)


def sample_posterior(rng, users, conversions):
    return rng.beta(1 + conversions, 1 + users - conversions, NUM_SAMPLES)


def assert_summary_matches_samples(differences, prob_better, lower, upper):
    probabilities = [
        (differences > 0).mean(),
        (differences < lower).mean(),
        (differences < upper).mean(),
    ]
    assert probabilities == pytest.approx([prob_better, 0.025, 0.975], abs=0.003)


def test_bootstrap_matches_user_level_resampling(spark, data_dir, random):
    experiments = (
        connect(data_dir)
        .sql(
            f"""SELECT experiment_id, list(revenue ORDER BY revenue) FILTER (variant = 'control') AS c,
                   list(revenue ORDER BY revenue) FILTER (variant = 'treatment') AS t
            FROM ({load_expected_sql("parts/enrolment_revenue")})
            GROUP BY ALL HAVING len(c) >= 100 AND len(t) >= 100 ORDER BY experiment_id"""
        )
        .fetchall()
    )
    actual = collect_sorted_rows(analysis.bootstrap_revenue_interval(spark, data_dir))
    for row, (experiment_id, control, treatment) in zip(
        actual, experiments, strict=True
    ):
        means = [
            random.choice(arm, (8000, len(arm))).mean(axis=1)
            for arm in (control, treatment)
        ]
        differences = means[1] - means[0]
        assert row[:2] == (
            experiment_id,
            pytest.approx(np.mean(treatment) - np.mean(control)),
        )
        assert row[2] == pytest.approx(differences.std(), rel=0.1)
        assert (
            np.quantile(differences, 0.005) <= row[3] <= np.quantile(differences, 0.05)
        )
        assert (
            np.quantile(differences, 0.95) <= row[4] <= np.quantile(differences, 0.995)
        )


def test_bootstrap_is_independent_of_partitioning(spark, odd_dir, request):
    baseline_df = analysis.bootstrap_revenue_interval(spark, odd_dir)
    request.getfixturevalue("as_if_large")
    assert_same_rows(analysis.bootstrap_revenue_interval(spark, odd_dir), baseline_df)


def test_bootstrap_preserves_precision_for_large_revenues(spark):
    amounts = [20_000_000 + n % 10 / 10 for n in range(200)]
    users = [
        (f"{arm}{n}", arm, amount)
        for arm in ("control", "treatment")
        for n, amount in enumerate(amounts)
    ]
    events_df = make_events_df(
        spark,
        *(make_assignment(user_id, "a", arm) for user_id, arm, _ in users),
        *(
            make_event(user_id, "purchase", amount=amount)
            for user_id, _, amount in users
        ),
    )
    expected_se = np.std(amounts) * np.sqrt(2 / len(amounts))
    actual = collect_sorted_rows(
        bootstrap_revenue(events_df), "standard_error", "ci_lower", "ci_upper"
    )
    assert actual == [
        pytest.approx((expected_se, -1.96 * expected_se, 1.96 * expected_se), rel=0.12)
    ]


def test_posterior_comparison_matches_simulation(spark, data_dir, random):
    pairs = (
        connect(data_dir)
        .sql(f"""FROM ({load_expected_sql("variant_pairs")})
            WHERE control_users + treatment_users > 0 ORDER BY experiment_id""")
        .fetchall()
    )
    actual = collect_sorted_rows(analysis.bayesian_analysis(spark, data_dir))
    for row, (experiment_id, *counts) in zip(actual, pairs, strict=True):
        control = sample_posterior(random, *counts[:2])
        treatment = sample_posterior(random, *counts[2:])
        assert row[0] == experiment_id
        assert row[1:3] == pytest.approx((control.mean(), treatment.mean()), abs=0.002)
        assert_summary_matches_samples(treatment - control, *row[3:])


@pytest.mark.parametrize(
    ("control", "treatment"),
    [
        ((1, 0), (1, 1)),
        ((2, 0), (3_000_000_000, 30_000_000)),
        ((3_000_000_000, 0), (5, 0)),
        ((10**12, 10**12), (10**12, 10**12 - 1)),
        ((10**11, 10**10), (10**11, 10**10 + 100_000)),
    ],
)
def test_posterior_comparison_handles_extreme_counts(random, control, treatment):
    summary = beta.compare_beta_posteriors(
        beta.Posterior(*control), beta.Posterior(*treatment), 0.95
    )
    assert_summary_matches_samples(
        sample_posterior(random, *treatment) - sample_posterior(random, *control),
        *summary,
    )


def test_thompson_weights_match_simulation(spark, data_dir, random):
    arms = (
        connect(data_dir)
        .sql(
            f"""SELECT experiment_id, variant, coalesce(users, 0), coalesce(conversions, 0)
            FROM ({load_expected_sql("parts/defined_arms")})
            LEFT JOIN ({load_expected_sql("variant_counts")}) USING (experiment_id, variant)
            ORDER BY ALL"""
        )
        .fetchall()
    )
    actual = collect_sorted_rows(analysis.adaptive_traffic_allocation(spark, data_dir))
    assert [row[:4] for row in actual] == arms
    for experiment_id in sorted({row[0] for row in actual}):
        rows = [row for row in actual if row[0] == experiment_id]
        winners = np.argmax(
            [sample_posterior(random, *row[2:4]) for row in rows], axis=0
        )
        win_rates = np.bincount(winners, minlength=len(rows)) / NUM_SAMPLES
        assert [row[4] for row in rows] == pytest.approx(win_rates, abs=0.004)
        assert sum(row[4] for row in rows) == pytest.approx(1)
