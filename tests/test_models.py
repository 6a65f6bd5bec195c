"""Validate fitted models against reference solutions, optimality conditions and holdout data."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from liftworks.operators.behavior.journeys import user_journeys
from liftworks.operators.models import (
    adjustment,
    clusters,
    page_values,
    propensity,
    shrinkage,
)
from liftworks.plans.scoring import score_users, train_propensity
from liftworks.queries import models
from liftworks.queries.expected import load_expected_sql
from liftworks.sources import schemas
from liftworks.sources.readers import read_table
from tests.building import (
    make_assignment,
    timestamp_at,
    make_event,
    make_df,
    make_events_df,
    collect_sorted_rows,
)
from tests.comparison import assert_matches_sql, connect


def compute_reference_markov_attribution(data_dir):
    """Build each user's page path and solve the Markov chain as a dense linear system."""
    paths = defaultdict(list)
    for user_id, event_type, page in (
        connect(data_dir)
        .sql(
            f"""SELECT user_id, event_type, page FROM ({load_expected_sql("parts/events")})
            WHERE event_type = 'purchase' OR event_type = 'page_view' AND page IS NOT NULL
            ORDER BY event_ts, event_type, event_id"""
        )
        .fetchall()
    ):
        if paths[user_id][-1:] != [True]:
            paths[user_id].append(event_type == "purchase" or page)
    views = Counter(
        state for path in paths.values() for state in path if state is not True
    )
    index = {page: i for i, page in enumerate(sorted(views))}
    matrix = np.diag([float(views[page]) for page in index])
    conversions = np.zeros(len(index))
    for source, target in (
        transition for path in paths.values() for transition in pairwise(path)
    ):
        if target is True:
            conversions[index[source]] += 1
        else:
            matrix[index[source], index[target]] -= 1
    probabilities = np.linalg.solve(matrix, conversions)
    return [
        (page, views[page], pytest.approx(probabilities[index[page]], abs=1e-8))
        for page in index
    ]


def test_page_values_match_reference_markov_solution(spark, data_dir):
    assert collect_sorted_rows(
        models.page_conversion_chain(spark, data_dir)
    ) == compute_reference_markov_attribution(data_dir)


def test_markov_solver_handles_bot_traffic_loops(spark):
    """Each bot leaves its loop exactly once, to an exit page with a 25% conversion rate."""
    short_cycle = {("a", "b"): 10**7, ("b", "a"): 10**7 - 1, ("b", "exit"): 1}
    long_cycle = {(f"ring{n}", f"ring{n + 1}"): 100 for n in range(20_000)}
    long_cycle |= {("ring20000", "ring0"): 99, ("ring20000", "exit"): 1}
    path = np.abs(np.cumsum(np.random.default_rng(0).choice([-1, 1], 100_000)))
    random_walk = Counter(pairwise([*(f"list{n}" for n in path), "exit"]))
    edges = [
        (*pair, count, 0)
        for pair, count in (short_cycle | long_cycle | random_walk).items()
    ]
    schema = "page string, next_page string, moves bigint, conversions bigint"
    transitions_df = make_df(
        spark, schema, [*edges, ("exit", None, 4, 1), ("dead end", None, 1, 0)]
    )

    probabilities = dict(
        collect_sorted_rows(
            page_values.compute_conversion_probabilities(transitions_df),
            "page",
            "conversion_probability",
        )
    )
    assert probabilities.pop("dead end") == 0
    assert probabilities == pytest.approx(
        {edge[0]: 0.25 for edge in edges} | {"exit": 0.25}, abs=1e-9
    )


def assert_maximizes_likelihood(uplifts, variances, prior_mean, prior_variance):
    def fit_at_variance(variance):
        weights = 1 / (variances + variance)
        mean = np.average(uplifts, weights=weights)
        return mean, np.sum(np.log(weights) - weights * (uplifts - mean) ** 2)

    assert prior_mean == pytest.approx(fit_at_variance(prior_variance)[0], rel=1e-9)
    candidates = [
        0,
        *np.geomspace(1e-12, 4, 2000),
        *(prior_variance * (1 + e) for e in (-1e-5, 1e-5)),
    ]
    assert fit_at_variance(prior_variance)[1] >= max(
        fit_at_variance(candidate)[1] for candidate in candidates
    )


def test_shrinkage_maximizes_likelihood(spark, data_dir):
    valid_rows = connect(data_dir).sql("""SELECT comparison_id, t - c AS d,
                  c * (1 - c) / control_users + t * (1 - t) / treatment_users AS v
           FROM (SELECT *, control_conversions / control_users AS c,
                        treatment_conversions / treatment_users AS t FROM arm_comparisons)
           WHERE control_users >= 100 AND treatment_users >= 100 AND c BETWEEN 0 AND 1
             AND t BETWEEN 0 AND 1 AND v > 0 ORDER BY comparison_id""").fetchall()
    actual = collect_sorted_rows(models.shrunken_uplifts(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in valid_rows]
    for mean, variance in {row[2:4] for row in actual}:
        _, uplifts, variances = np.array(valid_rows).T
        assert_maximizes_likelihood(uplifts, variances, mean, variance)
        expected_uplifts = mean + (uplifts - mean) * variance / (variance + variances)
        assert [row[4] for row in actual] == pytest.approx(expected_uplifts)


@pytest.mark.parametrize(
    "rows",
    [
        [(0.01, 1e-4)],
        [(0.01, 1e-4), (0.011, 2e-4), (0.009, 1e-4)],
        [(0.0, 1e-10), (1e-4, 1e-10), (0.5, 1e-2), (-0.4, 1e-2)],
        [(-0.99, 1e-6), (0.99, 1e-6)],
    ],
    ids=["one test", "no spread", "two peaks", "widest spread"],
)
def test_fit_prior_handles_edge_cases(spark, rows):
    observed_df = make_df(
        spark, "observed_uplift double, sampling_variance double", rows
    )
    prior = shrinkage.fit_prior(observed_df)
    assert_maximizes_likelihood(*np.array(rows).T, prior.mean, prior.variance)


def fit_user_level_regression(users):
    """Fit a ridge logistic regression on one row per user using Newton's method."""
    dummies = pd.get_dummies(users[["device", "channel"]], dummy_na=True)
    design = np.column_stack(
        [np.ones(len(users)), users["variant"] == "treatment", dummies]
    )
    ridge, weights = np.diag([0.0] + [1.0] * (design.shape[1] - 1)), np.zeros(
        design.shape[1]
    )
    for _ in range(30):
        rate = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (rate - users["is_converted"]) + ridge @ weights
        weights -= np.linalg.solve(
            (design.T * rate * (1 - rate)) @ design + ridge, gradient
        )
    control_logits = design @ weights - design[:, 1] * weights[1]
    rates = [
        np.mean(1 / (1 + np.exp(-control_logits - effect)))
        for effect in (0, weights[1])
    ]
    return len(users), np.exp(weights[1]), *rates


def test_adjusted_effects_match_user_level_regression(spark, data_dir):
    users = (
        connect(data_dir)
        .sql(
            f"""FROM ({load_expected_sql("parts/enrolments")}) LEFT JOIN user_profiles USING (user_id)
            WHERE variant IN ('control', 'treatment')
            WINDOW experiment AS (PARTITION BY experiment_id)
            QUALIFY count(*) FILTER (variant = 'control') OVER experiment >= 100
                AND count(*) FILTER (variant != 'control') OVER experiment >= 100"""
        )
        .df()
    )
    expected = {
        experiment_id: fit_user_level_regression(rows)
        for experiment_id, rows in users.groupby("experiment_id")
    }
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            models.adjusted_treatment_effect(spark, data_dir)
        )
    }
    assert actual == {
        experiment_id: pytest.approx(values, rel=1e-8)
        for experiment_id, values in expected.items()
    }


def test_adjusted_effects_handle_high_cardinality_covariates(spark):
    rng = np.random.default_rng(0)
    users = pd.DataFrame(
        {
            "variant": rng.choice(["control", "treatment"], 6000),
            "device": rng.integers(60, size=6000).astype(str),
            "channel": rng.integers(50, size=6000).astype(str),
        }
    )
    assert len(users.drop_duplicates()) > 3000
    users["is_converted"] = rng.random(6000) < users["device"].astype(int) / 70
    rows = list(users.set_index(users.index.astype(str)).itertuples())
    events = [make_assignment(row.Index, "wide", row.variant) for row in rows]
    events += [make_event(row.Index, "purchase") for row in rows if row.is_converted]
    profiles = [(row.Index, None, None, row.device, row.channel) for row in rows]
    effects_df = adjustment.estimate_adjusted_effects(
        make_events_df(spark, *events), make_df(spark, schemas.USER_PROFILES, profiles)
    )
    (actual,) = collect_sorted_rows(effects_df.drop("experiment_id"))
    assert actual == pytest.approx(fit_user_level_regression(users), rel=1e-8)


def compute_clustering_cost(points, labels):
    sizes = Counter(labels)
    return sum(
        points[labels == label].var(axis=0).sum() * sizes[label] for label in sizes
    )


def estimate_min_clustering_cost(points):
    rng = np.random.default_rng(1)
    distinct_points = np.unique(points, axis=0)
    costs = []
    for _ in range(60):
        centroids = rng.choice(distinct_points, 5, replace=False)
        for _ in range(20):
            labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(compute_clustering_cost(points, labels))
    return min(costs)


def test_segments_have_near_optimal_clustering_cost(spark, data_dir):
    journeys_df = user_journeys(read_table(spark, data_dir, "raw_events"))
    segments_df = clusters.segment_users(journeys_df)
    counts_sql = f"SELECT user_id, {', '.join(clusters.COUNT_COLUMNS)} FROM ({load_expected_sql('user_journey')})"
    assert_matches_sql(segments_df.drop("segment"), connect(data_dir), counts_sql)
    if rows := collect_sorted_rows(segments_df.drop("user_id")):
        points = np.log1p(np.array(rows)[:, :4])
        labels = np.array(rows)[:, 4]
        assert set(labels) == {0, 1, 2, 3, 4}
        assert len(set(rows)) == len({row[:4] for row in rows})
        assert compute_clustering_cost(
            points, labels
        ) <= 1.1 * estimate_min_clustering_cost(points)


def test_high_cardinality_segmentation_is_near_optimal_and_independent_of_partitioning(
    spark,
):
    counts = (
        np.random.default_rng(0).lognormal([3, 2, 0, 1], 1.2, (8000, 4)).astype(int)
    )
    assert len(np.unique(counts, axis=0)) > 5000
    schema = ", ".join(
        f"{name} bigint" for name in ("user_id", *clusters.COUNT_COLUMNS)
    )
    journeys_df = make_df(
        spark, schema, [(n, *row) for n, row in enumerate(counts.tolist())]
    )
    first, second = (
        collect_sorted_rows(clusters.segment_users(journeys_df.repartition(n)))
        for n in (1, 5)
    )
    assert first == second
    points = np.log1p(counts)
    assert compute_clustering_cost(
        points, np.array(first)[:, -1]
    ) <= 1.05 * estimate_min_clustering_cost(points)


def test_fewer_distinct_users_than_segments(spark):
    events_df = make_events_df(
        spark,
        make_event("a", "click"),
        make_event("b", "click"),
        make_event("c", "custom"),
    )
    segments_df = clusters.segment_users(user_journeys(events_df))
    assert collect_sorted_rows(segments_df, "user_id", "segment") == [
        ("a", 1),
        ("b", 1),
        ("c", 0),
    ]


def test_propensity_scores_only_eligible_users(spark, data_dir):
    scores_df = models.purchase_propensity(spark, data_dir)
    assert_matches_sql(
        scores_df.drop("score"),
        connect(data_dir),
        """SELECT user_id, sha256(user_id)[:2] < '40' AS is_holdout,
                  bool_or(event_type = 'purchase') AS purchased
           FROM raw_events GROUP BY user_id
           HAVING NOT purchased
               OR min(event_ts) FILTER (event_type = 'purchase')
                  >= min(event_ts) + INTERVAL 1 HOUR""",
    )
    assert all(0 <= score <= 1 for (score,) in collect_sorted_rows(scores_df, "score"))


def test_propensity_model_generalizes_to_holdout_and_is_reusable(
    spark, sample_dir, output
):
    inputs = [
        read_table(spark, sample_dir, name) for name in ("raw_events", "user_profiles")
    ]
    training = train_propensity(*inputs, output)

    labels, scores = np.array(
        collect_sorted_rows(training.scores.where("is_holdout"), "purchased", "score")
    ).T
    auc = np.mean(np.sign(scores[labels == 1][:, None] - scores[labels == 0])) / 2 + 0.5
    assert auc >= 0.75
    assert abs(scores.mean() - labels.mean()) < 0.03
    assert training.quality == propensity.HoldoutMetrics(
        len(scores), *map(pytest.approx, (labels.mean(), scores.mean(), auc))
    )
    expected = collect_sorted_rows(training.scores)
    assert (
        collect_sorted_rows(score_users(*inputs, training.model_location)) == expected
    )
    assert collect_sorted_rows(train_propensity(*inputs, output).scores) == expected


def test_propensity_features_use_only_first_hour_events(spark):
    events_df = make_events_df(
        spark,
        make_event("late", "page_view", timestamp_at(minutes=30)),
        make_event("late", "page_view", timestamp_at(minutes=90, microseconds=-1)),
        make_event("late", "page_view", timestamp_at(minutes=90)),
        make_event("late", "purchase", timestamp_at(minutes=90)),
        make_event("quick", "purchase"),
    )
    features_df = propensity.build_first_hour_features(
        events_df, make_df(spark, schemas.USER_PROFILES, [])
    )
    assert collect_sorted_rows(
        features_df, "user_id", "purchased", "page_view_activity"
    ) == [("late", True, pytest.approx(np.log1p(2)))]
