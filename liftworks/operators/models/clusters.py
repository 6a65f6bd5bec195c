"""Behavioral segmentation using k-means on users' log-transformed event counts.

Users with identical counts are aggregated into one weighted point. Multiple seeded runs share a
single aggregation over all points per iteration, and only their centroids are collected.
Coordinates are fixed-point integers, so sums are exact and independent of summation order.
"""

import numpy as np
from pyspark.sql import DataFrame

from liftworks.functions.expressions import (
    derive_columns,
    derive_column_without_pushdown,
    double,
    to_aliased_columns,
)
from liftworks.session import materialize

COUNT_COLUMNS = ("page_view_count", "click_count", "signup_count", "purchase_count")

_FEATURE_EXPRS = {
    f"axis_{n}": f"bigint(log1p({name}) * {2**20})"
    for n, name in enumerate(COUNT_COLUMNS)
}
_NUM_RUNS = 24

# A run has converged once an iteration reduces its cost by less than this fraction.
_TOLERANCE = 1e-3

Centroids = dict[int, np.ndarray]


def segment_users(journeys: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign each user to the segment of the nearest centroid; segment 0 is the least active."""
    users = derive_columns(
        materialize(journeys.select("user_id", *COUNT_COLUMNS)), **_FEATURE_EXPRS
    )
    points = materialize(
        users.groupBy(*_FEATURE_EXPRS).agg(*to_aliased_columns(weight="count(*)"))
    )
    active_runs = _init_centroids(points, num_segments)
    if not active_runs:
        return derive_columns(users, segment="0").drop(*_FEATURE_EXPRS)

    squared_norm = " + ".join(map(_square_expr, _FEATURE_EXPRS))
    sum_of_squares = float(
        points.selectExpr(
            f"sum(cast(weight AS decimal(18)) * ({squared_norm}))"
        ).first()[0]
    )
    best_by_run = dict.fromkeys(active_runs, (np.inf, None))
    while active_runs:
        current_runs, active_runs = active_runs, {}
        for run, (cost, means) in _run_lloyd_iteration(
            points, current_runs, sum_of_squares
        ).items():
            # A run that produces an empty cluster stops and keeps its previous centroids.
            if len(means) == len(current_runs[run]) and cost < best_by_run[run][0] * (
                1 - _TOLERANCE
            ):
                best_by_run[run], active_runs[run] = (cost, current_runs[run]), means
    _, centroids = min(best_by_run.values(), key=lambda result: result[0])
    return _with_nearest_centroid(users, {0: centroids}).select(
        "user_id", *COUNT_COLUMNS, "segment"
    )


def _square_expr(value: str) -> str:
    return f"({value}) * ({value})"


def _with_nearest_centroid(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Return a row per point and ``run`` with the nearest ``segment`` and squared ``distance``."""
    flattened = {
        run: np.ravel(sorted(coords.tolist(), key=sum))
        for run, coords in centroids.items()
    }
    run_structs = (
        f"named_struct('run', {run}, 'at', array({', '.join(map(double, coords))}))"
        for run, coords in flattened.items()
    )
    offsets = range(0, max(map(len, flattened.values())), len(_FEATURE_EXPRS))
    distance_exprs = (
        " + ".join(
            _square_expr(f"{axis} - at[{offset + i}]")
            for i, axis in enumerate(_FEATURE_EXPRS)
        )
        for offset in offsets
    )
    points_by_run = points.selectExpr("*", f"inline(array({', '.join(run_structs)}))")
    return derive_columns(
        derive_column_without_pushdown(
            points_by_run, "distances", f"array({', '.join(distance_exprs)})"
        ),
        distance="array_min(distances)",
        segment="int(array_position(distances, distance) - 1)",
    )


def _init_centroids(points: DataFrame, num_segments: int) -> Centroids:
    """Initialize centroids with k-means++ (Arthur and Vassilvitskii, 2007).

    Weighted sampling picks the point with the smallest exponentially distributed key.
    """
    uniform_expr = f"(shiftrightunsigned(xxhash64(run, drawn, {', '.join(_FEATURE_EXPRS)}), 12) + 0.5D) / {2**52}"
    sample_expr = f"min_by(array({', '.join(_FEATURE_EXPRS)}), -ln({uniform_expr}) / weight / distance)"
    with_distances = derive_columns(
        derive_columns(points, distance="1"), run=f"explode(sequence(1, {_NUM_RUNS}))"
    )
    centroids = {}
    for centroid_index in range(num_segments):
        candidates = derive_columns(with_distances, drawn=str(centroid_index)).filter(
            "distance > 0"
        )
        samples = sorted(
            candidates.groupBy("run")
            .agg(*to_aliased_columns(winner=sample_expr))
            .collect()
        )
        if not samples:
            break
        centroids = {
            run: np.array([*centroids.get(run, []), point]) for run, point in samples
        }
        with_distances = _with_nearest_centroid(points, centroids)
    return centroids


def _run_lloyd_iteration(
    points: DataFrame, centroids: Centroids, sum_of_squares: float
) -> dict[int, tuple[float, np.ndarray]]:
    """Assign points to their nearest centroids and return each run's cost and cluster means.

    The cost is the within-cluster sum of squares: the points' ``sum_of_squares`` minus the
    weighted squared norms of the cluster means.
    """
    sums = to_aliased_columns(
        users="sum(weight)",
        **{axis: f"sum(weight * {axis})" for axis in _FEATURE_EXPRS},
    )
    segment_totals = (
        _with_nearest_centroid(points, centroids).groupBy("run", "segment").agg(*sums)
    )
    costs = dict.fromkeys(centroids, sum_of_squares)
    means = {run: [] for run in centroids}
    for run, _, user_count, *feature_sums in sorted(segment_totals.collect()):
        costs[run] -= sum(total**2 for total in feature_sums) / user_count
        means[run].append([total / user_count for total in feature_sums])
    return {run: (max(costs[run], 0), np.array(means[run])) for run in centroids}
