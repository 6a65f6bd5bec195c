"""Poisson bootstrap of revenue uplift (Chamandy et al., 2012).

Instead of being resampled, each user gets a Poisson(1) weight per replicate, which needs no
coordination between tasks. The n zero-revenue users in an arm share one Poisson(n) weight,
equivalent to summing their own. Hash-based seeds keep reruns and retries deterministic.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from liftworks.functions.expressions import (
    derive_columns,
    double,
    to_aliased_columns,
    text,
    sql_string_list,
)
from liftworks.operators.common.skew import spread
from liftworks.operators.experiments.outcomes import compute_enrolment_revenue
from liftworks.operators.experiments.significance import DEFAULT_RULES, DecisionRules
from liftworks.session import materialize

_REPLICATE_SUMS_SCHEMA = "experiment_id string, is_treated boolean, replicate long, users long, revenue double"

_MEAN_DIFFERENCE = " - ".join(
    f"try_divide(sum(revenue) FILTER (WHERE {arm_filter}), sum(users) FILTER (WHERE {arm_filter}))"
    for arm_filter in ("is_treated", "NOT is_treated")
)


def bootstrap_revenue(
    events: DataFrame, replicates: int = 1000, rules: DecisionRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the mean revenue uplift per enrolled user, its standard error and percentile interval.

    Experiments with an arm below the minimum sample size are excluded.
    """
    unit_cols = to_aliased_columns(
        is_treated=f"variant = {text(rules.treatment)}",
        buyer="if(revenue = 0, NULL, user_id)",
    )
    unit_revenue = materialize(
        compute_enrolment_revenue(events)
        .where(f"variant IN ({sql_string_list([rules.control, rules.treatment])})")
        .groupBy("experiment_id", *unit_cols)
        .agg(*to_aliased_columns(users="count(*)", revenue="sum(revenue)"))
    )
    observed = (
        unit_revenue.groupBy("experiment_id")
        .agg(
            *to_aliased_columns(
                smaller_arm="least(sum(if(is_treated, users, 0)), sum(if(is_treated, 0, users)))",
                mean_difference=_MEAN_DIFFERENCE,
            )
        )
        .where(f"smaller_arm >= {rules.min_sample_size}")
        .drop("smaller_arm")
    )
    tail_probability = (1 - rules.confidence_level) / 2
    summary_aggs = to_aliased_columns(
        standard_error="stddev_samp(difference)",
        ci_lower=f"percentile(difference, {double(tail_probability)})",
        ci_upper=f"percentile(difference, {double(1 - tail_probability)})",
    )
    intervals = (
        _compute_replicate_differences(unit_revenue, replicates)
        .groupBy("experiment_id")
        .agg(*summary_aggs)
    )
    return observed.join(intervals, "experiment_id")


def _compute_replicate_differences(
    unit_revenue: DataFrame, replicates: int
) -> DataFrame:
    """Compute the ``difference`` in weighted means for each experiment and replicate."""

    def resample_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (experiment_id, is_treated), arm in batch.groupby(
                ["experiment_id", "is_treated"]
            ):
                users = np.zeros(replicates, int)
                revenue = np.zeros(replicates)
                for unit in arm.itertuples():
                    rng = np.random.default_rng(unit.seed % 2**64)
                    weights = rng.poisson(unit.users, replicates)
                    users += weights
                    revenue += weights * unit.revenue
                sums = {
                    "replicate": range(replicates),
                    "users": users,
                    "revenue": revenue,
                }
                yield pd.DataFrame(
                    {"experiment_id": experiment_id, "is_treated": is_treated, **sums}
                )

    seeded = derive_columns(
        unit_revenue, seed="xxhash64(experiment_id, is_treated, buyer)"
    ).drop("buyer")
    partial_sums = spread(seeded, "seed").mapInPandas(
        resample_batches, _REPLICATE_SUMS_SCHEMA
    )
    return partial_sums.groupBy("experiment_id", "replicate").agg(
        *to_aliased_columns(difference=_MEAN_DIFFERENCE)
    )
