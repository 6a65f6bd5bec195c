"""Purchase propensity model based on each user's first-hour activity and profile."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftworks.functions import utc
from liftworks.functions.expressions import derive_columns, to_aliased_columns
from liftworks.operators.common.skew import salted_join
from liftworks.session import materialize
from liftworks.vocabulary import SEGMENT_DIMENSIONS

_COUNTED_TYPES = ("page_view", "click", "signup", "experiment_assignment", "custom")
FEATURES = (*(f"{name}_activity" for name in _COUNTED_TYPES), *SEGMENT_DIMENSIONS)

# Round scores to remove floating-point noise from the order in which tasks sum gradients.
_SCORE_DECIMAL_PLACES = 4

# MLlib requires an iteration limit. This one is high enough that only the tolerance stops training.
_MAX_ITERATIONS = 2**31 - 1


@dataclass(frozen=True)
class HoldoutMetrics:
    """Evaluation metrics on the holdout set; undefined metrics are ``None``."""

    users: int
    purchase_rate: float | None
    mean_score: float | None
    area_under_roc: float | None


def build_first_hour_features(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build a feature row per user with no first-hour purchase, labelled by any later purchase.

    A hash of the user ID marks 25% of users as ``is_holdout``.
    """
    start_times = events.groupBy("user_id").agg(
        *to_aliased_columns(started_at="min(event_ts)")
    )
    elapsed_micros = utc.micros_between("started_at", "event_ts")
    flagged_events = derive_columns(
        salted_join(events, start_times, ["user_id"], spread_by="event_id"),
        is_early=f"{elapsed_micros} < {utc.SECONDS_PER_HOUR * utc.MICROS_PER_SECOND}",
    )
    activity_exprs = {
        f"{name}_activity": f"log1p(count_if(is_early AND event_type = '{name}'))"
        for name in _COUNTED_TYPES
    }
    users = flagged_events.groupBy("user_id").agg(
        *to_aliased_columns(
            is_holdout="sha2(user_id, 256) < '4'",
            purchased="bool_or(event_type = 'purchase')",
            purchased_early="bool_or(is_early AND event_type = 'purchase')",
            **activity_exprs,
        )
    )
    return (
        users.filter("NOT purchased_early")
        .join(profiles, "user_id", "left")
        .select("user_id", "is_holdout", "purchased", *FEATURES)
    )


def train(features: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the non-holdout users.

    Users with identical features and labels are aggregated into one weighted row.
    """
    examples = derive_columns(
        features.filter("NOT is_holdout"), label="double(purchased)"
    )
    example_counts = examples.groupBy(*FEATURES, "label").count()
    # A pseudocount of 0.5 per class keeps the fit well defined when a class has no examples yet.
    prior = features.sparkSession.sql(
        "VALUES (0D, 0.5D), (1D, 0.5D) AS prior(label, count)"
    )
    weighted_examples = example_counts.unionByName(prior, allowMissingColumns=True)
    stages = [
        FeatureHasher(inputCols=list(FEATURES), outputCol="features", numFeatures=4096),
        LogisticRegression(
            weightCol="count", regParam=0.01, maxIter=_MAX_ITERATIONS, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(materialize(weighted_examples))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predict each user's purchase probability."""
    probability = F.round(vector_to_array("probability")[1], _SCORE_DECIMAL_PLACES)
    return model.transform(features).select(
        "user_id", "is_holdout", "purchased", probability.alias("score")
    )


def evaluate_holdout(scores: DataFrame) -> HoldoutMetrics:
    """Compute evaluation metrics for the holdout users.

    Rounding leaves few enough distinct scores to rank in a single window partition.
    """
    counts_by_score = (
        scores.filter("is_holdout")
        .groupBy("is_holdout", "score")
        .agg(
            *to_aliased_columns(
                buyers="count_if(purchased)", others="count_if(NOT purchased)"
            )
        )
    )
    ranked = derive_columns(
        counts_by_score,
        outranked="sum(others) OVER (PARTITION BY is_holdout ORDER BY score) - others / 2",
    )
    (metrics,) = ranked.selectExpr(
        "coalesce(sum(buyers + others), 0)",
        "sum(buyers) / sum(buyers + others)",
        "sum(score * (buyers + others)) / sum(buyers + others)",
        "try_divide(sum(buyers * outranked), double(sum(buyers)) * sum(others))",
    ).collect()
    return HoldoutMetrics(*metrics)
