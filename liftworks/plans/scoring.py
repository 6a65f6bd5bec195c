"""Train the purchase propensity model and score users with a saved model."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from liftworks.operators.models import propensity
from liftworks.session import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """The saved model's location, predicted scores and holdout metrics."""

    model_location: str
    scores: DataFrame
    quality: propensity.HoldoutMetrics


def train_propensity(
    events: DataFrame, profiles: DataFrame, output: str
) -> TrainingResult:
    """Fit the model, save it under ``output/propensity_models`` and evaluate it on the holdout."""
    features = materialize(propensity.build_first_hour_features(events, profiles))
    model = propensity.train(features)
    model_location = f"{output}/propensity_models/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    model.save(model_location)
    scores = propensity.score(model, features)
    metrics = propensity.evaluate_holdout(scores)
    log.info("%s", metrics)
    return TrainingResult(model_location, scores, metrics)


def score_users(
    events: DataFrame, profiles: DataFrame, model_location: str
) -> DataFrame:
    """Score the users in an event log with a previously trained model."""
    features = propensity.build_first_hour_features(events, profiles)
    return propensity.score(PipelineModel.load(model_location), features)
