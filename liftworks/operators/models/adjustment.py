"""Covariate-adjusted treatment effects estimated with ridge logistic regression."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from liftworks.functions.expressions import (
    derive_columns,
    to_aliased_columns,
    text,
    sql_string_list,
)
from liftworks.functions.kernels import logistic
from liftworks.operators.common.keys import broadcast_if_small
from liftworks.operators.experiments import outcomes
from liftworks.operators.experiments.significance import DEFAULT_RULES, DecisionRules
from liftworks.sources.scratch import store

COVARIATES = ("device", "channel")

# Newton's method converges quadratically, so a log-odds step this small leaves negligible error.
_STEP_TOLERANCE = 1e-5


def estimate_adjusted_effects(
    events: DataFrame,
    profiles: DataFrame,
    covariates: Sequence[str] = COVARIATES,
    rules: DecisionRules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate each experiment's odds ratio and mean predicted rates under control and treatment.

    The model has an intercept, a treatment indicator and one-hot encoded covariates. It minimizes
    log loss plus half the sum of squared coefficients, excluding the intercept. Users with
    identical features are aggregated into one cell. Each Newton step covers all experiments: Spark
    sums the gradient and Hessian over the cells, and a task solves each experiment's sparse system.
    """
    cell_counts = store(_count_cells(events, profiles, covariates, rules))
    experiments = (
        cell_counts.groupBy("experiment_id")
        .agg(
            *to_aliased_columns(
                smaller_arm="least(sum(users * treated), sum(users * (1 - treated)))",
                rate="sum(conversions) / sum(users)",
            )
        )
        .where(f"smaller_arm >= {rules.min_sample_size} AND rate > 0 AND rate < 1")
    )
    covariate_terms = "".join(
        f", concat({text(name + ':')}, {name})" for name in covariates
    )
    terms_expr = f"array_compact(array('intercept', if(treated = 1, 'treated', NULL){covariate_terms}))"
    cells = derive_columns(cell_counts, terms=terms_expr)

    terms = cells.selectExpr("experiment_id", "explode(terms) AS term").distinct()
    initial_value = "if(term = 'intercept', ln(rate / (1 - rate)), 0) AS value"
    coefficients = store(
        terms.join(experiments, "experiment_id").selectExpr(
            *terms.columns, initial_value
        )
    )
    while True:
        coefficients = store(
            _run_newton_step(cells, coefficients, terms_per_cell=len(covariates) + 2)
        )
        if coefficients.where(f"abs(step) > {_STEP_TOLERANCE}").isEmpty():
            break

    def mean_rate_expr(treated: int) -> str:
        return f"sum(users / (1 + exp(-margin - ({treated} - treated) * effect))) / sum(users)"

    effects = coefficients.where("term = 'treated'").selectExpr(
        "experiment_id", "value AS effect"
    )
    return (
        _with_margins(cells, coefficients)
        .join(broadcast_if_small(effects), "experiment_id")
        .groupBy("experiment_id")
        .agg(
            *to_aliased_columns(
                users="sum(users)",
                odds_ratio="exp(first(effect))",
                control_rate=mean_rate_expr(0),
                treatment_rate=mean_rate_expr(1),
            )
        )
    )


def _count_cells(
    events: DataFrame,
    profiles: DataFrame,
    covariates: Sequence[str],
    rules: DecisionRules,
) -> DataFrame:
    treated_expr = f"int(variant = {text(rules.treatment)})"
    # The prefix prevents real values from colliding with the placeholder for nulls.
    level_exprs = {
        name: f"coalesce(concat('=', {name}), 'missing')" for name in covariates
    }
    return (
        outcomes.get_enrolments(outcomes.extract_assignments(events))
        .where(f"variant IN ({sql_string_list([rules.control, rules.treatment])})")
        .join(
            outcomes.get_converted_users(events, rules.conversion_event),
            "user_id",
            "left",
        )
        .join(profiles, "user_id", "left")
        .groupBy(
            "experiment_id", *to_aliased_columns(treated=treated_expr, **level_exprs)
        )
        .agg(
            *to_aliased_columns(users="count(*)", conversions="count_if(is_converted)")
        )
    )


def _with_margins(cells: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Return the cells of the fitted experiments with their predicted log-odds as ``margin``."""
    cell_terms = derive_columns(cells, term="explode(terms)").join(
        coefficients, ["experiment_id", "term"]
    )
    cell_columns = ["experiment_id", "terms", "treated", "users", "conversions"]
    return cell_terms.groupBy(*cell_columns).agg(
        *to_aliased_columns(margin="sum(value)")
    )


def _run_newton_step(
    cells: DataFrame, coefficients: DataFrame, terms_per_cell: int
) -> DataFrame:
    """Run one damped Newton step, returning each term's updated ``value`` and its ``step``."""

    def update_coefficients(entries: pd.DataFrame) -> pd.DataFrame:
        diagonal = entries[entries["term"] == entries["other"]]
        get_term_indices = pd.Index(diagonal["term"]).get_indexer
        ridge_penalty = (diagonal["term"] != "intercept").to_numpy(float)
        step = logistic.newton_step(
            get_term_indices(entries["term"]),
            get_term_indices(entries["other"]),
            entries["curvature"].to_numpy(),
            ridge_penalty,
            diagonal["slope"].to_numpy() + ridge_penalty * diagonal["value"].to_numpy(),
        )
        step *= logistic.damped_step_size(np.sort(abs(step))[-terms_per_cell:].sum())
        return diagonal[["experiment_id", "term"]].assign(
            value=diagonal["value"] - step, step=step
        )

    predictions = derive_columns(
        _with_margins(cells, coefficients), rate="1 / (1 + exp(-margin))"
    )
    derivatives = (
        derive_columns(
            derive_columns(predictions, term="explode(terms)"), other="explode(terms)"
        )
        .groupBy("experiment_id", "term", "other")
        .agg(
            *to_aliased_columns(
                curvature="sum(users * rate * (1 - rate))",
                slope="sum(users * rate - conversions)",
            )
        )
    )
    systems = derivatives.join(coefficients, ["experiment_id", "term"]).groupBy(
        "experiment_id"
    )
    schema = "experiment_id string, term string, value double, step double"
    return systems.applyInPandas(update_coefficients, schema)
