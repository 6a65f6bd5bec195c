"""Bayesian analysis of arm counts. Each conversion rate has a uniform prior and a Beta posterior."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf, struct

from liftworks.functions.expressions import to_aliased_columns
from liftworks.functions.kernels import beta
from liftworks.operators.experiments.definitions import explode_variants
from liftworks.operators.experiments.outcomes import ARM_KEYS
from liftworks.operators.experiments.significance import (
    HAS_BOTH_ARMS,
    PAIR_COUNT_COLUMNS,
    DEFAULT_RULES,
    DecisionRules,
    pivot_arms,
)


def compare_posteriors(
    arms: DataFrame, rules: DecisionRules = DEFAULT_RULES
) -> DataFrame:
    """Compute P(treatment > control) and a credible interval for the difference in rates."""
    confidence_level = rules.confidence_level
    result_cols = ["prob_treatment_better", "credible_lower", "credible_upper"]

    @pandas_udf(", ".join(f"{name} double" for name in result_cols))
    def compare_arms(pair_counts: pd.DataFrame) -> pd.DataFrame:
        rows = [
            beta.compare_beta_posteriors(
                beta.Posterior(*counts[:2]),
                beta.Posterior(*counts[2:]),
                confidence_level,
            )
            for counts in pair_counts.itertuples(index=False)
        ]
        return pd.DataFrame(rows, columns=result_cols)

    return (
        pivot_arms(arms, rules=rules)
        .where(HAS_BOTH_ARMS)
        .withColumn("comparison", compare_arms(struct(*PAIR_COUNT_COLUMNS)))
        .selectExpr(
            "experiment_id",
            "(control_conversions + 1) / (control_users + 2) AS control_mean",
            "(treatment_conversions + 1) / (treatment_users + 2) AS treatment_mean",
            "comparison.*",
        )
    )


def thompson_weights(arms: DataFrame, definitions: DataFrame) -> DataFrame:
    """Compute ``next_weight``, each defined variant's probability of being best in its experiment."""

    @pandas_udf("array<double>")
    def compute_weights(users: pd.Series, conversions: pd.Series) -> pd.Series:
        posteriors = (
            list(map(beta.Posterior, *counts)) for counts in zip(users, conversions)
        )
        return pd.Series(map(beta.chances_of_being_best, posteriors))

    # collect_list is safe here: each group holds the variants from a single definition row.
    experiments = (
        explode_variants(definitions)
        .join(arms, list(ARM_KEYS), "left")
        .fillna(0, ["users", "conversions"])
        .groupBy("experiment_id")
        .agg(
            *to_aliased_columns(
                arms="sort_array(collect_list(struct(variant, users, conversions)))"
            )
        )
    )
    return (
        experiments.withColumn(
            "weights", compute_weights("arms.users", "arms.conversions")
        )
        .selectExpr(
            "experiment_id", "inline(arrays_zip(arms, weights)) AS (arm, next_weight)"
        )
        .select("experiment_id", "arm.*", "next_weight")
    )
