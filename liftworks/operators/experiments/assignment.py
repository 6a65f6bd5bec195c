"""Stateless variant assignment based on a hash of the experiment and user IDs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from liftworks.functions.expressions import derive_columns, double, to_aliased_columns
from liftworks.functions.hashing import assignment_bucket
from liftworks.operators.common.keys import fits_broadcast
from liftworks.operators.common.skew import (
    get_target_partition_count,
    salted_join,
    spread,
)
from liftworks.operators.experiments.definitions import (
    explode_variants,
    get_valid_definitions,
    weight_sum_expr,
)


class TrafficPlan:
    """Assigns users to the variants of valid experiment definitions.

    Each variant maps to a range of buckets, so the variant lookup is a join. The ranges are
    broadcast if their measured size is within the limit; otherwise a shuffle join is used.
    """

    def __init__(self, definitions: DataFrame):
        self._valid = get_valid_definitions(definitions)
        self._ranges = _build_bucket_ranges(self._valid)
        self._is_small = fits_broadcast(self._ranges)

    def assign(
        self, users: DataFrame, except_for: DataFrame | None = None
    ) -> DataFrame:
        """Assign each user a bucket and variant in every experiment.

        ``except_for`` lists (``experiment_id``, ``user_id``) pairs to exclude. They are removed
        before users are exploded by experiment, which avoids shuffling the full set of pairs.
        """
        users = spread(users.select("user_id"), "user_id")
        ids_expr = "ids"
        if except_for is not None:
            exclusions = salted_join(
                except_for,
                self._valid,
                ["experiment_id"],
                spread_by="user_id",
                how="left_semi",
            )
            user_exclusions = exclusions.groupBy("user_id").agg(
                *to_aliased_columns(done="collect_set(experiment_id)")
            )
            users = users.join(user_exclusions, "user_id", "left")
            ids_expr = "coalesce(array_except(ids, done), ids)"
        pairs = self._with_ids(users).selectExpr(
            f"explode({ids_expr}) AS experiment_id", "user_id"
        )
        return self.with_variant(pairs)

    def assign_exclusively(self, users: DataFrame) -> DataFrame:
        """Assign each user a variant in exactly one experiment.

        Rendezvous hashing selects the experiment with the highest hash for the user, so adding
        or removing an experiment never moves users between the others. This hash is independent
        of the bucketing hash, so each experiment's traffic split stays unbiased.
        """
        users = spread(users.select("user_id"), "user_id")
        max_hash_expr = (
            "array_max(transform(ids, id -> struct(xxhash64(user_id, id), id)))"
        )
        selected_experiments = (
            derive_columns(
                self._with_ids(users).filter("size(ids) > 0"), best=max_hash_expr
            )
            .groupBy("user_id")
            .agg(*to_aliased_columns(experiment_id="max(best).id"))
        )
        return self.with_variant(selected_experiments).drop("bucket")

    def with_variant(self, pairs: DataFrame) -> DataFrame:
        """Add ``bucket`` and ``variant``; the variant is null without a valid definition."""
        ranges = broadcast(self._ranges) if self._is_small else self._ranges
        in_range = "experiment_id = defined_id AND bucket >= from_bucket AND bucket < to_bucket"
        return (
            derive_columns(pairs, bucket=assignment_bucket("experiment_id", "user_id"))
            .join(ranges, expr(in_range), "left")
            .drop("defined_id", "from_bucket", "to_bucket")
        )

    def _with_ids(self, users: DataFrame) -> DataFrame:
        """Add all experiment ``ids`` to each user, with one row per ID if too large to broadcast."""
        if self._is_small:
            experiment_ids = self._valid.selectExpr(
                "collect_list(experiment_id)"
            ).scalar()
            return users.withColumn("ids", experiment_ids)
        salt_count = get_target_partition_count(users)
        salted = derive_columns(users, lane=f"pmod(hash(user_id), {salt_count})")
        replicated = self._valid.selectExpr(
            "array(experiment_id) AS ids",
            f"explode(sequence(0, {salt_count - 1})) AS lane",
        )
        return salted.join(replicated.hint("merge"), "lane").drop("lane")


def _build_bucket_ranges(valid_definitions: DataFrame) -> DataFrame:
    """Map each bucket to the first variant whose cumulative weight exceeds it, or else the last.

    A range starts at the maximum preceding total, since a negative weight can decrease the total.
    """
    cumulative_weights = (
        f"transform(variants, (_, i) -> {weight_sum_expr('slice(variants, 1, i + 1)')})"
    )
    return (
        derive_columns(valid_definitions, totals=cumulative_weights)
        .selectExpr(
            "experiment_id",
            "totals",
            "posexplode(variants.name) AS (position, variant)",
        )
        .selectExpr(
            "experiment_id AS defined_id",
            "variant",
            "coalesce(array_max(slice(totals, 1, position)), 0D) AS from_bucket",
            "if(position = size(totals) - 1, double('inf'), totals[position]) AS to_bucket",
        )
    )


def check_traffic_split(
    users: DataFrame, definitions: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Compare the share of ``users`` each variant would receive with its configured weight."""
    arm_counts = (
        TrafficPlan(definitions)
        .assign(users)
        .groupBy("experiment_id", "variant")
        .count()
    )
    arms = explode_variants(definitions).join(
        arm_counts, ["experiment_id", "variant"], "left"
    )
    shares = arms.selectExpr(
        "experiment_id",
        "variant",
        "weight",
        "coalesce(count, 0) AS users",
        "coalesce(count / sum(count) OVER (PARTITION BY experiment_id), 0) AS share",
    )
    return derive_columns(
        shares, within_tolerance=f"abs(share - weight) <= {double(tolerance)}"
    )


def audit_assignments(assignments: DataFrame, definitions: DataFrame) -> DataFrame:
    """Recompute each assignment's expected variant and compare it with the logged variant."""
    logged_assignments = assignments.withColumnRenamed("variant", "logged_variant")
    return (
        TrafficPlan(definitions)
        .with_variant(logged_assignments)
        .selectExpr(
            "event_id",
            "user_id",
            "experiment_id",
            "logged_variant",
            "variant AS expected_variant",
            """CASE WHEN experiment_id IS NULL OR logged_variant IS NULL THEN 'incomplete'
                WHEN variant IS NULL THEN 'no_valid_definition'
                WHEN variant != logged_variant THEN 'mismatch'
                ELSE 'match' END AS status""",
        )
    )


def build_missing_assignment_events(
    users: DataFrame, definitions: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Build an event, timestamped now, for each user and valid experiment not in ``assignments``."""
    return (
        TrafficPlan(definitions)
        .assign(users, except_for=assignments)
        .selectExpr(
            "md5(to_json(array('experiment_assignment', experiment_id, user_id))) AS event_id",
            "user_id",
            "'experiment_assignment' AS event_type",
            "current_timestamp() AS event_ts",
            "to_json(struct(experiment_id, variant)) AS properties",
            "experiment_id",
            "variant",
        )
    )
