"""Streaming experiment analysis that handles out-of-order assignments and purchases."""

from pyspark.sql import DataFrame

from liftworks.functions.expressions import derive_columns, to_aliased_columns, text
from liftworks.functions.utc import SECONDS_PER_HOUR, period_number
from liftworks.operators.common.keys import prefilter_by_batch_keys, join_null_safe
from liftworks.operators.experiments import outcomes
from liftworks.operators.experiments.significance import (
    PAIR_COUNT_COLUMNS,
    DEFAULT_RULES,
    DecisionRules,
    compute_decisions,
    pivot_arms,
)
from liftworks.session import materialize
from liftworks.sources import schemas
from liftworks.sources.tables import PartitionedTable, UpsertTable, VersionedTable
from liftworks.streaming.runner import LiveTable, StreamRun

_COUNTS_SCHEMA = "experiment_id string, " + ", ".join(
    f"{name} bigint" for name in PAIR_COUNT_COLUMNS
)
_ALERTS_SCHEMA = (
    "experiment_id string, previous_decision string, decision string, p_value double,"
    " raised_at timestamp"
)
_MATCHES_SCHEMA = (
    "event_id string, user_id string, experiment_id string, variant string,"
    " assigned_at timestamp, converted_at timestamp"
)

# Number of salt buckets used to spread the assignments of a hot user ID across state keys.
_NUM_BUCKETS = 8


class ExperimentMonitor:
    """Updates ``decisions`` after each batch and appends to ``alerts`` when a decision changes."""

    def __init__(
        self, events: DataFrame, run: StreamRun, rules: DecisionRules = DEFAULT_RULES
    ):
        def get_table(name: str, schema: str) -> VersionedTable:
            return VersionedTable(events.sparkSession, f"{run.output}/{name}", schema)

        self._events = events
        self._run = run
        self._rules = rules
        self._counts = get_table("experiment_counts", _COUNTS_SCHEMA)
        self.decisions = get_table(
            "decisions", f"{_COUNTS_SCHEMA}, p_value double, decision string"
        )
        self.alerts = get_table("alerts", _ALERTS_SCHEMA)

    def start(self) -> LiveTable:
        return self._run.start_exactly_once(
            self._gains(), self._advance, self.decisions, "append"
        )

    def _advance(self, batch_df: DataFrame, version: int) -> None:
        """Commit ``version`` to each table, skipping those that committed it before a restart."""
        # Consume the batch even if its counts are already written, or Spark won't commit its state.
        counts = materialize(self._new_counts(batch_df))
        if self._counts.version() != version:
            self._counts.replace(counts, version)
        decisions = compute_decisions(self._counts.read(), self._rules)
        if version > 1 and self.alerts.version() != version:
            self.alerts.append(self._changes_in(decisions), version)
        self.decisions.replace(decisions, version)

    def _gains(self) -> DataFrame:
        """Return a stream of user and conversion count deltas for each arm.

        A stateful join matches assignments to first conversions by key. A conversion is emitted
        once both sides have arrived, and each batch looks up state only for its own users.
        """
        assignments = outcomes.extract_assignments(self._events)
        conversions = self._events.filter(
            f"event_type = {text(self._rules.conversion_event)}"
        )
        salt_expr = f"pmod(hash(event_id), {_NUM_BUCKETS}) AS lane"
        first_conversions = (
            conversions.selectExpr("user_id", salt_expr)
            .distinct()
            .drop("lane")
            .distinct()
        )
        replicated_conversions = derive_columns(
            first_conversions, lane=f"explode(sequence(0, {_NUM_BUCKETS - 1}))"
        )
        salted_assignments = assignments.selectExpr(
            "user_id", salt_expr, *outcomes.ARM_KEYS
        )
        converted = salted_assignments.join(replicated_conversions, ["user_id", "lane"])
        return assignments.selectExpr(
            *outcomes.ARM_KEYS, "1 AS users", "0 AS conversions"
        ).union(converted.selectExpr(*outcomes.ARM_KEYS, "0", "1"))

    def _new_counts(self, batch_df: DataFrame) -> DataFrame:
        agg_exprs = to_aliased_columns(
            users="sum(users)", conversions="sum(conversions)"
        )
        deltas = batch_df.groupBy(*outcomes.ARM_KEYS).agg(*agg_exprs)
        return (
            pivot_arms(deltas, rules=self._rules)
            .unionByName(self._counts.read())
            .groupBy("experiment_id")
            .agg(
                *to_aliased_columns(
                    **{name: f"sum({name})" for name in PAIR_COUNT_COLUMNS}
                )
            )
        )

    def _changes_in(self, decisions: DataFrame) -> DataFrame:
        previous = self.decisions.read().selectExpr(
            "experiment_id", "decision AS previous_decision"
        )
        return (
            join_null_safe(decisions, previous, ["experiment_id"], "inner")
            .filter("decision != previous_decision")
            .selectExpr(
                "experiment_id",
                "previous_decision",
                "decision",
                "p_value",
                "current_timestamp() AS raised_at",
            )
        )


def match_conversions(
    events: DataFrame, run: StreamRun, window_hours: int = 168
) -> LiveTable:
    """Upsert assignments followed by a purchase within ``window_hours`` into ``conversions``.

    A stream-stream join would pair every assignment of a hot user ID with each of its purchases, so
    events are stored in a table partitioned into window-length periods instead. A later batch can
    add a match or make its conversion time earlier, but never remove it. Each batch therefore reads
    only its own and adjacent partitions, regardless of the size of the history.
    """
    spark = events.sparkSession
    matches = UpsertTable(
        spark, f"{run.output}/conversions", _MATCHES_SCHEMA, ["event_id"]
    )
    period_expr = period_number("event_ts", window_hours * SECONDS_PER_HOUR)
    history = PartitionedTable(
        spark, f"{run.output}/events_by_period", schemas.RAW_EVENTS, period_expr
    )

    def upsert_conversions(batch_df: DataFrame, version: int) -> None:
        if history.version() != version:
            history.compact_if_due()
            history.append(batch_df, version)
        affected_events = history.changes(version - 1, version)
        if version > 1:
            lookup_keys = affected_events.selectExpr(
                "user_id",
                f"explode(sequence({period_expr} - 1, {period_expr} + 1)) AS period",
            )
            changed_periods = history.parts_changed_by(version)
            periods = {
                period + offset for period in changed_periods for offset in (-1, 0, 1)
            }
            prior_events = derive_columns(
                history.read_parts(periods, version - 1), period=period_expr
            )
            prior_events = materialize(
                prefilter_by_batch_keys(
                    prior_events, lookup_keys, ["user_id", "period"]
                )
            )
            affected_events = affected_events.unionByName(prior_events.drop("period"))
        matches.upsert(
            outcomes.get_conversions_within_window(affected_events, window_hours),
            version,
        )

    return run.start_exactly_once(
        events.filter(outcomes.IS_ASSIGNMENT_OR_PURCHASE), upsert_conversions, matches
    )
