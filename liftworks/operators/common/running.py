"""Skew-resistant running aggregates that distribute hot keys across tasks.

``lag``, ``lead``, as-of lookups, running totals and ranks all aggregate preceding or following rows.
Non-skewed keys use a plain window. Hot keys are range-partitioned, each range is aggregated
independently, and a second pass over per-range summaries propagates results across boundaries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from liftworks.functions.expressions import derive_columns, to_aliased_columns
from liftworks.operators.common.keys import join_null_safe
from liftworks.operators.common.skew import get_target_partition_count, find_hot_keys
from liftworks.session import materialize


@dataclass(frozen=True)
class NearestNonNull:
    """The nearest non-null ``value`` in the preceding rows (following rows if ``after``)."""

    value: str
    after: bool = False

    def over(self, window: str) -> str:
        return f"last({self.value}, true) OVER ({window})"

    def summary(self, order: Sequence[str]) -> str:
        agg_func = "min_by" if self.after else "max_by"
        not_null_filter = f"FILTER (WHERE {self.value} IS NOT NULL)"
        return f"{agg_func}({self.value}, struct({', '.join(order)})) {not_null_filter}"

    def combine(self, within_range: str, cross_range: str) -> str:
        return f"coalesce({within_range}, {cross_range})"


@dataclass(frozen=True)
class RunningSum:
    """The sum of ``value`` over the preceding rows (following rows if ``after``); 0 if none."""

    value: str
    after: bool = False

    def over(self, window: str) -> str:
        return f"coalesce(sum({self.value}) OVER ({window}), 0)"

    def summary(self, order: Sequence[str]) -> str:
        return f"sum({self.value})"

    def combine(self, within_range: str, cross_range: str) -> str:
        return f"{within_range} + coalesce({cross_range}, 0)"


RunningAggregate = NearestNonNull | RunningSum


def with_running_aggregates(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **aggs: RunningAggregate
) -> DataFrame:
    """Add one column per running aggregate, partitioned by ``key``.

    The ``order`` columns must not be null. Tied rows are aggregated in arbitrary order and cannot
    be split across partitions, so end ``order`` with a unique tiebreaker column.
    """
    hot_keys = find_hot_keys(rows, key)
    if not hot_keys:
        return _aggregate_over_window(rows, key, order, aggs)
    non_skewed = _aggregate_over_window(
        rows.filter(f"NOT {hot_keys.predicate}"), key, order, aggs
    )
    return non_skewed.unionByName(
        _aggregate_over_range_partitions(
            rows.filter(hot_keys.predicate), key, order, aggs
        )
    )


def _aggregate_over_window(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    def build_window_spec(after: bool) -> str:
        # Expanding frames take one pass, while shrinking frames are recomputed for every row.
        ordering = ", ".join(
            f"{column} {'DESC' if after else 'ASC'}" for column in order
        )
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"PARTITION BY {', '.join(key)} ORDER BY {ordering} {frame}"

    return derive_columns(
        rows,
        **{name: agg.over(build_window_spec(agg.after)) for name, agg in aggs.items()},
    )


def _aggregate_over_range_partitions(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both branches the same partitioning.
    num_partitions = get_target_partition_count(rows)
    partitioned = rows.repartitionByRange(num_partitions, *key, *order)
    ranges = materialize(derive_columns(partitioned, _range="spark_partition_id()"))
    range_key = [*key, "_range"]

    summaries = ranges.groupBy(*range_key).agg(
        *to_aliased_columns(**{name: agg.summary(order) for name, agg in aggs.items()})
    )
    cross_range_aggs = {
        f"_far_{name}": replace(agg, value=name) for name, agg in aggs.items()
    }
    cross_range = derive_columns(
        _aggregate_over_window(summaries, key, ["_range"], cross_range_aggs),
        _is_cut=f"count(*) OVER (PARTITION BY {', '.join(key)}) > 1",
    )
    # Only a range's first and last keys can span ranges, so at most two rows per partition are broadcast.
    cross_range = broadcast(
        cross_range.filter("_is_cut").select(*range_key, *cross_range_aggs)
    )

    within_range = _aggregate_over_window(
        ranges.repartitionById(num_partitions, "_range"), range_key, order, aggs
    )
    joined = join_null_safe(within_range, cross_range, range_key, "left")
    combined_exprs = {
        name: agg.combine(name, f"_far_{name}") for name, agg in aggs.items()
    }
    return derive_columns(joined, **combined_exprs).drop("_range", *cross_range_aggs)
