"""Compact the small files that continuous ingestion creates in the event table."""

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from liftworks.sources.event_table import (
    EventTable,
    repartition_events,
    count_partition_rows,
)
from liftworks.sources.files import list_input_files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CompactionReport:
    """File and event counts for the live table before and after compaction."""

    files_before: int
    events_before: int
    files_after: int
    events_after: int


def compact_events(table: EventTable) -> CompactionReport:
    """Rewrite the live events, unchanged, into a small number of files per event date and type.

    The new files are published atomically once fully written, and ingestion can run concurrently.
    """
    version = table.version() or 0
    events = table.read(version)
    # Reserve the version before the first scan, or a concurrent append could claim it.
    version = table.reserve_snapshot(version)
    partition_counts = count_partition_rows(events)
    compacted = table.rewrite(repartition_events(events, partition_counts), version)
    report = _aggregate_report(
        list_input_files(events).selectExpr("1 AS files_before"),
        partition_counts.selectExpr("events AS events_before"),
        list_input_files(compacted).selectExpr("1 AS files_after"),
        compacted.selectExpr("1 AS events_after"),
    )
    log.info("%s", report)
    return report


def _aggregate_report(*metric_dfs: DataFrame) -> CompactionReport:
    """Sum the single-column metric DataFrames in one aggregation."""
    metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    totals = metrics.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in metrics.columns)
    )
    return CompactionReport(**totals.first().asDict())
