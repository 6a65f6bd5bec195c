"""Ingestion paths for the event table: request collection, bulk loads and experiment enrolment."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from liftworks.functions.expressions import derive_columns
from liftworks.operators.common.keys import deduplicate_by_key
from liftworks.operators.experiments.assignment import build_missing_assignment_events
from liftworks.operators.experiments.definitions import validate_definitions
from liftworks.operators.experiments.outcomes import extract_assignments
from liftworks.operators.ingest import loads as load_ops
from liftworks.operators.ingest import requests as request_ops
from liftworks.plans.outputs import warn_about
from liftworks.session import materialize
from liftworks.sources import schemas
from liftworks.sources.event_table import EventTable
from liftworks.sources.scratch import store
from liftworks.sources.tables import VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NewIds:
    """A batch's new request IDs, and its event IDs not present in table version ``as_of``."""

    requests: DataFrame
    events: DataFrame
    as_of: int


class Collector:
    """Validates captured requests and stores their deduplicated events.

    Rejected requests are written to ``output/rejected_requests``. If ``with_receipts`` is enabled,
    every request also gets a row in ``output/receipts``.
    """

    def __init__(self, table: EventTable, output: str, with_receipts: bool = True):
        self.table = table
        self.with_receipts = with_receipts
        self.rejected = VersionedTable(
            table.spark, f"{output}/rejected_requests", schemas.REJECTED_REQUESTS
        )
        self.receipts = VersionedTable(
            table.spark, f"{output}/receipts", schemas.RECEIPTS
        )

    def collect(
        self,
        requests: DataFrame,
        new_ids: NewIds | None = None,
        checked: DataFrame | None = None,
    ) -> DataFrame:
        """Ingest requests and return the appended events, each with its source request.

        The tables are scanned for existing IDs unless the caller supplies ``new_ids``. Pass
        ``checked`` to reuse an already materialized ``check_requests`` result.
        """

        def append_new_requests(table: VersionedTable, df: DataFrame) -> None:
            table.compact_if_due()
            if new_ids:
                table.append(df.join(new_ids.requests, "request_id", "left_semi"))
            else:
                table.append_new(df, ["request_id"])

        if checked is None:
            checked = materialize(request_ops.check_requests(requests))
        append_new_requests(self.rejected, request_ops.get_rejected_requests(checked))
        accepted = request_ops.get_accepted_events(checked)
        order_by = request_ops.ARRIVAL_ORDER
        if new_ids:
            version = new_ids.as_of + 1
            deduplicated = deduplicate_by_key(accepted, ["event_id"], order_by)
            new_events = deduplicated.join(new_ids.events, "event_id", "left_semi")
        else:
            version = self.table.next_version()
            new_events = self.table.first_arrivals(accepted, order_by)
        if self.with_receipts:
            # Write receipts first: once events are stored, a retry would report them as duplicates.
            new_events = materialize(new_events)
            append_new_requests(
                self.receipts, request_ops.receipts(checked, new_events)
            )
        return self.table.store(new_events, version)

    def collected(self) -> DataFrame:
        """Return all events ingested from requests, as originally returned by ``collect``."""
        event_log = VersionedTable(
            self.table.spark, self.table.location.path, schemas.COLLECTED_EVENTS
        )
        return event_log.changes(0, event_log.version() or 0).filter(
            "request_id IS NOT NULL"
        )


@dataclass(frozen=True)
class LoadReport:
    """Inserted and skipped row counts for a load, and the live table's resulting row count."""

    inserted: int
    skipped: int
    total_stored: int


def load_events(loads: DataFrame, table: EventTable, output: str) -> LoadReport:
    """Append the first arrival of every new id. Incomplete rows go to ``output/refused_rows``."""
    rejected_table = VersionedTable(
        table.spark, f"{output}/refused_rows", schemas.REFUSED_ROWS
    )
    rejected_table.append_new(
        load_ops.get_rejected_rows(loads), ["load_id", "arrival_no"]
    )
    version = table.next_version()
    new_events = table.first_arrivals(
        load_ops.get_valid_events(loads), load_ops.ARRIVAL_ORDER
    )
    inserted, submitted, total = _count_rows_per_table(
        table.store(new_events, version), loads, table.read()
    )
    report = LoadReport(inserted, submitted - inserted, total)
    log.info("%s", report)
    return report


def enrol_users(
    users: DataFrame, definitions: DataFrame, table: EventTable
) -> DataFrame:
    """Append and return the missing assignment events for each user and valid experiment."""
    invalid_definitions = validate_definitions(definitions).filter("status != 'valid'")
    warn_about(
        invalid_definitions.select("experiment_id", "status"),
        log,
        "invalid definition is ignored",
    )
    version = table.next_version()
    existing_assignments = extract_assignments(table.ever_stored())
    with table.draft(
        build_missing_assignment_events(users, definitions, existing_assignments)
    ) as draft:
        # Clients supply their own IDs, which may collide with the IDs generated here.
        events, colliding_ids = draft.events, table.stored_ids(draft.events)
        if colliding_ids.isEmpty():
            return table.store(draft, version)
        while not colliding_ids.isEmpty():
            rehashed = events.join(
                derive_columns(colliding_ids, other="md5(event_id)"), "event_id", "left"
            )
            events = store(
                derive_columns(rehashed, event_id="coalesce(other, event_id)").drop(
                    "other"
                )
            )
            colliding_ids = table.stored_ids(events)
    # All events share one timestamp. Unless Spark sees it as a constant, it orders them by sorting
    # entire splits of the compressed files, which expand to many times their size in memory.
    return table.store(derive_columns(events, event_ts="current_timestamp()"), version)


def _count_rows_per_table(*dfs: DataFrame) -> tuple[int, ...]:
    tagged_dfs = (df.selectExpr(f"{i} AS source") for i, df in enumerate(dfs))
    count_exprs = (f"count_if(source = {i})" for i in range(len(dfs)))
    return tuple(reduce(DataFrame.union, tagged_dfs).selectExpr(*count_exprs).first())
