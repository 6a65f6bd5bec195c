"""Archive expired events from the live table."""

import datetime
import logging

from liftworks.functions.expressions import derive_columns, sql_string_list
from liftworks.functions.utc import utc_date
from liftworks.sources.event_table import EventTable, is_live_expr

log = logging.getLogger(__name__)


def archive_events(table: EventTable, retention_days: int = 30) -> datetime.date | None:
    """Move events dated before the cutoff to the table's archive, and return the cutoff.

    The cutoff is ``retention_days`` before the latest ingestion date, so clock skew in event
    timestamps cannot affect it. Events are removed from the live table atomically after the archive
    is written, and a rerun archives only missing events. Retained events are not rewritten.
    Archived IDs are still used for deduplication, and ingestion can run concurrently.
    """
    version = table.version() or 0
    live_events = derive_columns(table.read(version), event_date=utc_date("event_ts"))
    cutoff_expr = f"date_sub({utc_date('max(ingested_at)')}, {retention_days})"
    cutoff, has_expired = live_events.selectExpr(
        cutoff_expr, f"min(event_date) < {cutoff_expr}"
    ).first()
    if not has_expired:
        return cutoff

    expired = live_events.filter(f"NOT {is_live_expr(cutoff)}")
    if table.archive.exists():
        # Only one row per date is collected, and filtering on literal dates enables partition pruning.
        dates = sql_string_list(
            day
            for (day,) in expired.selectExpr("string(event_date)").distinct().collect()
        )
        archived = table.read_archive().filter(f"string(event_date) IN ({dates})")
        expired = expired.join(archived, "event_id", "left_anti")
    table.add_to_archive(expired)
    table.expire(cutoff, version)
    log.info("archived the events before %s", cutoff)
    return cutoff
