"""The append-only event log, deduplicated by ``event_id``.

Each append is a small, unpartitioned version. Compaction merges them into a snapshot partitioned
by event date and type, which allows partition pruning on either. Retention rewrites no data: it
writes a ``cutoff-N-DATE`` marker file that expires events before that date in versions up to N.
"""

import datetime
import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr

from liftworks.functions.expressions import (
    derive_columns,
    to_aliased_columns,
    sql_string_list,
)
from liftworks.functions.utc import utc_date
from liftworks.operators.common.keys import (
    broadcast_if_small,
    prefilter_by_batch_keys,
    deduplicate_by_key,
)
from liftworks.operators.common.skew import get_target_partition_count
from liftworks.session import materialize
from liftworks.sources import schemas, scratch
from liftworks.sources.files import Location
from liftworks.sources.tables import CHANGE_FOLDER_GLOB, VersionedTable
from liftworks.vocabulary import EVENT_TYPES

# Compaction splits a (date, type) partition with more events than this into multiple files.
EVENTS_PER_FILE = 2_000_000

_DESCRIPTOR_FILE = "_event_table.json"
_CUTOFF_MARKER_PATTERN = re.compile(r"cutoff-(\d+)-(.+)")
_COLUMNS = (*schemas.EVENT_COLUMNS, "ingested_at")
_PARTITION_COLUMNS = ("event_date", "known_type")


@dataclass(frozen=True)
class StagedEvents:
    """Events written to a table's staging directory, ``folder``, but not yet committed."""

    events: DataFrame
    folder: Location


class EventTable(VersionedTable):
    """A versioned table of live events, with an archive for events past retention.

    Opening a table creates it if it does not exist. A new table starts empty, or from the Parquet
    events at ``history``, which are treated as version 0, read in place and never modified. The
    ``archive`` defaults to a subdirectory of the table. Both paths persist in the table descriptor.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        history: str | None = None,
        archive: str | None = None,
    ):
        super().__init__(spark, location, schemas.RAW_EVENTS)
        path_args = {"history": history, "archive": archive}
        requested_paths = {
            name: Location(spark, path).absolute()
            for name, path in path_args.items()
            if path
        }
        if not self.is_at(spark, location):
            self._check_creatable(history)
        stored_paths = json.loads(
            self.location.note_once(_DESCRIPTOR_FILE, json.dumps(requested_paths))
        )
        for name, path in requested_paths.items():
            if path != stored_paths.get(name):
                raise ValueError(
                    f"{location} was created with the {name} {stored_paths.get(name)}"
                )
        self.history = stored_paths.get("history")
        self.archive = Location(
            spark, stored_paths.get("archive") or f"{location}/archive"
        )

    @staticmethod
    def is_at(spark: SparkSession, location: str) -> bool:
        """Return whether ``location`` holds an event table, identified by its descriptor file."""
        return Location(spark, f"{location}/{_DESCRIPTOR_FILE}").exists()

    def read(self, version: int | None = None) -> DataFrame:
        """Read the live events as of ``version``, which defaults to the latest."""
        (snapshot, changes), cutoffs = self._parts(version), self._cutoffs()
        scans = [
            self._read_start(path, _get_applicable_cutoff(path, cutoffs))
            for path in snapshot
        ]
        for cutoff, paths in groupby(
            changes, lambda path: _get_applicable_cutoff(path, cutoffs)
        ):
            scans.append(self._scan(list(paths)).filter(is_live_expr(cutoff)))
        return reduce(DataFrame.union, scans or [self._scan([])])

    def sources_from_now(self) -> list[tuple[str, str]]:
        """Return (path, SQL predicate) pairs that select the currently live events and all
        future appends. Streams and catalog views use these to stay in sync with the table.
        """
        base_paths = self._parts(None)[0]
        cutoffs = self._cutoffs()
        version_expr = r"bigint(regexp_extract(_metadata.file_path, r'(\d+)/[^/]*$'))"
        change_filters = [
            f"{version_expr} > {_parse_version(path)}" for path in base_paths
        ]
        change_filters += (
            f"({version_expr} > {n} OR {is_live_expr(date)})"
            for n, date in cutoffs.items()
        )
        return [
            *(
                (path, is_live_expr(_get_applicable_cutoff(path, cutoffs)))
                for path in base_paths
            ),
            (
                f"{self.location.path}/{CHANGE_FOLDER_GLOB}",
                " AND ".join(change_filters) or "true",
            ),
        ]

    def expire(self, cutoff: datetime.date, version: int) -> None:
        """Atomically expire events before ``cutoff`` in versions up to and including ``version``."""
        self.location.note_once(f"cutoff-{version:010d}-{cutoff}", "")

    def superseded(self) -> list[str]:
        """List the directories that are no longer read, including expired snapshot partitions."""
        expired_partitions = [
            f"{path}/{name}"
            for path in super()._parts(None)[0]
            if (cutoff := _get_applicable_cutoff(path, self._cutoffs()))
            for name in Location(self.spark, path).names()
            if "event_date=0" <= name < f"event_date={cutoff}"
        ]
        return super().superseded() + expired_partitions

    def read_archive(self) -> DataFrame:
        """Read the archived events, including the ``event_date`` partition column."""
        paths = [self.archive.path] if self.archive.exists() else []
        schema = f"{self.schema}, run string, event_date date"
        return self.spark.read.schema(schema).parquet(*paths).drop("run")

    def add_to_archive(self, events: DataFrame) -> None:
        """Atomically write events with an ``event_date`` to ``archive/run=R/event_date=D``."""
        # Rebalance to coalesce each day's rows into few files and split oversized days.
        writer = events.hint("rebalance", "event_date").write.partitionBy("event_date")
        with self.archive.staging() as staging_dir:
            writer.parquet(staging_dir.path)
            staging_dir.rename(self.archive / f"run={uuid.uuid4().hex}")

    def ever_stored(self) -> DataFrame:
        """Read live and archived events. An event being archived concurrently may appear twice."""
        if not self.archive.exists():
            return self.read()
        return self.read().unionByName(self.read_archive().drop("event_date"))

    def stored_ids(self, events: DataFrame) -> DataFrame:
        """Return the distinct ids in ``events`` that already exist in the live table or archive.

        Hashes are compared first, so ``events`` is scanned a second time only if any match.
        """
        hash_expr = "xxhash64(event_id) AS id_hash"
        # The prefilter and the join reuse this shuffle.
        hashes = events.selectExpr(hash_expr).repartition(
            get_target_partition_count(events), "id_hash"
        )
        existing = prefilter_by_batch_keys(
            self.ever_stored().selectExpr("event_id", hash_expr), hashes, ["id_hash"]
        )
        hash_matches = scratch.store(
            existing.join(hashes, "id_hash", "left_semi").select("event_id")
        )
        if hash_matches.isEmpty():
            return hash_matches.limit(0)
        candidates = prefilter_by_batch_keys(events, hash_matches, ["event_id"])
        return scratch.store(
            hash_matches.join(candidates, "event_id", "left_semi").distinct()
        )

    def first_arrivals(
        self, events: DataFrame, arrival_order: Sequence[str]
    ) -> DataFrame:
        """Return the earliest row for each ``event_id`` not already stored, regardless of payload."""
        deduplicated = deduplicate_by_key(events, ["event_id"], arrival_order)
        if not self.folders():
            return deduplicated
        existing = prefilter_by_batch_keys(self.ever_stored(), events, ["event_id"])
        return deduplicated.join(existing, "event_id", "left_anti")

    def store(
        self, events: DataFrame | StagedEvents, version: int | None = None
    ) -> DataFrame:
        """Append events, setting ``ingested_at`` and sorting each file by time. Ids must be new."""
        if isinstance(events, StagedEvents):
            return self.append(events.events, version, written=events.folder)
        return self.append(_prepare_for_write(events), version)

    @contextmanager
    def draft(self, events: DataFrame) -> Iterator[StagedEvents]:
        """Stage events so that they can be inspected before they become visible to readers.

        Committing them with ``store`` only renames the directory. Uncommitted events are deleted
        when the context exits.
        """
        df = _prepare_for_write(events)
        with self.location.staging() as staging_dir:
            events_dir = staging_dir / "events"
            self._write(df, "changes", events_dir.path)
            yield StagedEvents(
                self.spark.read.schema(df.schema).parquet(events_dir.path), events_dir
            )

    def _check_creatable(self, history: str | None) -> None:
        if history and not Location(self.spark, history).matches():
            raise FileNotFoundError(f"no event history at {history}")
        if any(not name.startswith(("_", ".")) for name in self.location.names()):
            raise ValueError(
                f"{self.location.path} holds other data; use it as a table's history"
            )

    def _cutoffs(self) -> dict[int, str]:
        markers = filter(
            None, map(_CUTOFF_MARKER_PATTERN.fullmatch, self.location.names())
        )
        return {int(marker[1]): marker[2] for marker in markers}

    def _parts(self, until: int | None) -> tuple[list[str], list[str]]:
        snapshot, changes = super()._parts(until)
        return ([self.history] if self.history and not snapshot else snapshot), changes

    def _read_start(self, path: str, cutoff: str | None) -> DataFrame:
        if path == self.history:
            options = Location(self.spark, path).reading_options()
            history = self.spark.read.load(path, "parquet", self.schema, **options)
            return history.filter(is_live_expr(cutoff)).select(*_COLUMNS)
        schema = f"{self.schema}, event_date date, known_type string"
        snapshot = self.spark.read.load(path, "parquet", schema)
        live = snapshot.filter(f"event_date >= DATE '{cutoff}'") if cutoff else snapshot
        # Derive event_type from the partition column so that filters on it can prune partitions.
        known_type_events = derive_columns(
            live.filter("known_type != 'other'"), event_type="known_type"
        )
        return known_type_events.union(live.filter("known_type = 'other'")).select(
            *_COLUMNS
        )

    def _write(self, df: DataFrame, kind: str, path: str) -> None:
        if kind == "changes":
            return super()._write(df, kind, path)
        is_partitioned = set(_PARTITION_COLUMNS) <= set(df.columns)
        partitioned_df = (
            df if is_partitioned else repartition_events(df, count_partition_rows(df))
        )
        sorted_df = partitioned_df.sortWithinPartitions(*_PARTITION_COLUMNS, "event_ts")
        return sorted_df.write.partitionBy(*_PARTITION_COLUMNS).parquet(path)


def count_partition_rows(events: DataFrame) -> DataFrame:
    """Count ``events`` per (date, type) partition, materialized to avoid recomputation."""
    return materialize(
        _with_partition_columns(events)
        .groupBy(*_PARTITION_COLUMNS)
        .agg(*to_aliased_columns(events="count(*)"))
    )


def repartition_events(events: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Repartition events into snapshot files, sized using the ``count_partition_rows`` result."""
    file_counts = row_counts.selectExpr(
        *_PARTITION_COLUMNS, f"ceil(events / {EVENTS_PER_FILE}) AS files"
    )
    partitioned_df = (
        _with_partition_columns(events)
        .join(broadcast_if_small(file_counts), list(_PARTITION_COLUMNS))
        .repartition(
            get_target_partition_count(events),
            *_PARTITION_COLUMNS,
            expr("pmod(xxhash64(event_id), files)"),
        )
    )
    return partitioned_df.drop("files")


def is_live_expr(cutoff: datetime.date | str | None) -> str:
    """Build a SQL predicate that excludes events before ``cutoff`` and keeps null timestamps."""
    cutoff_ts = f"cast('{cutoff}T00:00:00Z' AS timestamp_ltz)"
    return f"(event_ts >= {cutoff_ts} OR event_ts IS NULL)" if cutoff else "true"


def _with_partition_columns(events: DataFrame) -> DataFrame:
    return derive_columns(
        events,
        event_date=f"coalesce({utc_date('event_ts')}, DATE '9999-12-31')",
        known_type=f"if(event_type IN ({sql_string_list(EVENT_TYPES)}), event_type, 'other')",
    )


def _prepare_for_write(events: DataFrame) -> DataFrame:
    return events.withColumn("ingested_at", current_timestamp()).sortWithinPartitions(
        "event_ts"
    )


def _parse_version(path: str) -> int:
    match = re.search(r"/(?:changes|snapshot)-(\d{10})$", path)
    return int(match[1]) if match else 0


def _get_applicable_cutoff(path: str, cutoffs: dict[int, str]) -> str | None:
    """Return the latest cutoff date that applies to a version directory, if any."""
    return max(
        (date for n, date in cutoffs.items() if n >= _parse_version(path)), default=None
    )
