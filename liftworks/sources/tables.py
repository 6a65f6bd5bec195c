"""Versioned Parquet tables with atomic commits, so writers can be interrupted safely.

A table is a directory of numbered Parquet directories. ``changes-N`` holds the rows added by
version N, and ``snapshot-N`` holds the full table at version N. Each is written to a staging path
and then renamed, so a partial version is never visible. Committed files are never modified or
deleted; ``superseded`` lists the directories that are no longer needed. If two writers append the
same version, the second fails.
"""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from liftworks.operators.common.keys import prefilter_by_batch_keys, deduplicate_by_key
from liftworks.sources.files import Location

_VERSION_FOLDER_PATTERN = re.compile(r"(changes|snapshot)-(\d+)")
CHANGE_FOLDER_GLOB = "changes-*"

# Number of change versions since the last snapshot at which ``compact_if_due`` compacts the table.
COMPACT_AFTER = 50


class VersionedTable:
    """A versioned table that supports appends and full overwrites.

    With a schema, a missing table reads as empty. Otherwise the schema is inferred from the files.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: str | StructType | None = None
    ):
        self.spark = spark
        self.location = Location(spark, location)
        self.schema = schema

    def version(self) -> int | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return max((version for _, version in self._listing()), default=None)

    def next_version(self) -> int:
        """Return the next version number.

        Call this before reading, so that appending the version fails after a concurrent append.
        """
        return (self.version() or 0) + 1

    def folders(self, version: int | None = None) -> list[str]:
        """Return the directories that make up ``version`` (default: latest)."""
        snapshot_paths, change_paths = self._parts(version)
        return snapshot_paths + change_paths

    def has_changes(self) -> bool:
        """Return whether any version was appended since the last snapshot."""
        return bool(self._parts(None)[1])

    def superseded(self) -> list[str]:
        """Return the version directories that the latest version no longer reads."""
        return sorted(
            {self._path(*entry) for entry in self._listing()} - set(self.folders())
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest)."""
        return self._scan(self.folders(version))

    def changes(self, after: int, until: int) -> DataFrame:
        """Read the rows appended in versions ``(after, until]``; fails if a version is missing."""
        entries = [
            (kind, version)
            for kind, version in self._listing()
            if after < version <= until
        ]
        if len({version for _, version in entries}) < until - after:
            raise LookupError(
                f"{self.location.path} has lost versions between {after} and {until}"
            )
        return self._scan(
            [self._path(kind, v) for kind, v in entries if kind == "changes"]
        )

    def append(
        self, df: DataFrame, version: int | None = None, written: Location | None = None
    ) -> DataFrame:
        """Append ``df`` as ``version`` (default: next) and return the committed rows.

        Columns outside the table schema are stored in the files but are not part of the table. If
        the rows are already staged at ``written``, that directory is committed as the version.
        """
        return self._publish(df, "changes", version, written)

    def append_new(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Append only the rows whose key is not in the table, making the call idempotent."""
        version = self.next_version()
        if version > 1:
            existing = prefilter_by_batch_keys(self.read(), df, key)
            df = df.join(existing, list(key), "left_anti").select(*df.columns)
        return self.append(df, version)

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the committed rows."""
        return self._publish(df, "snapshot", version)

    def rewrite(self, df: DataFrame, version: int) -> DataFrame:
        """Replace all data up to and including ``version`` with ``df``, preserving later appends.

        Returns the committed rows.
        """
        return self.replace(df, self.reserve_snapshot(version))

    def reserve_snapshot(self, version: int) -> int:
        """Return ``version`` if it has no snapshot; otherwise append and return an empty one."""
        if ("snapshot", version) not in self._listing():
            return version
        self.append(self.read(version).limit(0), version + 1)
        return version + 1

    def compact_if_due(self) -> None:
        """Compact the table into a snapshot once ``COMPACT_AFTER`` change versions accumulate."""
        version = self.version()
        if len(self._parts(version)[1]) >= COMPACT_AFTER:
            self.rewrite(self.read(version), version)

    def _listing(self) -> list[tuple[str, int]]:
        matches = map(_VERSION_FOLDER_PATTERN.fullmatch, self.location.names())
        return [(match[1], int(match[2])) for match in matches if match]

    def _path(self, kind: str, version: int) -> str:
        return f"{self.location.path}/{kind}-{version:010d}"

    def _parts(self, until: int | None) -> tuple[list[str], list[str]]:
        """Return the paths of the latest snapshot, if any, and later changes, up to ``until``."""
        entries = [
            (kind, v) for kind, v in self._listing() if until is None or v <= until
        ]
        base_version = max((v for kind, v in entries if kind == "snapshot"), default=-1)
        snapshot_paths = (
            [self._path("snapshot", base_version)] if base_version >= 0 else []
        )
        return snapshot_paths, [
            self._path(kind, v) for kind, v in entries if v > base_version
        ]

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.spark.read.load(paths, "parquet", self.schema)

    def _write(self, df: DataFrame, kind: str, path: str) -> None:
        df.write.parquet(path)

    def _publish(
        self,
        df: DataFrame,
        kind: str,
        version: int | None,
        written: Location | None = None,
    ) -> DataFrame:
        if version is None:
            version = self.next_version()
        target = Location(self.spark, self._path(kind, version))
        if written:
            written.rename(target)
        else:
            with self.location.staging() as staged:
                self._write(df, kind, staged.path)
                staged.rename(target)
        return self.spark.read.schema(df.schema).parquet(target.path)


class PartitionedTable(VersionedTable):
    """A table whose versions are partitioned by the integer SQL expression ``part``."""

    def __init__(self, spark: SparkSession, location: str, schema: str, part: str):
        super().__init__(spark, location, schema)
        self._part = part

    def parts_changed_by(self, version: int) -> set[int]:
        return set(self._part_folders(self._path("changes", version)))

    def read_parts(self, partitions: Collection[int], version: int) -> DataFrame:
        """Read the given partitions of ``version`` without listing files in other partitions."""
        listings = (
            self._part_folders(directory).items() for directory in self.folders(version)
        )
        return self._scan(
            [
                path
                for listing in listings
                for part, path in listing
                if part in partitions
            ]
        )

    def _part_folders(self, directory: str) -> dict[int, str]:
        names = (
            name
            for name in Location(self.spark, directory).names()
            if name.startswith("part=")
        )
        return {
            int(name.removeprefix("part=")): f"{directory}/{name}" for name in names
        }

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.spark.read.load(
            paths, "parquet", self.schema, recursiveFileLookup=True
        )

    def _write(self, df: DataFrame, kind: str, path: str) -> None:
        partitioned = df.selectExpr("*", f"{self._part} AS part").hint(
            "rebalance", "part"
        )
        partitioned.write.partitionBy("part").parquet(path)


class UpsertTable(VersionedTable):
    """A merge-on-read table that upserts rows by a non-null key.

    An upsert writes only the changed rows, and reads return the latest row for each key.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: str, key: Sequence[str]
    ):
        super().__init__(spark, location, schema)
        self.key = list(key)

    def read(self, version: int | None = None) -> DataFrame:
        snapshot_paths, change_paths = self._parts(version)
        if len(snapshot_paths + change_paths) <= 1:
            return self._scan(snapshot_paths + change_paths)
        updates = self._scan(change_paths)
        if len(change_paths) > 1:
            versioned = updates.selectExpr(
                "*", "split_part(_metadata.file_path, '/', -2) AS _folder"
            )
            updates = deduplicate_by_key(versioned, self.key, ["_folder DESC"]).drop(
                "_folder"
            )
        if not snapshot_paths:
            return updates
        changed_keys = self._scan(change_paths).select(*self.key)
        return updates.unionByName(
            self._scan(snapshot_paths).join(changed_keys, self.key, "left_anti")
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or update rows. ``df`` must contain at most one row per key."""
        self.append(df, version)
        self.compact_if_due()
