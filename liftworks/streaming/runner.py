"""Shared streaming utilities: triggers, checkpoints and exactly-once micro-batch processing."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from liftworks.functions.expressions import derive_columns, to_aliased_columns
from liftworks.session import STREAMING_SETTINGS, settings_for_now
from liftworks.sources.files import Location
from liftworks.sources.tables import VersionedTable

BatchHandler = Callable[[DataFrame, int], object]


def group_and_mark_new(
    stream_df: DataFrame, key: Sequence[str], **aggregates: str
) -> DataFrame:
    """Aggregate a stream by key, setting ``is_new`` in the batch where a group first appears.

    In a stream, ``current_timestamp()`` is the batch timestamp, which Spark checkpoints and reuses
    on replay. Unlike ``dropDuplicates``, this partially aggregates hot keys before the shuffle.
    """
    groups = derive_columns(stream_df, batch_time="current_timestamp()").groupBy(*key)
    return groups.agg(
        *to_aliased_columns(is_new="min(batch_time) = max(batch_time)", **aggregates)
    )


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and its output table."""

    query: StreamingQuery
    table: VersionedTable

    def wait(self) -> None:
        """Block until the query terminates; raises if it failed."""
        self.query.awaitTermination()

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.wait()
        return self.table.read()


@dataclass(frozen=True)
class StreamRun:
    """Output, trigger and checkpoint configuration for a streaming query.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until stopped.
    Otherwise it processes the available data and terminates. ``progress`` is the checkpoint
    location and defaults to ``output/progress``.
    """

    output: str
    every: str | None = None
    progress: str | None = None

    @property
    def progress_folder(self) -> str:
        return self.progress or f"{self.output}/progress"

    def was_interrupted(self, spark: SparkSession) -> bool:
        """Return whether the checkpoint has an uncommitted batch to replay on restart."""
        last_started_id, last_committed_id = (
            max(
                map(int, filter(str.isdigit, Location(spark, log_dir).names())),
                default=-1,
            )
            for log_dir in (
                f"{self.progress_folder}/offsets",
                f"{self.progress_folder}/commits",
            )
        )
        return last_started_id > last_committed_id

    def start(
        self,
        stream_df: DataFrame,
        handler: BatchHandler,
        table: VersionedTable,
        mode: str = "update",
    ) -> LiveTable:
        """Start a query that calls ``handler(batch_df, version)`` for each micro-batch.

        Delivery is at-least-once: an interrupted batch is replayed on restart.
        """
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .option("checkpointLocation", self.progress_folder)
            .trigger(**trigger)
            .foreachBatch(lambda batch_df, batch_id: handler(batch_df, batch_id + 1))
        )
        with settings_for_now(stream_df.sparkSession, STREAMING_SETTINGS):
            return LiveTable(writer.start(), table)

    def start_exactly_once(
        self,
        stream_df: DataFrame,
        handler: BatchHandler,
        table: VersionedTable,
        mode: str = "update",
    ) -> LiveTable:
        """Like ``start``, but skip batches that are already committed to ``table``.

        The handler must commit the given version of ``table`` as its final step.
        """
        mismatch_message = f"the progress in {self.progress_folder} is not that of {table.location.path}"
        if (
            table.version()
            and not Location(table.spark, f"{self.progress_folder}/offsets").names()
        ):
            raise ValueError(mismatch_message)

        def process_if_uncommitted(batch_df: DataFrame, version: int) -> None:
            committed_version = table.version() or 0
            if committed_version == version - 1:
                handler(batch_df, version)
            elif committed_version == version:
                # Spark commits the batch's state only when all its rows have been consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                raise ValueError(mismatch_message)

        return self.start(stream_df, process_if_uncommitted, table, mode)
