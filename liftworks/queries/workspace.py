"""Access to a query's input tables and temporary output directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from liftworks.session import create_temp_dir
from liftworks.sources import readers, schemas
from liftworks.sources.event_table import EventTable


class Workspace:
    """The input tables and output directory of a single query run."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def output(self) -> str:
        """The temporary output directory for this run, created on first access."""
        return create_temp_dir(self.spark, "query")

    def read(self, name: str) -> DataFrame:
        return readers.read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        path = readers.table_path(self.data_dir, name)
        return readers.stream_files(self.spark, path, schemas.INPUT_TABLES[name])

    def event_log(self) -> DataFrame:
        """Read ``raw_events``, which may be plain files, an event table or missing."""
        return readers.read_events(
            self.spark, readers.table_path(self.data_dir, "raw_events")
        )

    def event_table(self) -> EventTable:
        """Create an event table in the output directory on top of ``raw_events``, without a copy."""
        history_path = readers.table_path(self.data_dir, "raw_events")
        return EventTable(self.spark, f"{self.output}/events", history_path)

    def documents(self) -> DataFrame:
        """Read ``summary_documents``, raising an error if they are missing."""
        path = readers.table_path(self.data_dir, "summary_documents")
        return readers.read_documents(self.spark, path, "parquet")
