"""Batch and streaming readers for all input sources."""

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from liftworks.functions.expressions import text
from liftworks.sources import schemas
from liftworks.sources.event_table import EventTable
from liftworks.sources.files import Location, list_input_files


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table from ``data_dir``."""
    return read_files(spark, table_path(data_dir, name), schemas.INPUT_TABLES[name])


def read_files(
    spark: SparkSession, location: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read Parquet, ORC or JSON Lines files, failing on any malformed record."""
    reader = spark.read.options(**Location(spark, location).reading_options())
    return reader.load(location, file_format, schema, mode="FAILFAST", timeZone="UTC")


def stream_files(
    spark: SparkSession,
    location: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream records from a file, directory or glob pattern, oldest file first."""
    source = Location(spark, location)
    if source.is_file():
        # The file source accepts only directories and globs, so match the file with a glob.
        parent_dir, _, file_name = source.absolute().rpartition("/")
        location = f"{parent_dir}/{{{file_name}}}"
    reader = spark.readStream.options(
        mode="FAILFAST", timeZone="UTC", maxFileAge="36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(location, file_format, schema, **source.reading_options())


def read_events(spark: SparkSession, location: str) -> DataFrame:
    """Read live events from an event table, or from a directory or glob of Parquet files.

    Falls back to an empty DataFrame only if nothing exists at ``location``.
    """
    if EventTable.is_at(spark, location):
        return EventTable(spark, location).read()
    if not Location(spark, location).matches():
        return spark.read.schema(schemas.RAW_EVENTS).parquet()
    return read_files(spark, location, schemas.RAW_EVENTS)


def stream_events(
    spark: SparkSession,
    location: str,
    files_per_batch: int | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Stream the live events of an event table or Parquet directory, followed by new arrivals.

    A resumable stream must pass its checkpoint directory as ``progress``, so that its starting
    position can be saved there.
    """

    def read_stream(path: str) -> DataFrame:
        return stream_files(
            spark, path, schemas.RAW_EVENTS, files_per_batch=files_per_batch
        )

    if not EventTable.is_at(spark, location):
        return read_stream(location)
    sources = EventTable(spark, location).sources_from_now()
    if progress:
        sources_json = Location(spark, progress).note_once(
            "_start.json", json.dumps(sources)
        )
        sources = json.loads(sources_json)
    columns = [*schemas.EVENT_COLUMNS, "ingested_at"]
    streams = (
        read_stream(path).filter(condition).select(columns)
        for path, condition in sources
    )
    return reduce(DataFrame.union, streams)


def read_request_lines(spark: SparkSession, location: str, endpoint: str) -> DataFrame:
    """Read spool files with one request body per line as ingest requests to ``endpoint``.

    ``request_id`` is a hash of the file path and line number. ``received_at`` is the file's
    modification time plus one microsecond per line, which preserves line order. Files are read
    whole to number their lines, so rotate them at a size that fits in one task.
    """
    files = spark.read.text(location, wholetext=True)
    lines = files.selectExpr(
        "_metadata AS file", r"posexplode(split(value, '\n')) AS (line, body)"
    )
    return lines.filter(r"body RLIKE r'\S'").selectExpr(
        "xxhash64(file.file_path, line) AS request_id",
        "timestamp_micros(unix_micros(file.file_modification_time) + line) AS received_at",
        f"{text(endpoint)} AS endpoint",
        "body",
    )


def read_documents(
    spark: SparkSession, location: str, file_format: str = "json"
) -> DataFrame:
    """Read summary documents from ``json`` files (one per file) or a ``parquet`` table of bodies.

    For JSON files, ``document_id`` is the file path and ``site_id`` is its parent directory.
    Raises ``FileNotFoundError`` if ``location`` does not exist.
    """
    source = Location(spark, location)
    if not source.exists():
        raise FileNotFoundError(f"no summary documents at {location}")
    if file_format != "json":
        return read_files(spark, location, schemas.SUMMARY_DOCUMENTS, file_format)
    if source.is_file():
        return _to_documents(spark.read.text(location, wholetext=True))
    files = spark.read.text(
        location, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    # Spark lists empty files but reads no rows from them, so left join to avoid dropping them.
    return (
        list_input_files(files)
        .toDF("document_id")
        .join(_to_documents(files), "document_id", "left")
    )


def _to_documents(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "input_file_name() AS document_id",
        "regexp_replace(input_file_name(), '/[^/]*$', '') AS site_id",
        "_metadata.file_modification_time AS exported_at",
        "value AS body",
    )
