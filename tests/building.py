"""Helpers for building small test inputs."""

import itertools
import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from liftworks.sources import schemas
from liftworks.sources.tables import VersionedTable

START = datetime(2025, 3, 3, tzinfo=UTC)

_event_id_counter = itertools.count()


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START`` (a Monday at 00:00 UTC)."""
    return START + timedelta(**offset)


def make_event(
    user: str, kind: str, time: datetime = START, **properties: object
) -> tuple:
    """Build a ``raw_events`` row. Event IDs increase in creation order."""
    return (
        f"e{next(_event_id_counter):09d}",
        user,
        kind,
        time,
        json.dumps(properties),
        time,
    )


def make_assignment(
    user: str, experiment: str, variant: str | None, time: datetime = START
) -> tuple:
    return make_event(
        user, "experiment_assignment", time, experiment_id=experiment, variant=variant
    )


def make_arm_events(
    experiment: str | None, variant: str, n_users: int, n_buyers: int
) -> list[tuple]:
    """Build an experiment arm's events: all users view a page; buyers also sign up and purchase."""
    user_ids = [f"{experiment}-{variant}-{i}" for i in range(n_users)]
    return [
        *(make_assignment(user_id, experiment, variant) for user_id in user_ids),
        *(make_event(user_id, "page_view", page="/") for user_id in user_ids),
        *(make_event(user_id, "signup") for user_id in user_ids[:n_buyers]),
        *(
            make_event(user_id, "purchase", amount=10)
            for user_id in user_ids[:n_buyers]
        ),
    ]


def make_load_rows(events: Iterable[tuple], first_arrival: int = 0) -> list[tuple]:
    """Build ``event_loads`` rows for events arriving in the given order."""
    return [
        (arrival, 1, *event[:5]) for arrival, event in enumerate(events, first_arrival)
    ]


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def make_events_df(spark: SparkSession, *events: tuple) -> DataFrame:
    return make_df(spark, schemas.RAW_EVENTS, events)


def write_table(path: Path, schema: str, rows: Iterable[tuple]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls last and timestamps in UTC."""
    records = df.select(*columns or "*").toArrow().to_pylist()
    rows = [tuple(record.values()) for record in records]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def with_read_counter(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing ``read_counter`` each time Spark reads one."""

    def count_row() -> bool:
        read_counter.add(1)
        return True

    return df.where(udf(count_row, "boolean").asNondeterministic()())


@contextmanager
def counting_reads(table: VersionedTable, method: str) -> Iterator[Accumulator]:
    """Count the rows that Spark reads through the given table method."""
    original = getattr(table, method)
    read_counter = table.spark.sparkContext.accumulator(0)
    with mock.patch.object(
        table, method, lambda *args: with_read_counter(original(*args), read_counter)
    ):
        yield read_counter


@contextmanager
def stopped_at(
    owner: object, method: str, call: int = 1, *, afterwards: bool = False
) -> Iterator:
    """Inject a failure before or after the given call to a method and assert the block raises."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with mock.patch.object(owner, method, inject_failure):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
