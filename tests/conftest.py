"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from liftworks.operators.common import keys, skew
from liftworks.session import build_session
from liftworks.sources.event_table import EventTable
from liftworks.sources.schemas import INPUT_TABLES
from tests import odd_tables
from tests.building import write_table


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The inputs are too small to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("odd")
    for name, rows in odd_tables.build().items():
        write_table(directory / f"{name}.parquet", INPUT_TABLES[name], rows)
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("empty")
    for name, schema in INPUT_TABLES.items():
        write_table(directory / f"{name}.parquet", schema, [])
    return str(directory)


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    yield
    spark.conf.set(name, original_value)


@contextmanager
def _simulate_large_input(spark: SparkSession) -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "HOT_ROWS", 40)
        patch.setattr(skew, "SMALL_INPUT_BYTES", -1)
        patch.setattr(keys, "BROADCAST_BYTES", -1)
        patch.setattr(keys, "FILTER_WORDS", 16)
        with _override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            yield


def _use_non_utc_timezone(spark: SparkSession) -> AbstractContextManager:
    return _override_conf(spark, "spark.sql.session.timeZone", "Pacific/Chatham")


@pytest.fixture
def as_if_large(spark):
    """Force small inputs through the skew-handling and non-broadcast join code paths."""
    with _simulate_large_input(spark):
        yield


@pytest.fixture
def distant_time_zone(spark):
    with _use_non_utc_timezone(spark):
        yield


@pytest.fixture(scope="class", params=["sample", "odd", "empty"])
def data_dir(spark, request) -> Iterator[str]:
    """Yield each data directory; edge-case data also uses large-input and non-UTC settings."""
    with ExitStack() as stack:
        if request.param == "odd":
            stack.enter_context(_simulate_large_input(spark))
            stack.enter_context(_use_non_utc_timezone(spark))
        yield request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def table(spark, tmp_path) -> EventTable:
    return EventTable(spark, str(tmp_path / "events"))
