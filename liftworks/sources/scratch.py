"""Intermediate tables materialized to shared storage, so they survive executor loss.

Unlike checkpoints, these tables are compressed, support column pruning and give the optimizer
accurate size statistics. Use them for large intermediate results, and in loops where size estimates
would otherwise compound.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from liftworks.session import settings_for_now, create_temp_dir
from liftworks.sources.files import Location

_SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Small row groups let Spark split a file across many tasks and keep write buffers small.
_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 * 2**20}

Store = Callable[[DataFrame], DataFrame]


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read it back.

    This truncates the lineage, so Spark can delete the upstream shuffle files immediately.
    """
    with settings_for_now(rows.sparkSession, _SHUFFLE_CLEANUP):
        rows.write.options(**_WRITE_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a temporary table that is deleted when the application exits."""
    return write_table(rows, f"{create_temp_dir(rows.sparkSession, 'table')}/rows")


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``store`` whose tables are deleted when the context exits."""
    table_ids = count()
    with Location(spark, create_temp_dir(spark, "tables")).staging() as temp_dir:
        yield lambda rows: write_table(
            rows, (temp_dir / f"table-{next(table_ids)}").path
        )
