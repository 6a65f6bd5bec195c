"""Run NumPy and Arrow code inside Spark tasks with bounded memory."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import liftworks
from liftworks.llm.common.arrays import flatten_list_array, row_sums, find_run_starts
from liftworks.session import create_temp_dir
from liftworks.sources.files import Location

# Default target size of each input chunk processed in a task. Rows are never split.
CHUNK_BYTES = 2 * 2**20
_SMALL_BATCH_BYTES = 64 * 2**10
_ROW_BYTES = 32
_FIXED_VALUE_BYTES = 8

# Spark's default batches of text are tens of megabytes, with several copies held off-heap.
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * CHUNK_BYTES

Columns = Sequence[pa.Array | np.ndarray | list]
Chunks = Iterator[pa.RecordBatch]


@cache
def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors. If run from an archive, it is already there."""
    package_dir = Path(liftworks.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    target = Location(spark, create_temp_dir(spark, "library"))
    target /= f"{Path(target.path).name}.zip"
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.absolute())


def chunks(batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES) -> Chunks:
    """Split ``batches`` into non-empty slices of about ``chunk_bytes``, preserving row order."""
    for batch in batches:
        row_sizes = sum(
            map(_estimate_value_bytes, batch.columns),
            np.full(batch.num_rows, _ROW_BYTES),
        )
        yield from _split_batch(
            batch, find_run_starts((np.cumsum(row_sizes) - row_sizes) // chunk_bytes)
        )


def map_stream(
    df: DataFrame,
    func: Callable[[Chunks], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's chunk stream. It must yield columns matching ``schema``."""
    spark = df.sparkSession
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Chunks) -> Chunks:
        results = func(chunks(batches, chunk_bytes))
        yield from _coalesce_batches(
            pa.record_batch(list(columns), schema=arrow_schema) for columns in results
        )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df``. It must return columns matching ``schema``."""
    return map_stream(df, lambda stream: map(func, stream), schema, chunk_bytes)


def iter_sorted_groups(
    stream: Chunks, *key_columns: str
) -> Iterator[tuple[tuple[int, ...], Chunks]]:
    """Group a sorted stream by integer ``key_columns``, lazily yielding ``(key, chunks)`` pairs."""
    batches = (
        batch
        for chunk in stream
        for batch in _split_batch(
            chunk, find_run_starts(*(chunk[name].to_numpy() for name in key_columns))
        )
    )
    return groupby(
        batches, lambda batch: tuple(batch[name][0].as_py() for name in key_columns)
    )


def _coalesce_batches(batches: Chunks) -> Chunks:
    """Concatenate small batches, since each batch returned to Spark has a fixed overhead."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.get_total_buffer_size()
        if buffered_bytes >= _SMALL_BATCH_BYTES:
            yield pa.concat_batches(buffered) if buffered[1:] else batch
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _estimate_value_bytes(column: pa.Array) -> np.ndarray:
    """Estimate the size of each value in bytes."""
    if pa.types.is_list(column.type):
        values, offsets = flatten_list_array(column)
        if pa.types.is_primitive(values.type):
            return np.diff(offsets) * _FIXED_VALUE_BYTES
        return row_sums(_estimate_value_bytes(values), offsets)
    if column.type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary()):
        return pc.binary_length(column).fill_null(0).to_numpy()
    return np.full(len(column), _FIXED_VALUE_BYTES)


def _split_batch(batch: pa.RecordBatch, starts: np.ndarray) -> Chunks:
    return (
        batch[start:end] for start, end in pairwise([*starts.tolist(), batch.num_rows])
    )
