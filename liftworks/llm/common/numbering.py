"""Assign consecutive row numbers across a table without moving it to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from liftworks.functions.expressions import derive_columns
from liftworks.sources.scratch import Store, store

# Low bits of ``monotonically_increasing_id`` used for the row index; the rest are the partition ID.
_ROW_BITS = 33


def materialize_with_row_key(df: DataFrame, materialize: Store = store) -> DataFrame:
    """Add a unique ``row_key`` and materialize the result so the key is stable across retries."""
    return materialize(df.withColumn("row_key", monotonically_increasing_id()))


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], materialize: Store = store
) -> DataFrame:
    """Add a zero-based row ``number`` to a materialized table. ``order_by`` must have no ties.

    Each range partition is sorted and numbered independently; only partition sizes are collected.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("number", monotonically_increasing_id())
    )
    partition_expr = f"int(shiftright(number, {_ROW_BITS}))"
    row_counts = dict(indexed_df.groupBy(expr(partition_expr)).count().collect())
    offsets = accumulate(
        (row_counts.get(n, 0) for n in range(max(row_counts, default=0))), initial=0
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_expr}]"
    )
    return derive_columns(
        indexed_df, number=f"{offset_expr} + (number & {2**_ROW_BITS - 1})"
    )
