"""Data skew handling: hot key detection, salted joins and repartitioning."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from liftworks.functions.expressions import derive_columns, double, to_aliased_columns

# A key is hot when it holds this fraction of the rows or more than an average partition, provided
# it has at least ``HOT_ROWS`` rows. Smaller keys cannot overload a task.
HOT_KEY_FRACTION = 0.001
HOT_ROWS = 20_000

# Spark reads an input below this size with only a few tasks.
SMALL_INPUT_BYTES = 32 * 2**20

# Target input size per task and minimum task count for ``spread``.
_REPARTITION_BYTES = 256 * 2**10
_REPARTITION_TASKS = 8

# Use enough hash buckets to keep the average bucket well below the heavy-hitter threshold.
_MIN_BUCKETS = 8192
_BUCKET_LOAD_FACTOR = 1 / 8


@dataclass(frozen=True)
class HeavyHitters:
    """Hash buckets containing heavy hitters, with their shares of all rows. Falsy when empty."""

    cell: str
    shares: Mapping[int, float]
    total_rows: int

    def __bool__(self) -> bool:
        return bool(self.shares)

    @property
    def predicate(self) -> str:
        """SQL predicate matching every heavy hitter, plus any keys that hash to the same bucket."""
        return (
            f"({self.cell} IN ({', '.join(map(str, self.shares))}))"
            if self
            else "false"
        )

    def pieces(self, num_partitions: int) -> str:
        """Return SQL for a key's salt count, so no salt exceeds ``1 / num_partitions`` of the rows."""
        map_entries = (
            f"{bucket}L, {math.ceil(share * num_partitions)}"
            for bucket, share in self.shares.items()
        )
        return f"if({self.predicate}, map({', '.join(map_entries)})[{self.cell}], 1)"


def find_heavy_hitters(
    rows: DataFrame, key: Sequence[str], share: float, min_rows: int = 1
) -> HeavyHitters:
    """Find the keys with at least ``share`` of the rows, without shuffling the keys themselves.

    Rows are counted in a fixed number of hash buckets. A heavy hitter's bucket always meets the
    threshold, and at most ``1 / share`` buckets can do so.
    """
    num_buckets = max(math.ceil(1 / share / _BUCKET_LOAD_FACTOR), _MIN_BUCKETS)
    bucket_expr = f"pmod(xxhash64({', '.join(key)}), {num_buckets})"
    is_heavy = f"c -> c.count >= {min_rows} AND c.count / sum(count) >= {double(share)}"
    bucket_counts = rows.groupBy(*to_aliased_columns(cell=bucket_expr)).count()
    ((total_rows, heavy_buckets),) = bucket_counts.selectExpr(
        "coalesce(sum(count), 0)",
        f"filter(collect_list(struct(cell, count)), {is_heavy})",
    ).collect()
    # Spark map lookups are linear scans, so put the most frequent bucket first.
    heavy_buckets.sort(key=lambda row: -row["count"])
    return HeavyHitters(
        bucket_expr,
        {bucket: count / total_rows for bucket, count in heavy_buckets},
        total_rows,
    )


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> HeavyHitters:
    """Find the keys with enough rows to need splitting across tasks."""
    return find_heavy_hitters(
        rows, key, min(HOT_KEY_FRACTION, 1 / get_target_partition_count(rows)), HOT_ROWS
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Left-join or semi-join ``rows`` to a table with one row per key, salting hot keys.

    Hot keys are salted by the hash of ``spread_by``, with about half a partition of rows per salt,
    and the matching ``table`` row is replicated for each salt. Salting is skipped if Spark will
    broadcast the table, because ``rows`` is then not shuffled.
    """
    hot_keys = not will_auto_broadcast(table) and find_hot_keys(rows, key)
    if not hot_keys:
        return rows.join(table, list(key), how)
    salt_count = hot_keys.pieces(2 * get_target_partition_count(rows))
    salted = derive_columns(rows, _salt=f"pmod(hash({spread_by}), {salt_count})")
    replicated = derive_columns(table, _salt=f"explode(sequence(0, {salt_count} - 1))")
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")


def will_auto_broadcast(table: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``table`` is within the auto-broadcast threshold."""
    return (
        _estimated_bytes(table)
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_target_partition_count(rows: DataFrame) -> int:
    """Return the larger of the shuffle partition count and default parallelism, to use all cores."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def spread(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition a small input to parallelize an expensive downstream operation.

    Adaptive query execution sizes partitions by bytes, not compute cost, and would use too few tasks.
    """
    desired_partitions = max(
        _estimated_bytes(rows) // _REPARTITION_BYTES, _REPARTITION_TASKS
    )
    return rows.repartition(
        min(desired_partitions, get_target_partition_count(rows)), *key
    )


def repartition_if_small(rows: DataFrame, *key: str) -> DataFrame:
    """Apply ``spread`` to small inputs. Large inputs have enough partitions to skip the shuffle."""
    return rows if _estimated_bytes(rows) > SMALL_INPUT_BYTES else spread(rows, *key)


def _estimated_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
