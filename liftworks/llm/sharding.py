"""Deterministic shuffling into equally sized shards.

Rows are numbered in ``doc_id`` order, a keyed permutation maps each row number to a position, and
positions are assigned to shards round-robin. Given the row count and the seed, a reader can map
between row numbers and positions in either direction without an index.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from liftworks.llm.common.arrays import GOLDEN_GAMMA, mix64
from liftworks.llm.common.numbering import (
    materialize_with_row_key,
    with_global_row_number,
)
from liftworks.llm.common.tasks import Columns, map_chunks

_FEISTEL_STEPS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudorandom permutation of ``range(size)`` (Black and Rogaway 2002).

    A balanced Feistel network permutes a domain rounded up to the next power of four. Cycle walking
    maps out-of-range values back into range, in fewer than four iterations on average.
    """

    size: int
    seed: int = 0

    def positions(self, row_numbers: np.ndarray) -> np.ndarray:
        return self._walk(row_numbers, self._keys())

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers (the inverse of ``positions``)."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seed = mix64(np.array([self.seed % 2**64], np.uint64))
        return mix64(
            seed + np.arange(1, _FEISTEL_STEPS + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"values must lie in range({self.size})")
        half_bits = max(-(-(self.size - 1).bit_length() // 2), 1)
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add a ``shard`` column and a ``slot`` column numbered consecutively from 0 within each shard.

    Shard sizes differ by at most one row, regardless of sources or duplicates. Every row gets a
    unique position: null ids sort first, and ties on id are broken by a content hash. Nulls in
    other columns pass through. Existing columns named ``shard`` or ``slot`` are replaced.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    keyed_docs = materialize_with_row_key(
        docs.drop("shard", "slot").selectExpr("struct(*) AS doc")
    )
    permutation = FeistelPermutation(keyed_docs.count(), seed)

    def compute_assignments(chunk: pa.RecordBatch) -> Columns:
        slots, shards = np.divmod(
            permutation.positions(chunk["number"].to_numpy()), n_shards
        )
        return [chunk["row_key"], shards, slots]

    sort_keys = keyed_docs.selectExpr(
        "doc.doc_id", "xxhash64(string(doc)) AS content", "row_key"
    )
    row_numbers = with_global_row_number(sort_keys, sort_keys.columns).select(
        "row_key", "number"
    )
    assignments = map_chunks(
        row_numbers, compute_assignments, "row_key long, shard int, slot long"
    )
    return keyed_docs.join(assignments, "row_key").select("doc.*", "shard", "slot")


def write_shards(
    docs: DataFrame, output_dir: str, n_shards: int, seed: int = 0
) -> None:
    """Write a new Parquet table partitioned as ``output_dir/shard=N``. Multiple tasks can write to
    one shard; reading its files in name order yields the rows in slot order."""
    sharded_docs = assign_shards(docs, n_shards, seed)
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)
