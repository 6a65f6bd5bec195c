"""Tests for the Feistel permutation and the shard assignment based on it."""

from collections import Counter
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from liftworks.llm.queries import shard_manifest
from liftworks.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, documents


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_positions_form_an_invertible_permutation(size):
    permutation = FeistelPermutation(size, seed=3)
    positions = permutation.positions(np.arange(size))
    assert sorted(positions) == list(range(size))
    assert permutation.numbers(positions).tolist() == list(range(size))


def test_large_permutation_supports_random_access():
    permutation = FeistelPermutation(10**15)
    row_numbers = np.array([0, 12345, 10**15 - 1])
    assert (
        permutation.numbers(permutation.positions(row_numbers)) == row_numbers
    ).all()


def test_positions_are_uncorrelated_across_rows_and_seeds():
    row_numbers = np.arange(20_000)
    positions_a, positions_b = (
        FeistelPermutation(len(row_numbers), seed).positions(row_numbers)
        for seed in (0, 1)
    )
    for left, right in [
        (row_numbers, positions_a),
        (positions_a[1:], positions_a[:-1]),
        (positions_a, positions_b),
    ]:
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.03


def test_edge_case_shard_assignment_is_independent_of_partitioning(odd_docs):
    sharded_df = assign_shards(odd_docs, 4)
    assert sorted(sharded_df.columns) == sorted(odd_docs.columns)
    rows = collect_multiset(sharded_df, "doc_id", "text", "slot", "shard")
    assert Counter(row[:2] for row in rows) == Counter(EDGE_CASE_ROWS)
    assert sorted(row[2:] for row in rows) == [
        divmod(n, 4) for n in range(len(EDGE_CASE_ROWS))
    ]
    resharded_df = assign_shards(odd_docs.repartition(3), 4)
    assert collect_multiset(resharded_df, "doc_id", "text", "slot", "shard") == rows


def test_handles_empty_input(no_docs):
    assert assign_shards(no_docs, 4).collect() == []


def test_written_shards_are_in_slot_order(spark, output):
    write_shards(documents(spark, [(n, "same") for n in range(50)]), output, 3)
    for shard, size in enumerate([17, 17, 16]):
        files = sorted(Path(output, f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(size))


def test_manifest_is_reproducible_without_spark(spark, sample_dir, sample_texts):
    positions = FeistelPermutation(len(sample_texts)).positions(
        np.arange(len(sample_texts))
    )
    expected = Counter(
        (
            doc_id,
            len(text.encode()) + 8,
            crc32(text.encode()),
            "rows",
            position % 24,
            position // 24,
            None,
        )
        for (doc_id, text), position in zip(sorted(sample_texts.items()), positions)
    )
    assert collect_multiset(shard_manifest(spark, sample_dir)) == expected
