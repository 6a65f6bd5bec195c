"""Tests for the array and row numbering helpers."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from liftworks.llm.common import arrays, tasks
from liftworks.llm.common.documents import Words
from liftworks.llm.common.numbering import with_global_row_number

INTEGERS = st.integers(0, 300) | st.integers(0, 2**63 - 1)


@settings(deadline=None)
@given(st.lists(st.lists(INTEGERS), min_size=1))
def test_packed_integers_round_trip_from_a_slice(rows):
    values = np.array([value for row in rows for value in row], np.int64)
    packed = arrays.pack_integers(
        values, arrays.lengths_to_offsets(list(map(len, rows)))
    )
    unpacked = arrays.build_list_array(*arrays.unpack_integers(packed[1:]))
    assert unpacked.to_pylist() == rows[1:]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), INTEGERS, st.integers(0, 2))))
def test_distinct_rows_are_sorted_and_inverse_indices_reconstruct_input(rows):
    indices, inverse_indices = arrays.distinct_rows(
        *np.array(rows, np.int64).reshape(-1, 3).T
    )
    distinct = [rows[i] for i in indices]
    assert distinct == sorted(set(rows))
    assert [distinct[i] for i in inverse_indices] == rows


def test_words_exclude_empty_strings():
    words = Words.of(pa.array([["", "b", "a", ""], [], [""], ["a"]]))
    word_lists = arrays.build_list_array(
        words.distinct.take(words.codes), words.offsets
    )
    assert word_lists.to_pylist() == [["b", "a"], [], [], ["a"]]


def test_chunks_are_bounded_and_preserve_all_rows():
    texts = ["x" * 400] * 10 + ["y" * 5000, None]
    chunks = list(tasks.chunks([pa.record_batch({"text": texts})], 1000))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert max(map(len, chunks)) <= 3


def test_row_numbers_follow_sort_order_across_partitions(spark):
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    rows = with_global_row_number(
        spark.range(0, 3000, 3).selectExpr("-id AS value"), ["value"]
    ).collect()
    spark.conf.unset(conf_key)
    assert [row.number for row in sorted(rows)] == list(range(1000))
