"""Tests for sequence packing: parity with naive best-fit decreasing and round trips."""

import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from liftworks.llm.queries import END_ID, PACKING_TOKENIZER, packing_layout
from liftworks.llm.tokens.best_fit import PackingPlan
from liftworks.llm.tokens.files import resolve_tokenizer_path
from liftworks.llm.tokens.packing import assemble_sequences, pack_documents
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, table

PIECE_COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")


def compute_reference_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


def check_contiguous_loads(placements) -> list[int]:
    """Assert ``(window, offset, length)`` placements are contiguous; return sorted window loads."""
    lengths_by_window = defaultdict(list)
    for window, offset, length in sorted(placements):
        assert offset == sum(lengths_by_window[window])
        lengths_by_window[window].append(length)
    assert list(lengths_by_window) == list(range(len(lengths_by_window)))
    return sorted(map(sum, lengths_by_window.values()))


def expected_pieces(rows, window_size: int) -> Counter:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER)))
    pieces = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        for start in range(0, len(ids), window_size):
            piece_tokens = ids[start : start + window_size]
            pieces[
                doc_id, start, len(piece_tokens), checksum(piece_tokens), len(ids)
            ] += 1
    return pieces


def checksum(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_bulk_plan_matches_naive_best_fit_decreasing(case):
    capacity = case[0]
    lengths = sorted(case[1] * 3, reverse=True)
    plan = PackingPlan.best_fit_decreasing(Counter(lengths), capacity)
    placements = zip(*plan.locate(np.arange(len(lengths))), lengths)
    assert check_contiguous_loads(placements) == compute_reference_loads(
        lengths, capacity
    )


def test_plan_stays_small_for_trillions_of_pieces():
    counts = np.random.default_rng(0).integers(10**10, size=2048).tolist()
    plan = PackingPlan.best_fit_decreasing(dict(enumerate(counts, 1)), 2048)
    assert len(plan.first_piece) < 20_000


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="1 to 8"):
        PackingPlan.best_fit_decreasing({9: 1}, 8)


def test_edge_case_rows_round_trip_through_packed_sequences(odd_docs):
    packed_df = pack_documents(
        odd_docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID, 100
    )
    assert collect_multiset(packed_df, *PIECE_COLUMNS) == expected_pieces(
        EDGE_CASE_ROWS, 100
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 0, 100).collect()
    }
    for piece in packed_df.collect():
        ids = sequences[piece.sequence_id].ids[
            piece.offset : piece.offset + piece.length
        ]
        assert checksum(ids) == piece.ids_crc32


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [(0, 0, 3, 7, [5, 6, 1]), (0, 3, 1, 8, [1]), (1, 0, 3, 9, [4, 4, 1])]
    schema = "sequence_id long, offset long, length long, doc_id long, ids array<int>"
    assert collect_multiset(
        assemble_sequences(table(spark, rows, schema), pad_id=0, window=8)
    ) == {
        (0, 4, (5, 6, 1, 1), (7, 8), (0, 3)): 1,
        (1, 3, (4, 4, 1, 0, 0, 0, 0, 0), (9,), (0,)): 1,
    }


def test_empty_input(no_docs):
    assert (
        pack_documents(
            no_docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID
        ).collect()
        == []
    )


def test_sample_corpus_matches_reference_packing(spark, sample_dir, sample_texts):
    pieces = (
        packing_layout(spark, sample_dir)
        .select(*PIECE_COLUMNS, "sequence_id", "offset")
        .collect()
    )
    assert Counter(piece[:5] for piece in pieces) == expected_pieces(
        sample_texts.items(), 2048
    )
    loads = check_contiguous_loads(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert loads == compute_reference_loads([piece.length for piece in pieces], 2048)
    assert sum(loads) > 0.99 * 2048 * len(loads)
