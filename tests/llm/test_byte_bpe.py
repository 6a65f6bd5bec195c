"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from liftworks.llm.queries import bpe_round_trip
from liftworks.llm.tokens import byte_bpe
from liftworks.llm.tokens.byte_bpe import (
    ByteBpe,
    decode_documents,
    encode_documents,
    merge_bytes,
)
from liftworks.llm.tokens.files import resolve_tokenizer_path
from liftworks.llm.tokens.perfect_hash import PerfectHash
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, table

BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def bpe() -> ByteBpe:
    return ByteBpe.from_rank_file(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize("size", [1, 2, 3, 50, 5000])
def test_perfect_hash_is_minimal(size):
    hashes = np.random.default_rng(size).integers(2**64, size=size, dtype=np.uint64)
    assert sorted(PerfectHash.build(hashes).slots(hashes)) == list(range(size))


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    ranks = BYTES | {b"bc": 256, b"ab": 257, b"aa": 258}
    assert merge_bytes(ranks, b"abc") == [ord("a"), 256]
    assert merge_bytes(ranks, b"aaa") == [258, ord("a")]


def test_merges_only_out_of_vocabulary_pre_tokens(monkeypatch):
    merge_calls = []
    monkeypatch.setattr(
        byte_bpe, "merge_bytes", lambda _, text: merge_calls.append(text) or list(text)
    )
    ids = ByteBpe(BYTES | {b"cat": 256}).encode(pa.array(["cat", "dog", "dog"]))
    assert ids.to_pylist() == [[256], list(b"dog"), list(b"dog")]
    assert merge_calls == [b"dog"]


def test_encoder_cache_is_bounded(monkeypatch):
    monkeypatch.setattr(byte_bpe, "_REMEMBERED", 8)
    encoder = byte_bpe.CachedEncoder(lambda word: [len(word)])
    words = ["x" * n for n in range(50)]
    assert encoder(pa.array(words * 2)).flatten().to_pylist() == list(range(50)) * 2
    assert len(encoder) <= 8


@settings(deadline=None)
@given(st.lists(st.text(st.sampled_from("abet'sld 1\n\t\r\x1c\x85 ́é日😀.,"))))
def test_token_ids_match_tiktoken(bpe, library_bpe, texts):
    ids = bpe.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library_bpe.encode_ordinary(text) for text in texts]


@settings(deadline=None)
@given(st.lists(st.text()))
def test_round_trip_returns_original_bytes(bpe, texts):
    decoded = bpe.decode(bpe.encode(pa.array(texts, pa.string())))
    assert decoded.to_pylist() == [text.encode() for text in texts]


def test_round_trip_with_multilingual_rank_file():
    bpe = ByteBpe.from_rank_file(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    assert (
        bpe.decode(bpe.encode(pa.array(["Grüße, 世界"])))[0].as_py().decode()
        == "Grüße, 世界"
    )


def test_edge_case_rows(bpe, library_bpe, odd_docs):
    encoded_df = encode_documents(odd_docs, bpe)
    expected_ids = Counter(
        (doc_id, tuple(library_bpe.encode_ordinary(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert collect_multiset(encoded_df) == expected_ids
    expected_bytes = Counter(
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS
    )
    assert collect_multiset(decode_documents(encoded_df, bpe)) == expected_bytes


def test_unknown_ids_decode_to_null(spark, bpe):
    rows = [(1, None), (2, []), (3, [0, 10**6]), (4, [-1]), (5, [0, None]), (6, [0])]
    decoded_df = decode_documents(
        table(spark, rows, "doc_id long, ids array<int>"), bpe
    )
    assert dict(decoded_df.collect()) == {
        1: b"",
        2: b"",
        3: None,
        4: None,
        5: None,
        6: b"!",
    }


def test_empty_input(bpe, no_docs):
    assert encode_documents(no_docs, bpe, decode=True).collect() == []


def test_sample_corpus_matches_tiktoken(spark, sample_dir, sample_texts, library_bpe):
    expected = Counter()
    for doc_id, text in sample_texts.items():
        ids = library_bpe.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected[doc_id, len(ids), *digests] += 1
    assert collect_multiset(bpe_round_trip(spark, sample_dir)) == expected
