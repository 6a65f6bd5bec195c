"""Test pre-tokenization and token counts against the reference tokenizer libraries."""

from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from liftworks.llm.common import frequent
from liftworks.llm.queries import token_counts
from liftworks.llm.tokens.counts import count_tokens
from liftworks.llm.tokens.files import resolve_tokenizer_path
from liftworks.llm.tokens.pre_tokenizers import load_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, table

SENTENCEPIECE_FILE = "piece_bpe_32k.model"
TOKENIZER_FILES = [SENTENCEPIECE_FILE, "byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    *" \n\r\t.,;'▁1é日😀  \x85\x00",
    "the",
    "ßí×ŠĀ",
    "  ",
    "'s",
    "<s>",
    "<|endoftext|>",
]


@cache
def library_encoder(name: str):
    path = str(resolve_tokenizer_path(name))
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def own_encoder(name: str):
    return load_tokenizer(resolve_tokenizer_path(name)).encode


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_tokens_do_not_span_pre_token_boundaries(name, texts):
    token_ids = own_encoder(name)(pa.array(texts)).to_pylist()
    assert token_ids == list(map(library_encoder(name), texts))


@pytest.mark.parametrize(
    ("name", "room"),
    [(SENTENCEPIECE_FILE, 0), (TOKENIZER_FILES[1], 2000), (TOKENIZER_FILES[2], 10**7)],
)
def test_edge_case_counts_match_reference_for_any_broadcast_limit(
    monkeypatch, odd_docs, name, room
):
    monkeypatch.setattr(frequent, "FREQUENT_BYTES", room)
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        n_tokens = len(library_encoder(name)(text or ""))
        expected[doc_id, len((text or "").encode()), n_tokens, n_tokens > 4096] += 1
    assert (
        collect_multiset(count_tokens(odd_docs, resolve_tokenizer_path(name)))
        == expected
    )


def test_broadcasts_most_frequent_words_within_size_limit(monkeypatch, spark):
    monkeypatch.setattr(frequent, "FREQUENT_BYTES", 40)
    rows = [("a", 100, 0), ("b", 10, 1), ("c", 1, 2), ("d", 1, 3), ("e" * 999, 500, 4)]
    words = table(spark, rows, "word string, occurrences long, n long")
    lookup_values = frequent.FrequentWords.of(words, "word", "n").look_up(
        pa.array([row[0] for row in rows])
    )
    assert lookup_values.tolist() == [0, 1, -1, -1, -1]


def test_handles_empty_input(no_docs):
    assert (
        count_tokens(no_docs, resolve_tokenizer_path(SENTENCEPIECE_FILE)).collect()
        == []
    )


def test_sample_corpus_counts_match_reference(spark, sample_dir, sample_texts):
    counts = dict(
        token_counts(spark, sample_dir).select("doc_id", "n_tokens").collect()
    )
    assert counts == {
        doc_id: len(library_encoder(SENTENCEPIECE_FILE)(text))
        for doc_id, text in sample_texts.items()
    }
