"""Tests for Elias-Fano against plain arrays and the n-gram model against reference Kneser-Ney."""

import math
import random
from bisect import bisect_left
from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from liftworks.llm.common import frequent
from liftworks.llm.language_model.elias_fano import EliasFano
from liftworks.llm.language_model.model import ModelSettings, NgramModel
from liftworks.llm.language_model.trie import Trie
from liftworks.llm.queries import language_model_scores
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, documents, generate_text

DISCOUNTS = ModelSettings().discounts
INTEGERS = st.integers(0, 200) | st.integers(0, 2**50)

# Allow half a log-scale quantization step of error per trie level.
ROUNDING_TOLERANCE = 0.5 / 256


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


class ReferenceModel:
    """Dictionary-based Kneser-Ney reference implementation without quantization."""

    def __init__(self, texts, order: int):
        self.order = order
        self.counts = Counter(token for text in texts for token in tokenize(text))
        self.size = self.counts.total() + 0.5 * (len(self.counts) + 1)
        self.successors = defaultdict(Counter)
        ngram_counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for _ in range(order - 1):
            for ngram, count in ngram_counts.items():
                self.successors[ngram[:-1]][ngram[-1]] = count
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)
        self.sums = {
            context: (counts.total(), sum(map(self.discount, counts.values())))
            for context, counts in self.successors.items()
        }

    @staticmethod
    def discount(count: int) -> float:
        return count and DISCOUNTS[min(count, 3) - 1]

    def grams(self, text):
        padded = [b""] * (self.order - 1) + tokenize(text)
        return zip(*(padded[n:] for n in range(self.order)))

    def probability(self, ngram) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram[0]] + 0.5) / self.size
        if ngram[:-1] not in self.sums:
            return self.probability(ngram[1:])
        count, (total, discount_mass) = (
            self.successors[ngram[:-1]][ngram[-1]],
            self.sums[ngram[:-1]],
        )
        return (
            count - self.discount(count) + discount_mass * self.probability(ngram[1:])
        ) / total

    def check(self, row, text) -> None:
        tokens = tokenize(text)
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(t in self.counts for t in tokens),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10(self.probability([t])) for t in tokens)
        )
        expected_score = sum(
            math.log10(self.probability(ngram)) for ngram in self.grams(text)
        )
        assert row.score == pytest.approx(
            expected_score, abs=len(tokens) * (self.order - 1) * ROUNDING_TOLERANCE
        )


@settings(deadline=None)
@given(st.lists(INTEGERS, min_size=1).map(sorted), st.lists(INTEGERS))
def test_elias_fano_indexing_and_search_match_sorted_list(values, targets):
    sequence, targets = EliasFano.of(np.array(values)), targets + values
    assert sequence[np.arange(len(values))].tolist() == values
    indices, is_equal = sequence.successors(np.array(targets))
    assert indices.tolist() == [bisect_left(values, target) for target in targets]
    assert is_equal.tolist() == [target in values for target in targets]


def test_elias_fano_meets_space_bound():
    values = np.sort(np.random.default_rng(0).integers(10**8, size=100_000))
    bits_per_value = (
        sum(array.nbytes for array in EliasFano.of(values).arrays) * 8 / len(values)
    )
    assert bits_per_value < 2.1 + math.log2(1000)


def test_memory_mapped_trie_probabilities_sum_to_one(tmp_path):
    samples = np.random.default_rng(1).zipf(1.5, (20_000, 3)) % 50
    ngrams, counts = np.unique(samples, axis=0, return_counts=True)
    Trie.build(list(ngrams.T), counts, DISCOUNTS).save(f"file:{tmp_path}/trie")
    allocated_before = pa.total_allocated_bytes()
    trie = Trie.open(f"file:{tmp_path}/trie")
    assert pa.total_allocated_bytes() <= allocated_before
    for context in [(1, 1), (2, 49), (49, 1), (99, 99)]:
        probs = np.full(50, 1 / 50)
        for discounted_probs, backoff_weights in trie.terms(
            [*(np.full(50, n) for n in context), np.arange(50)]
        ):
            probs = discounted_probs + backoff_weights * probs
        assert probs.sum() == pytest.approx(1, abs=0.01)


@pytest.mark.parametrize("order", [2, 4])
def test_edge_case_rows_with_sharded_tries(monkeypatch, odd_docs, output, order):
    monkeypatch.setattr(frequent, "FREQUENT_BYTES", 3000)
    _, scores_df = NgramModel.train(
        odd_docs, output, ModelSettings(order, trie_tokens=2000)
    )
    assert len(list(Path(output).glob("word-*"))) > 1
    reference = ReferenceModel([text for _, text in EDGE_CASE_ROWS], order)
    texts = {(doc_id, len(tokenize(text))): text for doc_id, text in EDGE_CASE_ROWS}
    rows = scores_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    for row in rows:
        reference.check(row, texts[row.doc_id, row.n_tokens])


def test_saved_model_scores_are_independent_of_sharding(spark, tmp_path):
    train_df = documents(spark, [(n, generate_text(n, 200)) for n in range(20)])
    words = generate_text(3, 200).split()
    shuffled_text = " ".join(random.Random(0).sample(words, len(words)))
    eval_df = documents(
        spark, [(0, " ".join(words)), (1, shuffled_text), (2, "never seen before")]
    )
    unsharded_model, _ = NgramModel.train(train_df, str(tmp_path / "whole"))
    NgramModel.train(train_df, str(tmp_path / "parts"), ModelSettings(trie_tokens=300))
    sharded_model = NgramModel.load(spark, str(tmp_path / "parts"))
    scores = collect_multiset(unsharded_model.score(eval_df), "doc_id", "perplexity")
    assert (
        collect_multiset(sharded_model.score(eval_df), "doc_id", "perplexity") == scores
    )
    assert [doc_id for doc_id, _ in sorted(scores, key=lambda row: row[1])] == [0, 1, 2]


def test_probability_of_heavily_duplicated_text_does_not_exceed_one(spark, output):
    _, scores_df = NgramModel.train(
        documents(spark, [(n, "a b c") for n in range(2000)]), output
    )
    assert collect_multiset(scores_df, "score") == {(0.0,): 2000}


def test_empty_training_corpus(spark, no_docs, output):
    model, scores_df = NgramModel.train(no_docs, output)
    assert scores_df.collect() == []
    assert collect_multiset(model.score(documents(spark, [(1, "a b")]))) == {
        (1, 3, 0, 0, 0.0, 0.0, 1.0): 1
    }


def test_sample_corpus_matches_reference_model(spark, sample_dir, sample_texts):
    held_out_ids = {
        doc_id for doc_id in sample_texts if crc32(str(doc_id).encode()) % 5 == 1
    }
    reference = ReferenceModel(
        [text for doc_id, text in sample_texts.items() if doc_id not in held_out_ids], 3
    )
    rows = language_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    assert {row.train_tokens for row in rows} == {reference.counts.total()}
    for row in rows:
        reference.check(row, sample_texts[row.doc_id])
    assert sum(row.score > row.base_score for row in rows if row.held_out) > 0.9 * len(
        held_out_ids
    )
