"""Test quality signals against a Python reference and the label model on votes of known accuracy."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from liftworks.llm.filters.label_model import ABSTAIN, BAD, GOOD, LabelModel
from liftworks.llm.filters.quality import (
    drop_low_quality,
    score_quality,
    compute_quality_signals,
)
from liftworks.llm.queries import quality_verdicts
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, documents, generate_text

BASE_SIGNAL_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def compute_base_signals(doc_id, text) -> tuple:
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    word_chars, n_symbols = len(b"".join(words).decode()), sum(
        char in "#*$%&|<>" for char in text
    )
    return (
        doc_id,
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_reference_on_repetitive_and_edge_case_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "a\n", "\n", "\r\n", "é😀\x0b", "# ", " "]
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 60))) for n in range(300)
    ] + EDGE_CASE_ROWS
    signals = compute_quality_signals(documents(spark, rows))
    assert collect_multiset(signals, *BASE_SIGNAL_COLUMNS) == Counter(
        compute_base_signals(*row) for row in rows
    )
    plan = signals._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "MapInArrow", "Pandas"))


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(1)
    accuracies = [0.95, 0.85, 0.7, 0.6, 0.9]
    pattern_counts = Counter()
    for _ in range(40_000):
        true_label = GOOD if rng.random() < 0.7 else BAD
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        pattern_counts[
            tuple(vote if rng.random() < 0.6 else ABSTAIN for vote in votes)
        ] += 1
    model = LabelModel.fit(pattern_counts, len(accuracies))
    assert [model.good_share, *model.accuracies] == pytest.approx(
        [0.7, *accuracies], abs=0.02
    )


def test_rejects_low_quality_documents_but_tolerates_one_failed_rule(spark):
    rows = [(n, generate_text(n, 100)) for n in range(60)]
    # Deliberately corrupted documents: all caps, excess symbols and pipe-separated menu text.
    for n in range(60, 75, 3):
        rows += [
            (n, generate_text(n, 100).upper()),
            (n + 1, generate_text(n, 100).replace(" ", "### ")),
        ]
        rows += [(n + 2, generate_text(n, 100).replace(" ", " | "))]
    rows.append((75, generate_text(75, 100).replace(".\n", "\n").rstrip(".")))
    scores_by_id = {
        row.doc_id: row for row in score_quality(documents(spark, rows)).collect()
    }
    assert {doc_id for doc_id, row in scores_by_id.items() if not row.kept} == set(
        range(60, 75)
    )
    assert scores_by_id[75].against == "unfinished_lines"


def test_base_check_thresholds(spark):
    words = [f"w{n}" for n in range(45)]
    word_lists = [words[:9], words[:10], words + words[:5], words[:44] + words[:5]]
    scores_df = score_quality(documents(spark, enumerate(map(" ".join, word_lists))))
    assert dict(collect_multiset(scores_df, "doc_id", "base_failed").keys()) == {
        0: 1,
        1: 0,
        2: 0,
        3: 1,
    }


def test_edge_case_rows_are_scored_individually(odd_docs):
    assert collect_multiset(score_quality(odd_docs), *BASE_SIGNAL_COLUMNS) == Counter(
        compute_base_signals(*row) for row in EDGE_CASE_ROWS
    )
    filtered_df = drop_low_quality(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert collect_multiset(filtered_df, "doc_id") == {(5,): 3, (None,): 2, (2**62,): 1}


def test_handles_empty_input(no_docs):
    assert score_quality(no_docs).collect() == drop_low_quality(no_docs).collect() == []


def test_sample_corpus_predictions_match_unseen_labels(spark, sample_dir, sample_texts):
    scores_df = quality_verdicts(spark, sample_dir)
    assert collect_multiset(scores_df, *BASE_SIGNAL_COLUMNS) == Counter(
        compute_base_signals(*row) for row in sample_texts.items()
    )
    predictions = dict(scores_df.select("doc_id", "kept").collect())
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    assert sum(
        predictions[row["doc_id"]] == row["quality"] for row in labels
    ) > 0.95 * len(labels)
