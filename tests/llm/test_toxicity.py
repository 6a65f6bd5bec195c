"""Test toxicity scoring on held-out documents. The toxic words are synthetic."""

import math
import random
from collections import Counter
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from liftworks.llm.common.arrays import build_list_array
from liftworks.llm.filters.noisy_or import SentenceModel, split_sentences
from liftworks.llm.filters.toxicity import drop_toxic, score_toxicity, train_toxicity
from liftworks.llm.queries import toxicity_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

INSULTS = ["grumblefoot", "snarkling", "zorkish"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_document(seed: int) -> str:
    """Generate document text, inserting one insult when ``seed`` is a multiple of five."""
    words = generate_text(seed, 40 + seed % 100).split(" ")
    if seed % 5 == 0:
        words.insert(random.Random(seed).randrange(len(words)), INSULTS[seed % 3])
    return " ".join(words)


@pytest.fixture(scope="module")
def examples(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(100, 400)]
    edge_case_labels = [
        (100, 0),
        (100, 1),
        (101, None),
        (None, 1),
        (1, 1),
        (2, 1),
        (5, 0),
        (999, 1),
    ]
    docs = documents(
        spark,
        [(doc_id, make_document(doc_id)) for doc_id, _ in labels] + EDGE_CASE_ROWS,
    )
    return with_conflicting_columns(docs), table(
        spark, labels + edge_case_labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples) -> SentenceModel:
    return train_toxicity(*examples)


@settings(deadline=None)
@given(st.lists(st.text(st.sampled_from("ab .!\n。é")), min_size=1))
def test_sentence_splitting_is_lossless(texts):
    sentences = build_list_array(*split_sentences(pa.array(texts))).to_pylist()
    assert list(map("".join, sentences)) == texts


def test_model_trained_on_document_labels_locates_toxic_sentences(spark, model):
    texts = {doc_id: make_document(doc_id) for doc_id in range(1000, 1100)}
    for row in score_toxicity(documents(spark, texts.items()), model).collect():
        assert (row.score >= 0.5) == (row.doc_id % 5 == 0) == len(row.offending)
        for sentence in row.offending:
            assert INSULTS[row.doc_id % 3] in sentence.text
            assert texts[row.doc_id][sentence.start : sentence.end] == sentence.text


def test_sentence_scores_combine_by_noisy_or(spark):
    model = SentenceModel([{"zorkish": 40 + math.log(0.4 / 0.6)}], bias=-40.0)
    docs = documents(spark, [(1, "Zorkish! Fine."), (2, "Zorkish! Fine. So zorkish.")])
    one_insult, two_insults = sorted(score_toxicity(docs, model).collect())
    assert (one_insult.score, two_insults.score) == pytest.approx((0.4, 1 - 0.6**2))
    assert (one_insult.offending, [s.text for s in two_insults.offending]) == (
        [],
        ["Zorkish! ", "So zorkish."],
    )


def test_handles_edge_case_rows_and_insult_at_end_of_long_text(spark, model, odd_docs):
    scores = score_toxicity(odd_docs, model).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert {row.score for row in scores if row.doc_id in (1, 2)} == {
        min(row.score for row in scores)
    }
    toxic_rows = [
        (5, "You zorkish snarkling."),
        (None, f"{generate_text(9, 30_000)} Grumblefoot!"),
    ]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + toxic_rows))
    assert collect_multiset(drop_toxic(docs, model)) == collect_multiset(odd_docs)


def test_training_sample_is_bounded_and_independent_of_partitioning(
    monkeypatch, examples
):
    monkeypatch.setattr(SentenceModel, "fit", lambda texts, *_: texts.to_pylist())
    docs, labels = examples
    assert len(train_toxicity(docs, labels, max_rows=20)) == 20
    sample = train_toxicity(docs, labels, max_bytes=9000)
    assert 6000 < len("".join(sample).encode()) <= 9000
    assert train_toxicity(docs.repartition(5), labels, max_bytes=9000) == sample


def test_handles_empty_inputs(spark, no_docs, odd_docs):
    untrained_model = train_toxicity(no_docs, table(spark, [], LABELS_SCHEMA))
    assert score_toxicity(no_docs, untrained_model).collect() == []
    assert drop_toxic(odd_docs, untrained_model).count() == len(EDGE_CASE_ROWS)


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    corpus_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    scores_df = toxicity_scores(spark, corpus_dir).filter("held_out")
    predictions = dict(scores_df.select("doc_id", "predicted").collect())
    held_out = (row for row in labels if crc32(str(row["doc_id"]).encode()) % 5 == 0)
    confusion = Counter((row["toxic"], predictions[row["doc_id"]]) for row in held_out)
    assert confusion[1, 1] > 0.85 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[0, 1] < 0.01 * confusion[0, 0]
