"""End-to-end tests for the corpus pipeline, running each stage on the previous stage's output."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from liftworks.sources.scratch import store
from tests.llm.all_pairs import classes_of, shingles
from tests.llm.corpus import collect_multiset


def run_stages(spark, docs, data_dir) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, data_dir))
        results.append(docs)
    return results


def test_pipeline_applies_every_stage(spark, monkeypatch, sample_dir, sample_texts):
    stage_outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "store",
        lambda df: stage_outputs.append(store(df)) or stage_outputs[-1],
    )
    chunks = corpus_pipeline.run(spark, sample_dir).collect()
    columns = pq.read_schema(f"{sample_dir}/documents.parquet").names
    assert [docs.columns for docs in stage_outputs] == [columns] * 3
    non_toxic_ids, high_quality_ids, deduplicated_ids = (
        {doc_id for (doc_id,) in collect_multiset(docs, "doc_id")}
        for docs in stage_outputs
    )

    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    confusion = Counter(
        (row["toxic"], row["doc_id"] in non_toxic_ids) for row in labels
    )
    assert (
        confusion[1, False] > 3 * confusion[1, True]
        and confusion[0, False] < 0.01 * confusion[0, True]
    )
    confusion = Counter(
        (row["quality"], row["doc_id"] in high_quality_ids)
        for row in labels
        if row["doc_id"] in non_toxic_ids
    )
    assert (
        confusion[0, False] > 20 * confusion[0, True]
        and confusion[1, False] < 0.05 * confusion[1, True]
    )
    assert deduplicated_ids == set(
        classes_of(
            {doc_id: sample_texts[doc_id] for doc_id in high_quality_ids}, shingles
        ).values()
    )
    assert {chunk.doc_id for chunk in chunks} == deduplicated_ids
    assert all(
        len(chunk.ids) == chunk.length <= 2048 - chunk.offset for chunk in chunks
    )


def test_handles_edge_case_rows(spark, sample_dir, odd_docs):
    non_toxic_df, high_quality_df, deduplicated_df, chunks_df = run_stages(
        spark, odd_docs, sample_dir
    )
    assert collect_multiset(non_toxic_df) == collect_multiset(odd_docs)
    assert high_quality_df.columns == deduplicated_df.columns == odd_docs.columns
    assert collect_multiset(high_quality_df, "doc_id") == {
        (5,): 3,
        (None,): 2,
        (2**62,): 1,
    }
    assert collect_multiset(deduplicated_df, "doc_id") == {
        (5,): 2,
        (None,): 2,
        (2**62,): 1,
    }
    assert collect_multiset(
        chunks_df.filter("start = 0"), "doc_id"
    ) == collect_multiset(deduplicated_df, "doc_id")


def test_handles_empty_input(spark, sample_dir, no_docs):
    assert [docs.count() for docs in run_stages(spark, no_docs, sample_dir)] == [0] * 4
