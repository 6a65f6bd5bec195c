"""Tests for fingerprints against reference spot signatures represented as word tuples."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from liftworks.llm.common.common_words import COMMON_WORDS
from liftworks.llm.similarity.fingerprints import (
    PrunedJaccard,
    SpotSignatures,
    compare_texts,
    cluster_fingerprints,
    fingerprint_documents,
    likeness,
)
from tests.llm.all_pairs import classes_of, jaccard
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    replace_random_words,
    generate_text,
)

FAMILY = [
    replace_random_words(
        generate_text(n % 3, random.Random(n).randint(150, 220)), n, n % 4
    )
    for n in range(60)
] + [generate_text(0, 150) * 2]


def spots(text: str) -> Counter:
    words = [word.strip(".") for word in text.lower().split()]
    chains = (
        (
            word,
            *[
                next_word
                for next_word in words[n + 1 :]
                if next_word not in COMMON_WORDS
            ][1:6:2],
        )
        for n, word in enumerate(words)
        if word in COMMON_WORDS
    )
    return Counter(chain for chain in chains if len(chain) == 4)


def fingerprints(*texts: str) -> list[str]:
    return SpotSignatures().fingerprints(pa.array(texts))


@pytest.mark.parametrize("threshold", [0.4, 0.8, 1])
def test_similarity_is_exact_and_pruning_preserves_matches(threshold):
    fingerprints_and_spots = list(zip(fingerprints(*FAMILY), map(spots, FAMILY)))
    for (left, left_spots), (right, right_spots) in combinations(
        fingerprints_and_spots, 2
    ):
        expected_similarity = jaccard(left_spots, right_spots)
        assert likeness(left, right) == expected_similarity
        assert PrunedJaccard(threshold).matches(left, right) == (
            expected_similarity >= threshold
        )


def test_fingerprint_ignores_boilerplate_without_stop_words():
    original, with_boilerplate = fingerprints(
        generate_text(1, 80), f"Home | News | Contact\n{generate_text(1, 80).upper()}"
    )
    assert original == with_boilerplate


def test_texts_without_anchors_have_distinct_fingerprints():
    texts = [
        "",
        "the",
        "of the",
        "один два три",
        "один два четыре",
        "日本語",
        "!!!",
        "???",
    ]
    assert len(set(fingerprints(*texts))) == len(texts)
    assert fingerprints(*texts) == [fingerprints(text)[0] for text in texts]


def test_clusters_match_brute_force(spark):
    texts = dict(enumerate(FAMILY))
    docs_df = documents(spark, [*texts.items(), (100, None), (101, "")])
    clusters_df = cluster_fingerprints(fingerprint_documents(docs_df)).select(
        "doc_id", "class_id"
    )
    assert dict(clusters_df.collect()) == classes_of(texts, spots) | {
        100: 100,
        101: 100,
    }


def test_edge_case_rows(odd_docs):
    expected = [
        (doc_id, fingerprints(text or "")[0]) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_multiset(fingerprint_documents(odd_docs)) == Counter(expected)
    versions_df = odd_docs.selectExpr("*", "text AS copy", "string(NULL) AS lost")
    compared_df = compare_texts(versions_df, {"copy": "copy", "lost": "lost"})
    columns = (
        "doc_id",
        "fingerprint",
        "near_copy",
        "matches_copy",
        "near_lost",
        "matches_lost",
    )
    assert collect_multiset(compared_df, *columns) == Counter(
        (doc_id, fp, 1, True, not fp, not fp) for doc_id, fp in expected
    )


def test_empty_input(no_docs):
    assert fingerprint_documents(no_docs).collect() == []
