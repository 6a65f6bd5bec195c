"""Tests for MinHash signatures against weighted Jaccard and clustering against brute force."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from liftworks.llm.common.components import find_connected_components
from liftworks.llm.queries import near_duplicates
from liftworks.llm.similarity import verification
from liftworks.llm.similarity.bag_minhash import compute_signatures
from liftworks.llm.similarity.bags import Bags, pairwise_jaccard
from liftworks.llm.similarity.near_duplicates import (
    Shingles,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from liftworks.sources.scratch import store
from tests.llm.all_pairs import classes_of, components, jaccard, shingles
from tests.llm.corpus import (
    collect_multiset,
    documents,
    replace_random_words,
    generate_text,
    table,
)


def bags(elements: np.ndarray, *weights: np.ndarray) -> Bags:
    is_present = np.concatenate(weights) > 0
    offsets = np.cumsum([0, *map(np.count_nonzero, weights)])
    return Bags(
        np.tile(elements, len(weights))[is_present],
        np.concatenate(weights)[is_present],
        offsets,
    )


@pytest.mark.parametrize(
    ("n_elements", "heaviest"), [(1, 9), (3, 10**6), (40, 7), (3000, 2)]
)
def test_signature_match_rate_approximates_weighted_jaccard(n_elements, heaviest):
    rng = np.random.default_rng(n_elements)
    left, right = rng.integers(n_elements == 1, heaviest + 1, (2, n_elements))
    match_rates = []
    for _ in range(60):
        elements = rng.integers(2**64, size=n_elements, dtype=np.uint64)
        left_sig, right_sig = compute_signatures(bags(elements, left, right), 128)
        match_rates.append(np.mean(left_sig == right_sig))
    expected_similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert np.mean(match_rates) == pytest.approx(expected_similarity, abs=0.02)


def test_union_signature_is_elementwise_minimum_for_sparse_and_dense_bags():
    rng = np.random.default_rng(0)
    elements = rng.integers(2**64, size=500, dtype=np.uint64)
    sparse = (np.arange(500) < 3) * 2000
    dense = rng.integers(0, 50, 500)
    sparse_sig, dense_sig, union_sig = compute_signatures(
        bags(elements, sparse, dense, np.maximum(sparse, dense)), 192
    )
    assert (np.minimum(sparse_sig, dense_sig) == union_sig).all()


def test_pairwise_jaccard_counts_repeated_shingles():
    passage = generate_text(0, 3000)
    texts = [
        passage,
        f"{passage} {passage}",
        replace_random_words(passage, 1, 50),
        passage.upper(),
        "",
        "a b",
    ]
    similarities = pairwise_jaccard(Shingles().bags(pa.array(texts)).as_sets())
    assert similarities.tolist() == [
        [jaccard(shingles(a), shingles(b)) for b in texts] for a in texts
    ]


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(1000), 120)
    edges = [*zip(nodes[:30], nodes[1:31]), *((node, nodes[40]) for node in nodes[40:])]
    roots_df = find_connected_components(
        table(spark, edges, "node long, other long"), store
    )
    assert dict(roots_df.collect()) == {
        node: root for node, root in components(nodes, edges).items() if node != root
    }


def test_tiling_large_candidate_groups_preserves_clusters(spark, monkeypatch):
    monkeypatch.setattr(verification, "TILE_TEXTS", 12)
    base = generate_text(1, 200)
    prefix = generate_text(2, 90)
    variants = [base, *(replace_random_words(base, n, n % 11) for n in range(150))]
    # Each matches one outlying variant and none of the variants closer to the base text.
    second_order_variants = [
        replace_random_words(text, 1000 + n, 2) for n, text in enumerate(variants[::5])
    ]
    shared_prefix_texts = [
        f"{prefix} {generate_text(500 + n, 5 + n % 30)}" for n in range(80)
    ]
    texts = dict(enumerate(variants + second_order_variants + shared_prefix_texts))
    clusters_df = cluster_near_duplicates(documents(spark, texts.items()))
    assert dict(clusters_df.select("doc_id", "class_id").collect()) == classes_of(
        texts, shingles
    )


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = [f"w{n}" for n in range(129)]
    rows = [(size, " ".join(words[: size + 4])) for size in (125, 100, 80, 63)]
    assert collect_multiset(cluster_near_duplicates(documents(spark, rows))).keys() == {
        (125, 80, 3, False),
        (100, 80, 3, False),
        (80, 80, 3, True),
        (63, 63, 1, True),
    }


def test_edge_case_rows(odd_docs):
    singletons = {(doc_id, doc_id, 1, True): 1 for doc_id in (4, 5, -6, 2**62, 8, 9)}
    blanks = {(doc_id, 1, 4, doc_id == 1): 1 for doc_id in (1, 2, 3, None)}
    duplicate_id_rows = {
        (5, 5, 2, True): 1,
        (5, 5, 2, False): 1,
        (None, None, 1, True): 2,
    }
    assert (
        collect_multiset(cluster_near_duplicates(odd_docs))
        == singletons | blanks | duplicate_id_rows
    )
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        zip([1, 4, 5, 5, None, None, -6, 2**62, 8, 9])
    )


def test_empty_input(no_docs):
    assert cluster_near_duplicates(no_docs).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    cluster_ids = dict(
        near_duplicates(spark, sample_dir).select("doc_id", "class_id").collect()
    )
    assert cluster_ids == classes_of(sample_texts, shingles)


def test_near_duplicate_with_null_id_is_clustered(spark):
    rows = [
        (None, generate_text(1, 300)),
        (7, replace_random_words(generate_text(1, 300), 0, 1)),
    ]
    assert collect_multiset(cluster_near_duplicates(documents(spark, rows))).keys() == {
        (None, 7, 2, False),
        (7, 7, 2, True),
    }
