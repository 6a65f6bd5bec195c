"""Near-duplicate detection using the weighted Jaccard similarity of word shingles.

Each text is a multiset of shingles, so a passage repeated ten times differs from one occurrence.
LSH banding of BagMinHash signatures generates candidates, which are then verified by exact multiset
overlap.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from liftworks.functions.expressions import to_aliased_columns
from liftworks.llm.common import arrays
from liftworks.llm.common.documents import Words, filter_by_doc_keys, text_digest
from liftworks.llm.similarity.bag_minhash import compute_signatures
from liftworks.llm.similarity.bags import Bags
from liftworks.llm.similarity.classes import CLUSTER_COLUMNS, cluster_by_similarity

# Texts per signature batch, chosen so that the working set fits in a core's cache.
_SIGNATURE_BATCH_SIZE = 64


@dataclass(frozen=True)
class Shingles:
    """Similarity measure over lowercased word n-grams of length ``words``.

    A shorter text, even an empty one, yields a single shingle. Texts with similarity ``s`` share no
    band with probability ``(1 - s ** band_slots) ** bands``: by default 6e-5 at 0.8, and 3e-11 at
    0.9.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_slots: int = 6

    def bags(self, texts: pa.Array) -> Bags:
        words = Words.of(pc.utf8_split_whitespace(texts))
        word_hashes = arrays.hash_strings(pc.utf8_lower(words.distinct))
        lengths = np.diff(words.offsets)
        offsets = arrays.lengths_to_offsets(np.maximum(lengths, self.words))
        padded = np.zeros(offsets[-1], np.uint64)
        padded[arrays.concat_ranges(offsets[:-1], lengths)] = word_hashes[words.codes]

        hashes = padded
        for step in range(1, self.words):
            hashes = arrays.mix64(hashes[:-1]) + padded[step:]
        counts = np.diff(offsets) - self.words + 1
        return Bags.of(
            hashes[arrays.concat_ranges(offsets[:-1], counts)],
            arrays.lengths_to_offsets(counts),
        )

    def buckets(self, bags: Bags) -> pa.ListArray:
        n_bags = len(bags.offsets) - 1
        keys = np.tile(np.arange(self.bands, dtype=np.uint64), (n_bags, 1))
        for start in range(0, n_bags, _SIGNATURE_BATCH_SIZE):
            batch = slice(start, start + _SIGNATURE_BATCH_SIZE)
            # Round to float32 because the last digit of a logarithm can differ between machines.
            signatures = compute_signatures(
                bags[batch], self.bands * self.band_slots
            ).astype(np.float32)
            for band_slot in np.split(
                signatures.view(np.uint32), self.band_slots, axis=1
            ):
                keys[batch] = arrays.mix64(
                    keys[batch] * arrays.GOLDEN_GAMMA + band_slot
                )
        return arrays.build_list_array(
            keys.view(np.int64).ravel(), np.arange(n_bags + 1) * self.bands
        )


def cluster_near_duplicates(
    docs: DataFrame, shingles: Shingles = Shingles()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for every row.

    A cluster is a connected component of similar texts, identified by its smallest ``doc_id``.
    Exactly one row with that id is kept, even if rows are duplicated. A row with a null id is kept
    only if all ids in its cluster are null, in which case ``class_id`` is null too. Null, empty and
    blank texts form one cluster. Other columns are ignored.
    """
    return cluster_by_similarity(docs, shingles).select(*CLUSTER_COLUMNS)


def drop_near_duplicates(docs: DataFrame, shingles: Shingles = Shingles()) -> DataFrame:
    """Return the row that ``cluster_near_duplicates`` keeps for each cluster, with all columns.

    Ties between rows with the same id and text are broken by a hash of the whole row.
    """
    clusters = cluster_by_similarity(docs, shingles)
    unique_docs = filter_by_doc_keys(docs, clusters.filter("NOT kept"), "anti")
    duplicate_keys = clusters.filter("is_first AND NOT kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicate_docs = filter_by_doc_keys(docs, duplicate_keys, "semi").selectExpr(
        "struct(*) AS doc"
    )
    duplicate_groups = duplicate_docs.groupBy(
        "doc.doc_id", text_digest(duplicate_docs["doc.text"])
    )
    deduplicated = duplicate_groups.agg(
        *to_aliased_columns(doc="min_by(doc, xxhash64(string(doc)))")
    )
    return unique_docs.union(deduplicated.select("doc.*"))
