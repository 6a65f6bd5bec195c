"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke 2008).

A spot signature is a stopword (the anchor) plus a chain of the content words after it. Stopwords
are frequent in prose and rare in menus and banners, so the signatures capture a page's content
rather than its boilerplate. A fingerprint is the sorted multiset of a text's signatures, stored as
base64-encoded 48-bit hashes. Fingerprints are compared by multiset Jaccard similarity.
"""

import base64
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from liftworks.llm.common import arrays
from liftworks.llm.common.common_words import COMMON_WORDS
from liftworks.llm.common.documents import (
    extract_normalized_words,
    select_texts,
    sanitize_text,
)
from liftworks.llm.common.tasks import Columns, map_chunks
from liftworks.llm.similarity.bags import Bags
from liftworks.llm.similarity.classes import CLUSTER_COLUMNS, cluster_by_similarity

_HASH_BYTES = 6
_HASH_CHARS = 8


@dataclass(frozen=True)
class SpotSignatures:
    """Extracts signatures of ``chain`` words: every ``distance``-th content word after an anchor.

    If a text has no complete chain (e.g. it is very short or in another language), every word is
    an anchor and chains may be truncated. A non-empty text with no words is hashed whole into a
    single signature.
    """

    anchors: Sequence[str] = COMMON_WORDS
    distance: int = 2
    chain: int = 3

    def fingerprints(self, texts: pa.Array) -> list[str]:
        words = extract_normalized_words(texts)
        hashes = arrays.hash_strings(words.distinct)[words.codes]
        is_stopword = pc.is_in(
            words.distinct, pa.array(self.anchors, words.distinct.type)
        )
        is_anchor = is_stopword.to_numpy(zero_copy_only=False)[words.codes]
        row_indices = arrays.offsets_to_row_indices(words.offsets)

        content_offsets = arrays.lengths_to_offsets(~is_anchor)
        remaining_content = (
            content_offsets[words.offsets[1:]][row_indices] - content_offsets[1:]
        )
        is_chain_start = is_anchor & (remaining_content >= self.distance * self.chain)
        use_fallback = (arrays.row_sums(is_chain_start, words.offsets) == 0)[
            row_indices
        ]

        chain_starts = np.flatnonzero(is_chain_start | use_fallback)
        is_content = ~is_anchor | use_fallback
        content_hashes = hashes[is_content]
        content_offsets = arrays.lengths_to_offsets(is_content)
        signatures = hashes[chain_starts]
        ends = content_offsets[words.offsets[row_indices[chain_starts] + 1]]
        for step in range(1, self.chain + 1):
            positions = content_offsets[chain_starts + 1] + step * self.distance - 1
            signatures = arrays.mix64(signatures) + content_hashes.take(
                positions, mode="clip"
            ) * (positions < ends)

        sets = Bags.of(
            signatures, np.searchsorted(chain_starts, words.offsets)
        ).as_sets()
        has_no_words = (np.diff(words.offsets) == 0) & (
            pc.binary_length(texts).to_numpy() > 0
        )
        for row in np.flatnonzero(has_no_words):
            sets[row] = arrays.hash_strings(texts[row : row + 1])
        return list(map(_encode_fingerprint, sets))


def _encode_fingerprint(hashes: np.ndarray) -> str:
    leading_bytes = (
        np.sort(hashes).astype(">u8").view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES]
    )
    return base64.b64encode(leading_bytes.tobytes()).decode()


def _decode_fingerprint(fingerprint: str) -> np.ndarray:
    """Return the signatures in stored order, reading each one's base64 characters as a uint64."""
    return np.frombuffer(fingerprint.encode(), np.uint64)


@dataclass(frozen=True)
class PrunedJaccard:
    """Jaccard matcher that prunes pairs that cannot reach ``threshold``, with no false negatives.

    Length filter: sets are partitioned by length so similar ones are in the same or adjacent
    partitions. Prefix filter: signatures are globally ordered, so similar sets also have
    overlapping prefixes.
    """

    threshold: float = 0.8

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def partitions(self, lengths: np.ndarray | int) -> np.ndarray:
        """Map lengths to partitions that each span just over a factor of ``1 / threshold``."""
        return (
            np.log(np.maximum(lengths, 1)) // math.log(1.01 / self.threshold)
        ).astype(np.int64)

    def _prefix_lengths(self, lengths: np.ndarray) -> np.ndarray:
        min_overlap = np.floor(self.threshold * lengths).astype(np.int64)
        return np.minimum(lengths - min_overlap + 1, lengths)

    def matches(self, left: str, right: str) -> bool:
        if left == right:
            return True
        lengths = np.array([len(left), len(right)]) // _HASH_CHARS
        if np.ptp(self.partitions(lengths)) > 1:
            return False
        prefix_ends = self._prefix_lengths(lengths) * _HASH_CHARS
        prefixes_overlap = (
            _intersection_size(left[: prefix_ends[0]], right[: prefix_ends[1]]) > 0
        )
        return prefixes_overlap and likeness(left, right) >= self.threshold

    def bags(self, texts: pa.Array) -> Bags:
        data, offsets = arrays.flatten_binary_array(texts)
        signatures = data.copy().view(np.uint64)
        return Bags(
            signatures, np.ones(len(signatures), np.int64), offsets // _HASH_CHARS
        )

    def buckets(self, bags: Bags) -> pa.ListArray:
        """Return inverted index keys: each prefix signature in its set's partition and the next."""
        lengths = self._prefix_lengths(bags.sizes)
        prefix_hashes = arrays.mix64(
            bags.elements[arrays.concat_ranges(bags.offsets[:-1], lengths)]
        ).view(np.int64)
        keys = prefix_hashes + np.repeat(self.partitions(bags.sizes), lengths)
        return arrays.build_list_array(
            np.c_[keys, keys + 1].ravel(), arrays.lengths_to_offsets(2 * lengths)
        )


def _intersection_size(left: str, right: str) -> int:
    return len(
        set(_decode_fingerprint(left).tolist()).intersection(
            _decode_fingerprint(right).tolist()
        )
    )


def likeness(left: str, right: str) -> float:
    """Return the Jaccard similarity of two fingerprints. Identical ones score 1, even if empty."""
    if left == right:
        return 1.0
    overlap = _intersection_size(left, right)
    return overlap / ((len(left) + len(right)) // _HASH_CHARS - overlap)


def fingerprint_documents(
    docs: DataFrame, extractor: SpotSignatures = SpotSignatures()
) -> DataFrame:
    """Return each document's ``doc_id`` and the ``fingerprint`` of its full text.

    Produces one row per input row, including rows with null or duplicate ids. Null or empty text
    yields an empty fingerprint. Other columns are ignored.
    """
    return map_chunks(
        select_texts(docs),
        lambda chunk: [chunk["doc_id"], extractor.fingerprints(chunk["text"])],
        "doc_id long, fingerprint string",
    )


def cluster_fingerprints(
    fingerprints: DataFrame, matcher: PrunedJaccard = PrunedJaccard()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each fingerprint row.

    Clusters follow the rules of ``cluster_near_duplicates``, with an edge for every matching pair.
    """
    docs = fingerprints.selectExpr("doc_id", "fingerprint AS text")
    return cluster_by_similarity(docs, matcher).select(*CLUSTER_COLUMNS)


def compare_texts(
    df: DataFrame,
    comparison_columns: Mapping[str, str],
    passthrough_columns: Sequence[str] = ("doc_id",),
    extractor: SpotSignatures = SpotSignatures(),
    matcher: PrunedJaccard = PrunedJaccard(),
) -> DataFrame:
    """Compare each row's ``text`` with other text columns, such as earlier versions of a page.

    Returns ``passthrough_columns``, ``fingerprint`` and its ``length_partition``. Each
    ``name: column`` entry in ``comparison_columns`` adds ``{name}_fingerprint``, ``near_{name}``
    (Jaccard similarity) and ``matches_{name}``. Nulls, empty texts and duplicate ids are handled as
    in ``fingerprint_documents``.
    """
    text_columns = ["text", *comparison_columns.values()]
    texts = df.select(
        *passthrough_columns,
        *(sanitize_text(col(name)).alias(name) for name in text_columns),
    )

    def compare_chunk(chunk: pa.RecordBatch) -> Columns:
        base_fingerprints, *other_fingerprints = (
            extractor.fingerprints(chunk[name]) for name in text_columns
        )
        partitions = matcher.partitions(
            np.array(list(map(len, base_fingerprints))) // _HASH_CHARS
        )
        result = [
            *chunk.select(list(passthrough_columns)).columns,
            base_fingerprints,
            partitions,
        ]
        for other in other_fingerprints:
            result += [
                other,
                *(
                    list(map(f, base_fingerprints, other))
                    for f in (likeness, matcher.matches)
                ),
            ]
        return result

    fields = [
        df.select(*passthrough_columns).schema.toDDL(),
        "fingerprint string, length_partition int",
    ]
    fields += (
        f"{n}_fingerprint string, near_{n} double, matches_{n} boolean"
        for n in comparison_columns
    )
    return map_chunks(texts, compare_chunk, ", ".join(fields))
