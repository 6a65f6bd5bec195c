"""Byte-level BPE tokenizer with a two-tier lookup.

Most pre-tokens are already in the vocabulary and are resolved in batches with a minimal perfect
hash. The rest fall back to pairwise BPE merges, using a heap over a linked list of their bytes.
"""

import base64
from array import array
from collections.abc import Callable, Mapping
from functools import cached_property, partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from liftworks.llm.common import arrays
from liftworks.llm.common.documents import Words, select_texts
from liftworks.llm.common.tasks import Columns, map_chunks
from liftworks.llm.tokens.perfect_hash import PerfectHash

# Standard pre-tokenization: English contractions and runs of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each worker caches token IDs for up to this many short pre-tokens (about 75 MB).
_REMEMBERED = 2**19
_MAX_CACHED_LENGTH = 32


class CachedEncoder[Text: (str, bytes)](dict[Text, bytes]):
    """Apply a pre-token encoder to Arrow arrays, memoizing the results in a bounded cache."""

    def __init__(self, encode: Callable[[Text], list[int]]):
        super().__init__()
        self._encode = encode

    def __missing__(self, pre_token: Text) -> bytes:
        packed_ids = array("i", self._encode(pre_token)).tobytes()
        if len(self) >= _REMEMBERED:
            # Evict the newest 25% of entries, since frequent words tend to be cached first.
            for _ in range(_REMEMBERED // 4):
                self.popitem()
        if len(pre_token) <= _MAX_CACHED_LENGTH:
            self[pre_token] = packed_ids
        return packed_ids

    def __call__(self, pre_tokens: pa.Array) -> pa.ListArray:
        packed_rows = list(map(self.__getitem__, arrays.as_list(pre_tokens)))
        data, offsets = arrays.flatten_binary_array(pa.array(packed_rows, pa.binary()))
        return arrays.build_list_array(data.view(np.int32), offsets // 4)


def concat_token_ids(
    ids: pa.ListArray, codes: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate the token IDs of dictionary-encoded pre-tokens into one list per text.

    ``ids`` has one list per distinct pre-token, ``codes`` indexes into ``ids``, and ``offsets``
    delimits each text's slice of ``codes``.
    """
    flat_ids, id_offsets = arrays.flatten_list_array(ids.take(codes))
    return arrays.build_list_array(flat_ids, id_offsets[offsets])


def merge_bytes(ranks: Mapping[bytes, int], pre_token: bytes) -> list[int]:
    """Apply BPE merges to a pre-token in O(n log n) time and return its token IDs.

    Merges the lowest-ranked adjacent pair, leftmost first, until no pair is in the vocabulary.
    """
    get_rank, size = ranks.get, len(pre_token)
    # Segments are indexed by start offset. ``ends`` points to the next segment, or is 0 once a
    # segment has been merged into its predecessor.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    pairs = ((get_rank(pre_token[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1))
    heap = [pair for pair in pairs if pair[0] is not None]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if (
            start
            and (rank := get_rank(pre_token[prev_starts[start] : end])) is not None
        ):
            heappush(heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(pre_token[start : ends[end]])) is not None:
            heappush(heap, (rank, start, end, ends[end]))
    return [ranks[pre_token[start:end]] for start, end in enumerate(ends) if end]


class ByteBpe:
    """Byte-level BPE tokenizer that uses merge ranks as token IDs and has no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        hashes = arrays.hash_strings(pa.array(list(ranks), pa.binary()))
        self._perfect_hash = PerfectHash.build(hashes)
        self._id_in_slot = np.empty(len(ranks), np.int32)
        self._id_in_slot[self._perfect_hash.slots(hashes)] = list(ranks.values())

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "ByteBpe":
        """Load a vocabulary in ``.tiktoken`` format: one base64 token and its rank per line."""
        lines = (
            line.split(b" ") for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def __getstate__(self) -> dict:
        """Exclude the merge cache when pickling for broadcast; each worker builds its own."""
        return {name: value for name, value in vars(self).items() if name != "_merge"}

    @cached_property
    def _merge(self) -> Callable[[pa.Array], pa.ListArray]:
        return CachedEncoder(partial(merge_bytes, self._ranks))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        matches = [
            self._pattern.findall(text, concurrent=False)
            for text in arrays.as_list(texts)
        ]
        pre_tokens = Words.of(pa.array(matches, pa.list_(pa.binary())))
        distinct = pre_tokens.distinct

        candidate_ids = self._id_in_slot[
            self._perfect_hash.slots(arrays.hash_strings(distinct))
        ]
        in_vocab = pc.equal(self._tokens.take(candidate_ids), distinct).to_numpy(
            zero_copy_only=False
        )
        lookup_ids = arrays.build_list_array(
            candidate_ids, np.arange(len(distinct) + 1)
        )
        merged_ids = self._merge(distinct.filter(~in_vocab))

        row_indices = np.arange(len(distinct))
        row_indices[~in_vocab] = len(lookup_ids) + np.arange(len(merged_ids))
        ids = pa.concat_arrays([lookup_ids, merged_ids])
        return concat_token_ids(ids, row_indices[pre_tokens.codes], pre_tokens.offsets)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        flat_ids, offsets = arrays.flatten_list_array(ids)
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(arrays.build_list_array(tokens, offsets), b"")


def encode_documents(
    docs: DataFrame, bpe: ByteBpe, *, decode: bool = False
) -> DataFrame:
    """Tokenize each document's full text, returning ``doc_id`` and token ``ids``.

    If ``decode`` is true, also return the round-tripped ``decoded`` bytes.

    Produces one row per input row, including those with null or duplicate ``doc_id``. Null or empty
    text yields no tokens, and other columns are ignored. Does not trigger a shuffle.
    """
    bpe_bc = docs.sparkSession.sparkContext.broadcast(bpe)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = bpe_bc.value.encode(batch["text"])
        return [batch["doc_id"], ids, *([bpe_bc.value.decode(ids)] if decode else [])]

    schema = "doc_id long, ids array<int>" + (", decoded binary" if decode else "")
    return map_chunks(select_texts(docs), encode_batch, schema)


def decode_documents(encoded_docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and the ``decoded`` bytes.

    A null list decodes to empty bytes. A list containing a null or unknown ID decodes to null.
    """
    bpe_bc = encoded_docs.sparkSession.sparkContext.broadcast(bpe)
    return map_chunks(
        encoded_docs.selectExpr("bigint(doc_id) AS doc_id", "ids"),
        lambda batch: [batch["doc_id"], bpe_bc.value.decode(batch["ids"])],
        "doc_id long, decoded binary",
    )
