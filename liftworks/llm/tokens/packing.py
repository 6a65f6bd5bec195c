"""Pack documents into training sequences while limiting splits and padding.

Only documents longer than the context window are split. The resulting pieces are bin-packed in one
global best-fit decreasing pass, so the result is independent of input partitioning.
"""

import zlib
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from liftworks.functions.expressions import to_aliased_columns
from liftworks.llm.common import arrays
from liftworks.llm.common.documents import select_texts
from liftworks.llm.common.numbering import (
    materialize_with_row_key,
    with_global_row_number,
)
from liftworks.llm.common.tasks import Columns, map_chunks
from liftworks.llm.tokens.best_fit import PackingPlan
from liftworks.llm.tokens.pre_tokenizers import load_tokenizer

CONTEXT_LENGTH = 2048

_PIECES_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    eos_id: int,
    window: int = CONTEXT_LENGTH,
    *,
    with_ids: bool = True,
) -> DataFrame:
    """Split documents into pieces and assign each piece to a training sequence.

    Returns one row per piece, with the ``split_documents`` columns plus ``sequence_id`` and
    ``offset``. If ``with_ids`` is false, ``ids`` is dropped and only the layout is returned.

    Each input row is a separate document, even if its ``doc_id`` is null or duplicated. Null or
    empty text encodes to just ``eos_id``, empty input yields no pieces, and other columns are
    ignored. Ties in piece length are broken by ``doc_id``, ``start`` and checksum.
    """
    pieces = split_documents(docs, tokenizer_path, eos_id, window)
    return assign_pieces_to_sequences(
        pieces if with_ids else pieces.drop("ids"), window
    )


def split_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    eos_id: int,
    window: int = CONTEXT_LENGTH,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into full windows plus any remainder.

    Each piece has its ``doc_id``, its token ``ids``, their ``start`` and ``length`` within the
    document, and the document's token count (``doc_tokens``). ``ids_crc32`` is the checksum of
    ``ids`` as little-endian 32-bit integers.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        load_tokenizer(tokenizer_path)
    )

    def split_batch(batch: pa.RecordBatch) -> Columns:
        flat_ids, offsets = arrays.flatten_list_array(
            tokenizer_bc.value.encode(batch["text"])
        )
        ids = np.insert(flat_ids.to_numpy(), offsets[1:], eos_id).astype(
            "<i4", copy=False
        )
        doc_lengths = np.diff(offsets) + 1
        n_pieces = -(-doc_lengths // window)
        row_indices = np.repeat(np.arange(len(batch)), n_pieces)
        starts = arrays.concat_ranges(0, n_pieces) * window
        lengths = np.minimum(doc_lengths[row_indices] - starts, window)
        piece_offsets = arrays.lengths_to_offsets(lengths)
        checksums = [
            zlib.crc32(ids[start:end])
            for start, end in pairwise(piece_offsets.tolist())
        ]
        doc_ids = batch["doc_id"].take(row_indices)
        pieces = arrays.build_list_array(ids, piece_offsets)
        return [doc_ids, starts, lengths, checksums, doc_lengths[row_indices], pieces]

    return map_chunks(select_texts(docs), split_batch, _PIECES_SCHEMA)


def assign_pieces_to_sequences(
    pieces: DataFrame, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it using best-fit decreasing.

    Sequence IDs are contiguous. Only the length histogram, which has at most ``window`` rows, is
    collected to the driver.
    """
    keyed_pieces = materialize_with_row_key(pieces)
    histogram = dict(keyed_pieces.groupBy("length").count().collect())
    plan_bc = pieces.sparkSession.sparkContext.broadcast(
        PackingPlan.best_fit_decreasing(histogram, window)
    )
    tiebreakers = ["doc_id", "start", "ids_crc32", "row_key"]
    ranked = with_global_row_number(
        keyed_pieces.select("length", *tiebreakers), [desc("length"), *tiebreakers]
    )
    assignments = map_chunks(
        ranked.select("row_key", "number"),
        lambda batch: [
            batch["row_key"],
            *plan_bc.value.locate(batch["number"].to_numpy()),
        ],
        "row_key long, sequence_id long, offset long",
    )
    return keyed_pieces.join(assignments, "row_key").drop("row_key")


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``.

    Each row has ``n_tokens``, ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces. ``ids``
    is padded to ``window`` unless ``n_tokens`` is a power of two.
    """
    sequences = packed_pieces.groupBy("sequence_id").agg(
        *to_aliased_columns(
            n_tokens="sum(length)",
            pieces="sort_array(collect_list(struct(offset, doc_id, ids)))",
        )
    )
    pad_length_expr = f"if(bit_count(n_tokens) = 1, 0, int({window} - n_tokens))"
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        f"concat(flatten(pieces.ids), array_repeat({pad_id}, {pad_length_expr})) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )
