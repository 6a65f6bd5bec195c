"""Count tokens per document without materializing its token IDs.

A document's token count is the sum of ``frequency * n_pieces`` over its distinct pre-tokens. Each
distinct pre-token in the corpus is therefore encoded only once, and the counts are joined back.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from liftworks.functions.expressions import to_aliased_columns
from liftworks.llm.common import arrays
from liftworks.llm.common.documents import select_texts
from liftworks.llm.common.frequent import FrequentWords
from liftworks.llm.common.numbering import materialize_with_row_key
from liftworks.llm.common.tasks import Columns, map_chunks
from liftworks.llm.tokens.pre_tokenizers import PreTokenizer, load_tokenizer
from liftworks.sources.scratch import store

_FREQUENCIES_SCHEMA = (
    "doc_id long, n_bytes long, frequent_tokens long,"
    " rare array<struct<pre_token string, frequency long>>"
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str | Path, limit: int = 4096
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each document.

    Counts match the tokenizer library exactly. Each input row is counted separately, including
    those with null or duplicate ``doc_id``. Null or empty text has 0 bytes and 0 tokens. Text is
    never truncated, and other columns are ignored.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        load_tokenizer(tokenizer_path)
    )
    texts = select_texts(docs)
    piece_counts = store(_count_pieces(texts, tokenizer_bc))
    frequencies = materialize_with_row_key(
        _compute_pre_token_frequencies(texts, tokenizer_bc, piece_counts)
    )
    rare_totals = (
        frequencies.selectExpr("row_key", "inline(rare)")
        .join(piece_counts, "pre_token")
        .groupBy("row_key")
        .agg(*to_aliased_columns(rare_tokens="sum(frequency * n_pieces)"))
    )
    return frequencies.join(rare_totals, "row_key", "left").selectExpr(
        "doc_id",
        "n_bytes",
        "frequent_tokens + coalesce(rare_tokens, 0) AS n_tokens",
        f"n_tokens > {limit} AS over_limit",
    )


def _count_pieces(texts: DataFrame, tokenizer_bc: Broadcast[PreTokenizer]) -> DataFrame:
    """Return the corpus ``occurrences`` and token count (``n_pieces``) per ``pre_token``."""

    def count_occurrences(batch: pa.RecordBatch) -> Columns:
        pre_tokens = tokenizer_bc.value.split(batch["text"])
        return [pre_tokens.distinct, np.bincount(pre_tokens.codes)]

    def add_piece_counts(batch: pa.RecordBatch) -> Columns:
        ids = map(tokenizer_bc.value.ids, arrays.as_list(batch["pre_token"]))
        return [*batch.columns, list(map(len, ids))]

    batch_counts = map_chunks(
        texts, count_occurrences, "pre_token string, occurrences long"
    )
    totals = batch_counts.groupBy("pre_token").agg(
        *to_aliased_columns(occurrences="sum(occurrences)")
    )
    return map_chunks(
        totals, add_piece_counts, "pre_token string, occurrences long, n_pieces long"
    )


def _compute_pre_token_frequencies(
    texts: DataFrame, tokenizer_bc: Broadcast[PreTokenizer], piece_counts: DataFrame
) -> DataFrame:
    """Compute pre-token frequencies per document.

    Frequent pre-tokens are resolved with a broadcast lookup and pre-aggregated into a token count.
    """
    frequent_words_bc = texts.sparkSession.sparkContext.broadcast(
        FrequentWords.of(piece_counts, "pre_token", "n_pieces")
    )

    def compute_frequencies(batch: pa.RecordBatch) -> Columns:
        pre_tokens = tokenizer_bc.value.split(batch["text"])
        n_pieces = frequent_words_bc.value.look_up(pre_tokens.distinct)[
            pre_tokens.codes
        ]
        is_rare = n_pieces < 0
        rows = arrays.offsets_to_row_indices(pre_tokens.offsets)[is_rare]
        codes = pre_tokens.codes[is_rare]
        unique_indices, inverse = arrays.distinct_rows(rows, codes)
        rare_counts = pa.StructArray.from_arrays(
            [pre_tokens.distinct.take(codes[unique_indices]), np.bincount(inverse)],
            ["pre_token", "frequency"],
        )
        return [
            batch["doc_id"],
            pc.binary_length(batch["text"]),
            arrays.row_sums(np.maximum(n_pieces, 0), pre_tokens.offsets),
            arrays.build_list_array(
                rare_counts,
                np.searchsorted(rows[unique_indices], np.arange(len(batch) + 1)),
            ),
        ]

    return map_chunks(texts, compute_frequencies, _FREQUENCIES_SCHEMA)
