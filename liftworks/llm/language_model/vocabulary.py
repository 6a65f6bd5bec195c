"""Assign ids to all training words by descending frequency, and encode documents as those ids.

Tokenization lowercases A to Z, splits on ASCII whitespace and appends one end token per document.
Because ids are ordered by frequency, a task can derive a word's count from its id alone.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from liftworks.functions.expressions import to_aliased_columns
from liftworks.llm.common import arrays
from liftworks.llm.common.documents import Words, select_texts
from liftworks.llm.common.frequent import FrequentWords
from liftworks.llm.common.numbering import (
    materialize_with_row_key,
    with_global_row_number,
)
from liftworks.llm.common.tasks import Columns, map_chunks
from liftworks.sources.scratch import store, temporary_tables, write_table

# Words are never empty, so this sentinel cannot collide with one.
_END_TOKEN = ""

# The most frequent ids cover most of any text, so their runs use a lookup table instead of a search.
_TABULATED_IDS = 2**18

# Cost mostly scales with distinct words per chunk, and larger chunks have proportionally fewer.
_TEXT_BYTES = 8 * 2**20


def _tokens(texts: pa.Array) -> Words:
    words = Words.of(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    return Words(
        pa.concat_arrays([words.distinct, pa.array([_END_TOKEN], words.distinct.type)]),
        np.insert(words.codes, words.offsets[1:], len(words.distinct)),
        words.offsets + np.arange(len(words.offsets)),
    )


@dataclass(frozen=True)
class Unigrams:
    """Run-length encoded counts for all word ids. N tokens produce at most sqrt(2N) runs.

    The last run holds the single out-of-vocabulary id, with count 0.
    """

    first_ids: np.ndarray
    run_counts: np.ndarray
    tokens_before_run: np.ndarray
    end_id: int

    @property
    def n_tokens(self) -> int:
        return int(self.tokens_before_run[-1])

    @property
    def n_words(self) -> int:
        """The number of distinct tokens, which is also the out-of-vocabulary id."""
        return int(self.first_ids[-1])

    @cached_property
    def _tabulated_runs(self) -> np.ndarray:
        runs = np.searchsorted(self.first_ids, np.arange(_TABULATED_IDS), "right") - 1
        return runs.astype(np.int32)

    def _runs(self, ids: np.ndarray) -> np.ndarray:
        runs = self._tabulated_runs.take(ids, mode="clip").astype(np.int64)
        rare_indices = np.flatnonzero(ids >= _TABULATED_IDS)
        runs[rare_indices] = (
            np.searchsorted(self.first_ids, ids[rare_indices], "right") - 1
        )
        return runs

    def spans(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each id, return the number of tokens with a smaller id and its own count."""
        runs = self._runs(ids)
        counts = self.run_counts[runs]
        return (
            self.tokens_before_run[runs] + (ids - self.first_ids[runs]) * counts,
            counts,
        )

    def probabilities(self, ids: np.ndarray) -> np.ndarray:
        """Return probabilities with add-one-half smoothing, including the out-of-vocabulary id."""
        counts = self.run_counts[self._runs(ids)]
        return (counts + 0.5) / (self.n_tokens + 0.5 * (self.n_words + 1))

    def n_words_above(self, count: int) -> int:
        return int(self.first_ids[np.count_nonzero(self.run_counts > count)])


class Vocabulary:
    """A materialized table of ``word``, ``occurrences`` and ``number`` (the word id)."""

    def __init__(self, table: DataFrame):
        self.table = table
        runs = table.groupBy("occurrences").agg(
            *to_aliased_columns(
                size="count(*)", end_id=f"max(if(word = '{_END_TOKEN}', number, 0))"
            )
        )
        counts, sizes, end_ids = np.array(
            [*sorted(runs.collect(), reverse=True), (0, 0, 0)]
        ).T
        first_ids, token_offsets = (
            arrays.lengths_to_offsets(n)[:-1] for n in (sizes, sizes * counts)
        )
        self.unigrams = Unigrams(
            first_ids, counts.copy(), token_offsets, int(end_ids.max())
        )

    @classmethod
    def count(cls, docs: DataFrame, path: str) -> "Vocabulary":
        """Count all tokens in ``docs`` and write the table to a new folder at ``path``."""

        def count_tokens(chunk: pa.RecordBatch) -> Columns:
            tokens = _tokens(chunk["text"])
            return [tokens.distinct, np.bincount(tokens.codes)]

        partial_counts = map_chunks(
            select_texts(docs),
            count_tokens,
            "word string, occurrences long",
            _TEXT_BYTES,
        )
        with temporary_tables(docs.sparkSession) as materialize:
            counts = materialize(
                partial_counts.groupBy("word").agg(
                    *to_aliased_columns(occurrences="sum(occurrences)")
                )
            )
            return cls(
                write_table(
                    with_global_row_number(
                        counts, [desc("occurrences"), "word"], materialize
                    ),
                    path,
                )
            )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return a materialized table of ``doc_id``, a unique ``row_key`` and packed ``ids``.

        Frequent words use a broadcast lookup. The rest get placeholders that a join resolves.
        """
        spark = docs.sparkSession
        unknown_id = self.unigrams.n_words
        frequent_words = spark.sparkContext.broadcast(
            FrequentWords.of(self.table, "word", "number")
        )

        def encode_frequent_words(chunk: pa.RecordBatch) -> Columns:
            tokens = _tokens(chunk["text"])
            ids = frequent_words.value.look_up(tokens.distinct)[tokens.codes]
            rare_words = tokens.distinct.take(tokens.codes[ids < 0])
            rare_lists = arrays.build_list_array(
                rare_words, arrays.lengths_to_offsets(ids < 0)[tokens.offsets]
            )
            return [
                chunk["doc_id"],
                arrays.pack_integers(ids + 1, tokens.offsets),
                rare_lists,
            ]

        def fill_rare_word_ids(chunk: pa.RecordBatch) -> Columns:
            shifted_ids, offsets = arrays.unpack_integers(chunk["draft"])
            placeholders = np.flatnonzero(shifted_ids == 0)
            ids = np.where(shifted_ids, shifted_ids - 1, unknown_id)
            matches, match_offsets = arrays.flatten_list_array(chunk["found"])
            first_placeholder = np.searchsorted(placeholders, offsets)[
                arrays.offsets_to_row_indices(match_offsets)
            ]
            ids[placeholders[first_placeholder + matches.field("pos").to_numpy()]] = (
                matches.field("number")
            )
            return [
                chunk["doc_id"],
                chunk["row_key"],
                arrays.pack_integers(ids, offsets),
            ]

        with temporary_tables(spark) as materialize:
            schema = "doc_id long, draft binary, rare array<string>"
            partially_encoded = materialize_with_row_key(
                map_chunks(
                    select_texts(docs), encode_frequent_words, schema, _TEXT_BYTES
                ),
                materialize,
            )
            rare_word_ids = (
                partially_encoded.selectExpr(
                    "row_key", "posexplode(rare) AS (pos, word)"
                )
                .join(self.table, "word")
                .groupBy("row_key")
                .agg(*to_aliased_columns(found="collect_list(struct(pos, number))"))
            )
            joined = partially_encoded.drop("rare").join(
                rare_word_ids, "row_key", "left"
            )
            return store(
                map_chunks(
                    joined, fill_rare_word_ids, "doc_id long, row_key long, ids binary"
                )
            )
