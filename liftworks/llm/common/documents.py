"""Document table conventions and word tokenization shared by the operators."""

from dataclasses import dataclass
from functools import cache
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)

from liftworks.llm.common.arrays import flatten_list_array, lengths_to_offsets
from liftworks.operators.common.keys import broadcast_if_small
from liftworks.operators.common.skew import repartition_if_small


def sanitize_text(text: Column) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, dropping other columns to avoid name collisions."""
    texts_df = docs_df.select(
        col("doc_id").cast("long"), sanitize_text(col("text")).alias("text")
    )
    return repartition_if_small(texts_df)


def text_digest(text: Column) -> Column:
    """Return a 16-byte hash to shuffle in place of the full text."""
    return substring(unhex(sha2(sanitize_text(text), 256)), 1, 16)


def filter_by_doc_keys(docs_df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Filter documents with a ``semi`` or ``anti`` join to materialized ``(doc_id, digest)`` keys.

    The digest distinguishes rows with duplicate or null IDs. All columns of ``docs_df`` are
    preserved, and the texts are shuffled only if the keys are too large to broadcast.
    """
    join_keys_df = keys_df.select(
        col("doc_id").alias("id"), col("digest").alias("text_digest")
    )
    same_id = docs_df["doc_id"].eqNullSafe(join_keys_df["id"])
    same_text = text_digest(docs_df["text"]) == join_keys_df["text_digest"]
    return docs_df.join(broadcast_if_small(join_keys_df), same_id & same_text, how)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of several texts: a vocabulary, and an index per occurrence."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, word_lists: pa.ListArray) -> "Words":
        """Build from one list of strings per text, dropping empty strings."""
        strings, offsets = flatten_list_array(word_lists)
        encoded = strings.dictionary_encode()
        return cls.coded(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def coded(
        cls, vocabulary: pa.Array, codes: np.ndarray, offsets: np.ndarray
    ) -> "Words":
        """Build from dictionary-encoded words, dropping empty strings."""
        is_word = pc.binary_length(vocabulary).to_numpy() > 0
        if is_word.all():
            return cls(vocabulary, codes, offsets)
        keep_mask = is_word[codes]
        remapped_codes = lengths_to_offsets(is_word)[codes[keep_mask]]
        return cls(
            vocabulary.filter(is_word),
            remapped_codes,
            lengths_to_offsets(keep_mask)[offsets],
        )


def extract_normalized_words(texts: pa.Array) -> Words:
    """Split on whitespace, lowercase, and strip leading and trailing punctuation and symbols."""
    raw = Words.of(pc.utf8_split_whitespace(texts))
    stripped = pc.utf8_trim(
        pc.utf8_lower(raw.distinct), _get_punctuation_and_symbols()
    ).dictionary_encode()
    return Words.coded(
        stripped.dictionary, stripped.indices.to_numpy()[raw.codes], raw.offsets
    )


@cache
def _get_punctuation_and_symbols() -> str:
    """Return all punctuation and symbol characters in the first two Unicode planes."""
    return "".join(
        char for char in map(chr, range(0x20000)) if category(char)[0] in "PS"
    )
