"""A map-side lookup table for the most frequent words in a vocabulary.

Word frequencies follow a power law, so joins on words are heavily skewed. Broadcasting the frequent
words removes the hot keys and leaves only rare words to shuffle. Results do not depend on the
frequency cutoff.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, log2, octet_length

from liftworks.llm.common.arrays import as_list

# Maximum size of the table sent to executors, including each word's number and offset.
FREQUENT_BYTES = 12 * 2**20
_ENTRY_BYTES = 12
_MAX_WORD_BYTES = 256
_TIERS_PER_DOUBLING = 4


@dataclass
class FrequentWords:
    """A lookup table mapping words to non-negative integers."""

    words: pa.Array
    numbers: np.ndarray

    @classmethod
    def of(cls, vocabulary_df: DataFrame, word: str, number: str) -> "FrequentWords":
        """Collect a materialized table's top words by ``occurrences``, up to the size limit."""
        tier = floor(log2("occurrences") * _TIERS_PER_DOUBLING)
        candidates_df = vocabulary_df.filter(octet_length(word) <= _MAX_WORD_BYTES)
        tier_sizes = (
            candidates_df.groupBy(tier)
            .agg(F.sum(octet_length(word) + _ENTRY_BYTES))
            .collect()
        )
        remaining_bytes = FREQUENT_BYTES
        for level, tier_bytes in sorted(tier_sizes, reverse=True):
            remaining_bytes -= tier_bytes
            if remaining_bytes < 0:
                candidates_df = candidates_df.filter(tier > level)
                break
        table = candidates_df.select(word, number).toArrow()
        return cls(table[word].combine_chunks(), table[number].to_numpy())

    @cached_property
    def _by_word(self) -> dict[str, int]:
        return dict(zip(as_list(self.words), self.numbers.tolist()))

    def look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's number, or -1 if the word is not in the table."""
        return np.fromiter(
            map(self._by_word.get, as_list(words), repeat(-1)), np.int64, len(words)
        )
