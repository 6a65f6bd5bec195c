"""Distributed n-gram model training and document scoring.

The model is not pruned, so it grows with the corpus and is never loaded on a single machine. It is
sharded into equal-sized tries by the last context word. Both training and scoring shuffle each
n-gram to the task that handles its shard, batched into packed messages instead of one row each.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from liftworks.llm.common import arrays
from liftworks.llm.common.tasks import (
    Chunks,
    Columns,
    iter_sorted_groups,
    map_chunks,
    map_stream,
)
from liftworks.llm.language_model.trie import NGrams, Trie
from liftworks.llm.language_model.vocabulary import Unigrams, Vocabulary
from liftworks.sources.files import Location
from liftworks.sources.scratch import store

# Log probabilities are summed as integer multiples of this, so summation order cannot affect scores.
_LOG_UNIT = 2.0**-20

# A message holds all of a chunk's rows for one address, such as a shard, as packed column arrays.
_MESSAGE_SCHEMA = "address long, columns array<binary>"

# Buffered counts are merged once their rows exceed both this limit and the merged row count.
_MERGE_ROWS = 2**20

# Bytes of packed ids per chunk when generating n-grams, sized so that sorting fits in CPU cache.
_ID_BYTES = 2**19


@dataclass(frozen=True)
class ModelSettings:
    """Configuration for an n-gram model.

    ``discounts`` are subtracted from counts of 1, 2, and so on; the last also applies to all higher
    counts. ``trie_tokens`` is the number of training tokens per trie and does not affect scores.
    A trie's task needs about 200 bytes per token.
    """

    order: int = 3
    discounts: Sequence[float] = (0.9, 1.4, 1.8)
    trie_tokens: int = 2**20

    def __post_init__(self) -> None:
        if self.order < 2:
            raise ValueError("the order must be 2 or more")
        if not all(
            0 < discount < count for count, discount in enumerate(self.discounts, 1)
        ):
            raise ValueError("each discount must lie between 0 and its count")


@dataclass(frozen=True)
class _ShardLayout:
    """Assigns n-grams to trie shards.

    Training tokens are range-partitioned by id. To avoid skew, a hot word that would fill much of a
    shard is salted: its n-grams are distributed over its token range by a hash of their next
    column. Its successors are then counted per shard and merged into a small dedicated trie.
    """

    unigrams: Unigrams
    settings: ModelSettings
    folder: str

    @property
    def n_tries(self) -> int:
        return self.unigrams.n_tokens // self.settings.trie_tokens + 1

    @property
    def n_spread(self) -> int:
        return self.unigrams.n_words_above(self.settings.trie_tokens // 4)

    def file(self, kind: str, trie_id: int) -> str:
        return f"{self.folder}/{kind}-{trie_id}.arrow"

    def grams(self, chunk: pa.RecordBatch) -> tuple[np.ndarray, NGrams, np.ndarray]:
        """Return each token's shard id, n-gram and row index, left-padding with end tokens."""
        ids, offsets = arrays.unpack_integers(chunk["ids"])
        positions = arrays.concat_ranges(0, np.diff(offsets))
        lags = range(1, self.settings.order)
        ngrams = [
            np.where(positions < n, self.unigrams.end_id, np.roll(ids, n)) for n in lags
        ] + [ids]
        shard_keys, counts = self.unigrams.spans(ngrams[0])
        hot_indices = np.flatnonzero(ngrams[0] < self.n_spread)
        hashes = arrays.mix64(
            (ngrams[1][hot_indices] + shard_keys[hot_indices]).astype(np.uint64)
        )
        shard_keys[hot_indices] += hashes.view(np.int64) % counts[hot_indices]
        return (
            shard_keys // self.settings.trie_tokens,
            ngrams,
            arrays.offsets_to_row_indices(offsets),
        )


class NgramModel:
    """An interpolated Kneser-Ney model stored in a folder shared by all executors.

    Its lowest order is the add-one-half smoothed unigram model, which also produces ``base_score``.
    """

    def __init__(
        self, vocabulary: Vocabulary, settings: ModelSettings, folder: Location
    ):
        self.vocabulary = vocabulary
        layout = _ShardLayout(vocabulary.unigrams, settings, folder.absolute())
        self._layout = folder.spark.sparkContext.broadcast(layout)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        """Load a fully trained model from ``folder``."""
        location = Location(spark, folder)
        settings = ModelSettings(**json.loads((location / "settings.json").read_note()))
        return cls(
            Vocabulary(spark.read.parquet((location / "vocabulary").path)),
            settings,
            location,
        )

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        folder: str,
        settings: ModelSettings = ModelSettings(),
        where: str = "true",
    ) -> tuple["NgramModel", DataFrame]:
        """Train on the rows whose ``doc_id`` satisfies ``where`` and save to a new ``folder``.

        Returns the model and lazily evaluated scores for all ``docs``. Rows are not deduplicated.
        If the training set is empty, every score is 0.
        """
        location = Location(docs.sparkSession, folder)
        vocabulary = Vocabulary.count(
            docs.filter(where), (location / "vocabulary").path
        )
        encoded = vocabulary.encode(docs)
        model = cls(vocabulary, settings, location)
        model._build_tries(encoded.filter(where))
        (location / "settings.json").write_note(json.dumps(asdict(settings)))
        return model, model._score_encoded(encoded)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, the document-level log10
        probabilities ``base_score`` and ``score``, and ``perplexity``.

        Each input row produces one output row, even if its id is null or duplicated. A null or
        empty text is scored as a single end token. Other columns are ignored.
        """
        return self._score_encoded(self.vocabulary.encode(docs))

    def _build_tries(self, encoded: DataFrame) -> None:
        layout = self._layout
        messages = map_chunks(
            encoded, partial(_count_ngrams, layout), _MESSAGE_SCHEMA, _ID_BYTES
        )
        # An empty message ensures each shard is written, so a missing file always means corruption.
        empty_messages = encoded.sparkSession.range(layout.value.n_tries).selectExpr(
            "id AS address",
            f"array_repeat(X'', {layout.value.settings.order + 1}) AS columns",
        )
        hot_word_counts = _shuffle_and_map_messages(
            messages.union(empty_messages),
            partial(_build_shards, layout),
            _MESSAGE_SCHEMA,
        )
        store(
            _shuffle_and_map_messages(
                hot_word_counts, partial(_build_hot_word_tries, layout), "word long"
            )
        )

    def _score_encoded(self, encoded: DataFrame) -> DataFrame:
        layout = self._layout
        request_schema = f"{_MESSAGE_SCHEMA}, sender long"
        requests = map_chunks(
            encoded, partial(_build_score_requests, layout), request_schema, _ID_BYTES
        )
        # Any task can open any trie, so requests for a skewed shard can be split across tasks.
        rebalanced = requests.hint("rebalance", "address").sortWithinPartitions(
            "address"
        )
        responses = map_stream(
            rebalanced, partial(_process_score_requests, layout), _MESSAGE_SCHEMA
        )
        totals = _shuffle_and_map_messages(
            responses, _sum_log_probabilities, "row_key long, score double"
        )
        schema = (
            "row_key long, doc_id long, n_tokens long, n_known long, base_score double"
        )
        scores = map_chunks(encoded, partial(_score_words, layout), schema).join(
            totals, "row_key"
        )
        return scores.selectExpr(
            "doc_id",
            "n_tokens",
            "n_known",
            f"{layout.value.unigrams.n_tokens}L AS train_tokens",
            "base_score",
            "score",
            "pow(10, -score / n_tokens) AS perplexity",
        )


def _shuffle_and_map_messages(
    messages: DataFrame, handler: Callable, schema: str
) -> DataFrame:
    by_address = messages.repartition("address").sortWithinPartitions("address")
    return map_stream(by_address, handler, schema)


def _pack_messages(addresses: np.ndarray, columns: Sequence[np.ndarray]) -> Columns:
    """Pack each run of consecutive rows with the same address into one message."""
    starts = arrays.find_run_starts(addresses)
    offsets = np.append(starts, len(addresses))
    packed = pa.concat_arrays(
        [arrays.pack_integers(column, offsets) for column in columns]
    )
    by_message = packed.take(np.arange(len(packed)).reshape(len(columns), -1).T.ravel())
    return [
        addresses[starts],
        arrays.build_list_array(by_message, np.arange(len(offsets)) * len(columns)),
    ]


def _unpack_messages(messages: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the concatenated columns of ``messages`` and each message's offset into them."""
    packed = messages["columns"].flatten()
    n_columns = len(packed) // len(messages)
    unpacked = [arrays.unpack_integers(packed[n::n_columns]) for n in range(n_columns)]
    return [values for values, _ in unpacked], unpacked[0][1]


def _count_ngrams(layout: Broadcast[_ShardLayout], chunk: pa.RecordBatch) -> Columns:
    shard_ids, ngrams, _ = layout.value.grams(chunk)
    shard_ids, *ngram_counts = arrays.sum_by_key([shard_ids, *ngrams])
    return _pack_messages(shard_ids, ngram_counts)


def _merge_counts(messages: Chunks) -> list[np.ndarray]:
    """Sum the last column grouped by the others, and return the result sorted by key.

    Memory use is proportional to the number of distinct keys.
    """

    def merge(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
        *keys, counts = map(np.concatenate, zip(*parts))
        return arrays.sum_by_key(keys, counts)

    parts = []
    for batch in messages:
        parts.append(_unpack_messages(batch)[0])
        merged_size, *pending_sizes = (len(part[0]) for part in parts)
        if sum(pending_sizes) > max(_MERGE_ROWS, merged_size):
            parts = [merge(parts)]
    return merge(parts)


def _build_shards(shared: Broadcast[_ShardLayout], stream: Chunks) -> Iterator[Columns]:
    """Write each shard's trie and yield its partial successor counts for hot words."""
    layout = shared.value
    for (shard_id,), messages in iter_sorted_groups(stream, "address"):
        *ngrams, counts = _merge_counts(messages)
        Trie.build(ngrams, counts, layout.settings.discounts).save(
            layout.file("shard", shard_id)
        )
        hot_end = np.searchsorted(ngrams[0], layout.n_spread)
        hot_words = ngrams[0][:hot_end]
        words = ngrams[-1][:hot_end]
        counts = counts[:hot_end]
        if layout.settings.order > 2:
            trigram_indices, _ = arrays.distinct_rows(
                hot_words, words, ngrams[1][:hot_end]
            )
            starts = arrays.find_run_starts(
                hot_words[trigram_indices], words[trigram_indices]
            )
            hot_words = hot_words[trigram_indices[starts]]
            words = words[trigram_indices[starts]]
            counts = np.diff(starts, append=len(trigram_indices))
        yield _pack_messages(hot_words, [hot_words, words, counts])


def _build_hot_word_tries(
    shared: Broadcast[_ShardLayout], stream: Chunks
) -> Iterator[Columns]:
    layout = shared.value
    for (word_id,), messages in iter_sorted_groups(stream, "address"):
        *bigrams, counts = _merge_counts(messages)
        Trie.build(bigrams, counts, layout.settings.discounts).save(
            layout.file("word", word_id)
        )
        yield [[word_id]]


def _build_score_requests(
    layout: Broadcast[_ShardLayout], chunk: pa.RecordBatch
) -> Columns:
    """Build one request per shard with the n-grams to score and their delta-encoded row keys."""
    chunk = chunk.sort_by("row_key")
    shard_ids, ngrams, row_indices = layout.value.grams(chunk)
    order = arrays.radix_argsort(shard_ids)
    shard_ids = shard_ids[order]
    row_keys = chunk["row_key"].to_numpy()[row_indices[order]]
    deltas = np.where(arrays.changes(shard_ids), row_keys, np.diff(row_keys, prepend=0))
    addresses, columns = _pack_messages(
        shard_ids, [*(column[order] for column in ngrams), deltas]
    )
    return [addresses, columns, np.full(len(addresses), row_keys.min())]


def _process_score_requests(
    shared: Broadcast[_ShardLayout], stream: Chunks
) -> Iterator[Columns]:
    """Yield responses to each sender with negative log probabilities per document and shard."""
    layout = shared.value
    for (shard_id,), batches in iter_sorted_groups(stream, "address"):
        trie = Trie.open(layout.file("shard", shard_id))
        for requests in batches:
            (*ngrams, deltas), offsets = _unpack_messages(requests)
            log_units = np.rint(
                -np.log10(_compute_probabilities(layout, trie, ngrams)) / _LOG_UNIT
            )
            prefix_sums = arrays.lengths_to_offsets(deltas)
            row_keys = (
                prefix_sums[1:]
                - prefix_sums[offsets[arrays.offsets_to_row_indices(offsets)]]
            )
            starts = arrays.find_run_starts(row_keys)
            senders = requests["sender"].to_numpy()[
                np.searchsorted(offsets, starts, "right") - 1
            ]
            sums = arrays.row_sums(log_units, np.append(starts, len(row_keys)))
            yield _pack_messages(senders, [row_keys[starts], sums])


def _sum_log_probabilities(stream: Chunks) -> Iterator[Columns]:
    for _, responses in iter_sorted_groups(stream, "address"):
        row_keys, log_units = _merge_counts(responses)
        yield [row_keys, -log_units * _LOG_UNIT]


def _compute_probabilities(
    layout: _ShardLayout, trie: Trie, ngrams: NGrams
) -> np.ndarray:
    (discounted_probs, backoffs), *higher_order_terms = trie.terms(ngrams)
    for word_id in np.unique(ngrams[0][ngrams[0] < layout.n_spread]).tolist():
        indices = np.flatnonzero(ngrams[0] == word_id)
        bigrams = [ngrams[0][indices], ngrams[-1][indices]]
        ((discounted_probs[indices], backoffs[indices]),) = Trie.open(
            layout.file("word", word_id)
        ).terms(bigrams)
    result = discounted_probs + backoffs * layout.unigrams.probabilities(ngrams[-1])
    for discounted_probs, backoffs in higher_order_terms:
        result = discounted_probs + backoffs * result
    # Clamp, because rounding can push a probability slightly above 1.
    return np.minimum(result, 1)


def _score_words(layout: Broadcast[_ShardLayout], chunk: pa.RecordBatch) -> Columns:
    unigrams = layout.value.unigrams
    ids, offsets = arrays.unpack_integers(chunk["ids"])
    base_scores = np.add.reduceat(np.log10(unigrams.probabilities(ids)), offsets[:-1])
    n_known = arrays.row_sums(ids < unigrams.n_words, offsets)
    return [chunk["row_key"], chunk["doc_id"], np.diff(offsets), n_known, base_scores]
