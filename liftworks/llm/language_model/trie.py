"""One shard of the model: an Elias-Fano trie (Pibiri and Venturini 2017) of Kneser-Ney terms.

N-grams are passed as columns of word ids: the context in reverse order, then the predicted word.
Each depth of the trie has a level of contexts and a level of their successors. Below the first
depth, a successor's id is remapped to its rank among the successors of the shorter context, which
is a much smaller number.
"""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyarrow import fs

from liftworks.llm.common import arrays
from liftworks.llm.language_model.elias_fano import EliasFano, PackedIntegers

NGrams = Sequence[np.ndarray]

# Probabilities from 1 down to 1e-16 are quantized on a log scale, with at most 0.46% error.
_CODE_BITS = 12
_CODES_PER_DECADE = 256
_PROBABILITY_OF_CODE = 10.0 ** (-np.arange(2**_CODE_BITS) / _CODES_PER_DECADE)

# A search makes many passes over its queries, so batches are sized to fit in a core's cache.
_SEARCH_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class Level:
    """Child nodes sorted by parent and label, each with a quantized probability.

    ``pointers`` holds the start offset of each parent's children. Their labels are offset by the
    previous parent's last value, so the whole level forms one increasing sequence.
    """

    pointers: EliasFano
    labels: EliasFano
    codes: PackedIntegers

    @classmethod
    def of(
        cls,
        n_parents: int,
        parents: np.ndarray,
        labels: np.ndarray,
        probabilities: np.ndarray,
    ) -> "Level":
        pointers = arrays.lengths_to_offsets(np.bincount(parents, minlength=n_parents))
        gaps = np.where(arrays.changes(parents), labels + 1, np.diff(labels, prepend=0))
        codes = np.rint(-np.log10(probabilities) * _CODES_PER_DECADE).clip(
            0, 2**_CODE_BITS - 1
        )
        encoded_labels = EliasFano.of(arrays.lengths_to_offsets(gaps))
        return cls(
            EliasFano.of(pointers), encoded_labels, PackedIntegers.of(codes, _CODE_BITS)
        )

    def find(
        self, parents: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each child's index in the level and rank under its parent, or -1 if not found.

        Lookups are reused across consecutive identical parents or queries, so sort the input first.
        """
        valid_rows = np.flatnonzero((parents >= 0) & (labels >= 0))
        is_new_query = arrays.changes(parents[valid_rows], labels[valid_rows])
        query_rows = valid_rows[is_new_query]
        query_indices = np.cumsum(is_new_query) - 1
        parent = parents[query_rows]
        label = labels[query_rows]
        is_new_parent = arrays.changes(parent)
        starts = self.pointers[parent[is_new_parent]]
        parent_indices = np.cumsum(is_new_parent) - 1
        ends = self.pointers[parent[is_new_parent] + 1][parent_indices]
        positions, is_match = self.labels.successors(
            self.labels[starts][parent_indices] + label + 1
        )

        is_child = is_match & (positions <= ends)
        indices, ranks = np.full((2, len(parents)), -1)
        indices[valid_rows] = np.where(is_child, positions - 1, -1)[query_indices]
        ranks[valid_rows] = np.where(
            is_child, positions - 1 - starts[parent_indices], -1
        )[query_indices]
        return indices, ranks

    def probabilities(self, indices: np.ndarray, default: float) -> np.ndarray:
        result = np.full(len(indices), default)
        is_present = indices >= 0
        result[is_present] = _PROBABILITY_OF_CODE[self.codes[indices[is_present]]]
        return result


@dataclass(frozen=True)
class Trie:
    """Stores context backoff weights and discounted successor probabilities at each depth.

    Interpolated Kneser-Ney smoothing gives ``discounted_prob + backoff * P(word | shorter context)``.
    """

    depths: Sequence[tuple[Level, Level]]

    @classmethod
    def build(
        cls, ngrams: NGrams, counts: np.ndarray, discounts: Sequence[float]
    ) -> "Trie":
        """Build a trie from sorted, distinct n-grams. ``discounts`` apply to counts 1, 2, etc."""
        *context, words = ngrams
        nodes = np.zeros(len(words), np.int64)
        n_nodes = 1
        branches = []
        for column in context:
            is_new = arrays.changes(nodes, column)
            branches.append((n_nodes, nodes[is_new], column[is_new]))
            nodes = np.cumsum(is_new) - 1
            n_nodes = int(is_new.sum())

        depths = []
        while branches:
            n_parents, parents, context_words = branches.pop()
            ngram_discounts = np.take(discounts, counts - 1, mode="clip")
            totals = np.bincount(nodes, counts)
            backoffs = np.bincount(nodes, ngram_discounts) / totals
            contexts = Level.of(n_parents, parents, context_words, backoffs)
            context_ids = nodes
            labels = words
            probs = (counts - ngram_discounts) / totals[nodes]
            if branches:
                # Lower orders use continuation counts: one per longer context with that successor.
                unique_rows, inverse = arrays.distinct_rows(parents[context_ids], words)
                nodes = parents[context_ids[unique_rows]]
                words = words[unique_rows]
                counts = np.bincount(inverse)
                labels = inverse - arrays.find_run_starts(nodes)[parents[context_ids]]
            depths.insert(
                0, (contexts, Level.of(len(parents), context_ids, labels, probs))
            )
        return cls(depths)

    def terms(self, ngrams: NGrams) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield discounted probabilities and backoff weights of any n-grams, lowest order first."""
        context, labels = ngrams[:-1], ngrams[-1].copy()
        nodes = np.zeros(len(labels), np.int64)
        for column, (contexts, successors) in zip(context, self.depths):
            discounted_probs = np.zeros(len(nodes))
            backoffs = np.ones(len(nodes))
            order = arrays.radix_argsort(nodes + 1, column, labels + 1)
            for batch in np.array_split(order, len(order) // _SEARCH_BATCH_SIZE + 1):
                context_ids, _ = contexts.find(nodes[batch], column[batch])
                indices, labels[batch] = successors.find(context_ids, labels[batch])
                discounted_probs[batch] = successors.probabilities(indices, 0.0)
                nodes[batch], backoffs[batch] = context_ids, contexts.probabilities(
                    context_ids, 1.0
                )
            yield discounted_probs, backoffs

    def save(self, uri: str) -> None:
        """Write the trie to an Arrow file atomically. Task retries write identical bytes."""
        buffers = [
            buffer
            for depth in self.depths
            for level in depth
            for buffer in (
                *level.pointers.arrays,
                *level.labels.arrays,
                level.codes.words,
            )
        ]
        filesystem, path = _resolve_filesystem(uri)
        tmp_path = f"{path}.{uuid.uuid4().hex}"
        schema = pa.schema({"word": pa.uint64()})
        with filesystem.open_output_stream(tmp_path) as sink, pa.ipc.new_file(
            sink, schema
        ) as writer:
            for buffer in buffers:
                writer.write_batch(pa.record_batch([buffer], schema=schema))
        filesystem.move(tmp_path, path)

    @classmethod
    def open(cls, uri: str) -> "Trie":
        """Load a trie, memory-mapping local or mounted files and downloading remote ones."""
        filesystem, path = _resolve_filesystem(uri)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        ) as source:
            buffers = [
                chunk.to_numpy()
                for chunk in pa.ipc.open_file(source).read_all()["word"].chunks
            ]
        levels = [
            Level(
                EliasFano(*group[:2]), EliasFano(*group[2:4]), PackedIntegers(group[4])
            )
            for group in batched(buffers, 5)
        ]
        return cls(list(batched(levels, 2)))


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
