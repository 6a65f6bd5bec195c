"""A noisy-OR sentence classifier trained on document-level labels.

A document is toxic if any of its sentences is: ``1 - prod(1 - p)`` over their probabilities (Maron
and Lozano-Perez 1998). Each ``p`` is a logistic function of the sentence's features: its words and
their prefixes and suffixes. An additional leak term accounts for toxic labels that no sentence
explains. Without it they would be attributed to all sentences, penalising long documents.

One high-scoring sentence explains a toxic document, so joint training alone would learn only enough
features to cover the examples. Features are therefore selected by their individual gain, and their
weights are then trained jointly. A feature that is not statistically significant is kept only if it
explains documents that no other feature does.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from liftworks.llm.common import arrays
from liftworks.llm.common.documents import Words, extract_normalized_words

_PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
_SUFFIX_LENGTHS = (4, 6)
_TOKENIZE_BATCH_SIZE = 10_000

# A candidate feature needs this many occurrences in toxic documents, at a rate this many times
# that in non-toxic documents.
_MIN_OCCURRENCES = 3
_MIN_DENSITY_RATIO = 16

# Log-likelihood gain required to select a feature: a fixed penalty plus one per unit of weight.
_NEW_FEATURE_PENALTY = 7.0
_WEIGHT_PENALTY = 0.1
_STEPS = np.array([0.1, 0.3, 1, 2, 4, 8, 12, 14, 15, 16, 17, 19])
_MIN_GAIN = 0.05

# Log odds for a sentence with no active features: about one in ten million.
_BIAS = -16.0

# Cap the leak so that it alone never flags a document, however many labels are toxic.
_MAX_LEAK = 0.3


def split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly, returning the sentences and each text's offsets into them.

    A sentence ends at a newline, a space after ``.``, ``!`` or ``?``, or an ideographic full stop.
    """
    data, offsets = arrays.flatten_binary_array(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    for delimiter in ("\n", ". ", "! ", "? ", "。"):
        first, *rest = delimiter.encode()
        ends = np.flatnonzero(data[: max(len(data) - len(rest), 0)] == first) + 1
        for byte in rest:
            ends = ends[data[ends] == byte] + 1
        is_boundary[ends] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.build_binary_array(data, boundaries).view(
        pa.string()
    ), np.searchsorted(boundaries, offsets)


def _extract_features(words: pa.Array) -> Iterator[pa.Array]:
    """Yield one column per feature kind: the whole word, its proper prefixes and its suffixes."""
    yield words
    stems = pc.utf8_slice_codeunits(words, 0, -1)
    yield from (pc.utf8_slice_codeunits(stems, 0, length) for length in _PREFIX_LENGTHS)
    yield from (pc.utf8_slice_codeunits(words, -length) for length in _SUFFIX_LENGTHS)


def _hazard(logits: np.ndarray) -> np.ndarray:
    """Convert logits to ``-log(1 - p)``, which is additive over a document's sentences."""
    return np.logaddexp(0, logits)


@dataclass(frozen=True)
class SentenceModel:
    """Model parameters: the weights of the toxic features of each kind, and the leak hazard."""

    weights: list[dict[str, float]]
    leak: float = 0.0
    bias: float = _BIAS

    @classmethod
    def fit(
        cls, texts: pa.Array, is_toxic: np.ndarray, sample_weights: np.ndarray
    ) -> "SentenceModel":
        """Maximise the likelihood of the labels, weighted by ``sample_weights``."""
        sentences, offsets = split_sentences(texts)
        words = _extract_words_in_batches(sentences)
        sentence_to_doc = arrays.offsets_to_row_indices(offsets)
        token_to_sentence = np.repeat(
            np.arange(len(sentences), dtype=np.int32), np.diff(words.offsets)
        )
        in_toxic_doc = is_toxic[sentence_to_doc][token_to_sentence]
        # Count text that is duplicated across toxic documents as evidence only once.
        is_evidence = ~in_toxic_doc
        is_evidence[in_toxic_doc] = _has_new_neighbours(words.codes[in_toxic_doc])

        optimizer = _CoordinateDescent(
            token_to_sentence, sentence_to_doc, is_toxic, sample_weights
        )
        selected = optimizer.admit(
            list(_iter_candidate_features(words, in_toxic_doc)), is_evidence
        )
        weights = [{} for _ in _extract_features(words.distinct[:0])]
        optimizer.train(
            selected, surprise_of_chance=np.log1p(len(weights) * len(words.distinct))
        )
        for feature in selected:
            if feature.weight:
                weights[feature.kind][feature.text] = float(feature.weight)
        return cls(weights, float(optimizer.leak))

    def hazards(self, sentences: pa.Array) -> np.ndarray:
        """Return ``-log(1 - p)`` per sentence, where ``p`` is the probability that it is toxic."""
        words = extract_normalized_words(sentences)
        word_scores = np.zeros(len(words.distinct))
        for features, weights in zip(_extract_features(words.distinct), self.weights):
            indices = pc.index_in(
                features, pa.array(list(weights), features.type)
            ).fill_null(len(weights))
            word_scores += np.array([*weights.values(), 0.0])[indices.to_numpy()]
        sentence_scores = np.bincount(
            arrays.offsets_to_row_indices(words.offsets),
            word_scores[words.codes],
            len(sentences),
        )
        return _hazard(self.bias + sentence_scores)


@dataclass
class _Feature:
    """A feature's training state. ``places`` holds its token positions in the sample; ``surprise``
    is the log-likelihood ratio against it being randomly distributed over documents."""

    kind: int
    text: str
    places: np.ndarray
    weight: float = 0.0
    surprise: float = 0.0


def _extract_words_in_batches(sentences: pa.Array) -> Words:
    """Run ``extract_normalized_words`` in batches, since a single call would need ten times the
    sample's size in memory."""
    starts = range(0, max(len(sentences), 1), _TOKENIZE_BATCH_SIZE)
    word_to_id, codes, lengths = {}, [], []
    for batch in (
        extract_normalized_words(sentences[start : start + _TOKENIZE_BATCH_SIZE])
        for start in starts
    ):
        word_ids = [
            word_to_id.setdefault(word, len(word_to_id))
            for word in arrays.as_list(batch.distinct)
        ]
        codes.append(np.array(word_ids, np.int32)[batch.codes])
        lengths.append(np.diff(batch.offsets))
    offsets = arrays.lengths_to_offsets(np.concatenate(lengths))
    return Words(
        pa.array(list(word_to_id), pa.string()), np.concatenate(codes), offsets
    )


def _has_new_neighbours(codes: np.ndarray) -> np.ndarray:
    """Return a mask of tokens whose left and right bigrams both occur for the first time."""
    is_new_bigram = np.zeros(len(codes), bool)
    is_new_bigram[arrays.distinct_rows(np.roll(codes, 1), codes)[0]] = True
    return is_new_bigram & np.roll(is_new_bigram, -1)


def _iter_candidate_features(
    words: Words, in_toxic_doc: np.ndarray
) -> Iterator[_Feature]:
    counts_by_class = [
        np.bincount(words.codes[mask], minlength=len(words.distinct))
        for mask in (in_toxic_doc, ~in_toxic_doc)
    ]
    n_toxic, n_clean = (counts.sum() for counts in counts_by_class)
    for kind, column in enumerate(_extract_features(words.distinct)):
        encoded = column.dictionary_encode()
        word_to_feature = encoded.indices.to_numpy()
        toxic_counts, clean_counts = (
            np.bincount(word_to_feature, counts) for counts in counts_by_class
        )
        is_dense = (
            toxic_counts * (n_clean + 1)
            >= _MIN_DENSITY_RATIO * (clean_counts + 0.5) * n_toxic
        )
        positions = np.flatnonzero(
            (is_dense & (toxic_counts >= _MIN_OCCURRENCES))[word_to_feature][
                words.codes
            ]
        )
        positions = positions[
            np.argsort(word_to_feature[words.codes[positions]], kind="stable")
        ]
        feature_ids = word_to_feature[words.codes[positions]]
        starts = arrays.find_run_starts(feature_ids)
        names = arrays.as_list(encoded.dictionary.take(feature_ids[starts]))
        yield from (
            _Feature(kind, *candidate)
            for candidate in zip(names, np.split(positions, starts)[1:])
        )


class _CoordinateDescent:
    """Coordinate descent. Each accepted step gains at least ``_MIN_GAIN``, ensuring termination."""

    def __init__(
        self,
        token_to_sentence: np.ndarray,
        sentence_to_doc: np.ndarray,
        is_toxic: np.ndarray,
        sample_weights: np.ndarray,
    ):
        self._sentence_of = token_to_sentence
        self._doc_of = sentence_to_doc
        self._is_toxic = is_toxic
        self._counts = sample_weights
        self._n_sentences = np.bincount(sentence_to_doc, minlength=len(is_toxic))
        self._evidence = np.zeros(len(sentence_to_doc))
        self.leak = np.exp(_BIAS)
        self._settle_leak()

    def admit(
        self, features: list[_Feature], is_available: np.ndarray
    ) -> list[_Feature]:
        """Greedily select features whose gain on the available tokens covers the penalty. Each
        token counts towards at most one selected feature."""
        heap = [(-np.inf, index) for index in range(len(features))]
        selected = []
        while heap:
            _, index = heappop(heap)
            feature = features[index]
            steps, gains, doc_indices, _ = self._trials(
                feature.places[is_available[feature.places]], 0.0
            )
            gain = gains.max()
            if gain < _NEW_FEATURE_PENALTY:
                continue
            if heap and (-gain, index) > heap[0]:
                heappush(heap, (-gain, index))
            else:
                feature.weight, is_available[feature.places] = (
                    steps[gains.argmax()],
                    False,
                )
                feature.surprise = self._surprise(doc_indices)
                selected.append(feature)
        return selected

    def train(self, features: list[_Feature], surprise_of_chance: float) -> None:
        for feature in features:
            np.add.at(self._evidence, self._sentence_of[feature.places], feature.weight)
        self._converge(features)
        for feature in reversed(features):
            _, gains, doc_indices, hazards = self._trials(
                feature.places, feature.weight
            )
            if (
                feature.surprise < surprise_of_chance
                and gains[-1] > -_NEW_FEATURE_PENALTY
            ):
                self._move(feature, -feature.weight)
                self._doc_hazards[doc_indices] = hazards[-1]
        self._converge([feature for feature in features if feature.weight])

    def _converge(self, features: list[_Feature]) -> None:
        self._settle_leak()
        while sum(map(self._improve, features)):
            self._settle_leak()

    def _surprise(self, doc_indices: np.ndarray) -> float:
        observed = np.bincount(self._is_toxic[doc_indices], minlength=2)
        expected = (
            np.bincount(self._is_toxic, self._n_sentences, 2)
            * len(doc_indices)
            / len(self._doc_of)
        )
        return observed[observed > 0] @ np.log(
            observed[observed > 0] / expected[observed > 0]
        )

    def _gains(
        self, doc_indices: np.ndarray | slice, hazards: np.ndarray
    ) -> np.ndarray:
        """Return the documents' log likelihood for each row of hazards, relative to the first."""
        log_p_toxic = np.log(-np.expm1(-np.maximum(hazards, 1e-12)))
        log_likelihoods = (
            np.where(self._is_toxic[doc_indices], log_p_toxic, -hazards)
            @ self._counts[doc_indices]
        )
        return log_likelihoods - log_likelihoods[0]

    def _settle_leak(self) -> None:
        base_hazards = np.bincount(
            self._doc_of, _hazard(_BIAS + self._evidence), len(self._is_toxic)
        )
        while True:
            candidates = np.minimum(
                self.leak * np.exp(np.r_[0, _STEPS, -_STEPS]), _MAX_LEAK
            )
            gains = self._gains(slice(None), base_hazards + candidates[:, None])
            if gains.max() < _MIN_GAIN:
                break
            self.leak = candidates[gains.argmax()]
        self._doc_hazards = base_hazards + self.leak

    def _trials(self, positions: np.ndarray, weight: float) -> tuple[np.ndarray, ...]:
        """Evaluate candidate steps for a weight, the last of which zeroes it. Return the steps,
        their penalised gains, and the affected documents' indices and new hazards."""
        sentence_indices, occurrences = np.unique_counts(self._sentence_of[positions])
        steps = np.maximum(np.r_[0, _STEPS, -_STEPS, -weight], -weight)
        logits = _BIAS + self._evidence[sentence_indices] + steps[:, None] * occurrences
        starts = arrays.find_run_starts(self._doc_of[sentence_indices])
        doc_indices = self._doc_of[sentence_indices[starts]]
        partial_hazards = np.add.reduceat(_hazard(logits), starts, axis=1)
        hazards = self._doc_hazards[doc_indices] + partial_hazards - partial_hazards[0]
        return (
            steps,
            self._gains(doc_indices, hazards) - _WEIGHT_PENALTY * abs(steps),
            doc_indices,
            hazards,
        )

    def _improve(self, feature: _Feature) -> bool:
        steps, gains, doc_indices, hazards = self._trials(
            feature.places, feature.weight
        )
        if gains.max() < _MIN_GAIN:
            return False
        self._move(feature, steps[gains.argmax()])
        self._doc_hazards[doc_indices] = hazards[gains.argmax()]
        return True

    def _move(self, feature: _Feature, step: float) -> None:
        feature.weight += step
        np.add.at(self._evidence, self._sentence_of[feature.places], step)
