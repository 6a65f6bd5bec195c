"""Tokenizer adapters that separate splitting from encoding, to encode each distinct pre-token once.

A pre-token is a text span whose boundaries no token crosses. A text's token IDs are therefore the
concatenated token IDs of its pre-tokens.
"""

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from liftworks.llm.common import arrays
from liftworks.llm.common.documents import Words
from liftworks.llm.tokens.byte_bpe import CachedEncoder, concat_token_ids

_CODE_POINTS = 0x110000

# When appended to a serialized SentencePiece model, this normalizer_spec message clears its
# character map and disables add_dummy_prefix and remove_extra_whitespaces.
_WITHOUT_NORMALIZATION = bytes.fromhex("1a06 1200 1800 2000")


class PreTokenizer(ABC):
    """Adapter that reproduces a library's token IDs, without BOS/EOS, truncation or padding."""

    @abstractmethod
    def split(self, texts: pa.Array) -> Words:
        """Split each text into pre-tokens."""

    @abstractmethod
    def ids(self, pre_token: str) -> list[int]:
        """Return the token IDs for a single pre-token."""

    @cached_property
    def _ids_of_each(self) -> Callable[[pa.Array], pa.ListArray]:
        return CachedEncoder(self.ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pre_tokens = self.split(texts)
        return concat_token_ids(
            self._ids_of_each(pre_tokens.distinct), pre_tokens.codes, pre_tokens.offsets
        )


def load_tokenizer(path: str | Path) -> PreTokenizer:
    """Load a SentencePiece ``.model`` or Hugging Face ``tokenizers`` ``.json`` file."""
    path = Path(path)
    if path.suffix == ".model":
        return _SentencePiece(path.read_bytes())
    if path.suffix != ".json":
        raise ValueError(f"expected a .model or .json tokenizer, not {path.name}")
    config_json = path.read_text(encoding="utf-8")
    return (_ByteLevel if _ByteLevel.suits(json.loads(config_json)) else _Pipeline)(
        config_json
    )


def _split_at_boundaries(
    data: np.ndarray, offsets: np.ndarray, is_start: np.ndarray
) -> Words:
    """Split UTF-8 encoded texts before each byte where ``is_start`` is true."""
    is_boundary = np.append(is_start, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pre_tokens = arrays.build_binary_array(data, boundaries).view(pa.string())
    return Words.of(
        arrays.build_list_array(pre_tokens, np.searchsorted(boundaries, offsets))
    )


class _SentencePiece(PreTokenizer):
    """Split normalized text between characters that are never adjacent in a vocabulary piece."""

    def __init__(self, model: bytes):
        self._model = model

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _encoder(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model + _WITHOUT_NORMALIZATION)

    @cached_property
    def _adjacency(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each code point's class and a matrix of classes that can be adjacent in a piece."""
        model = self._encoder
        vocab_ids = range(model.get_piece_size())
        pieces = [
            model.id_to_piece(token_id)
            for token_id in vocab_ids
            if not (
                model.is_byte(token_id)
                or model.is_control(token_id)
                or model.is_unknown(token_id)
            )
        ]
        pairs = np.array(
            [(ord(a), ord(b)) for piece in pieces for a, b in pairwise(piece)], int
        )
        mergeable_chars = np.unique(pairs)
        unknown_class, standalone_class = 0, 1
        classes = np.full(_CODE_POINTS, unknown_class, np.int32)
        classes[[ord(piece) for piece in pieces if len(piece) == 1]] = standalone_class
        classes[mergeable_chars] = np.arange(len(mergeable_chars)) + 2
        can_merge = np.zeros((len(mergeable_chars) + 2,) * 2, bool)
        can_merge[*classes[pairs.reshape(-1, 2)].T] = True
        # Without byte fallback, consecutive unknown characters form a single token.
        can_merge[unknown_class, unknown_class] = not any(map(model.is_byte, vocab_ids))
        return classes, can_merge

    def split(self, texts: pa.Array) -> Words:
        normalized = [
            self._normalizer.normalize(text) for text in arrays.as_list(texts)
        ]
        classes, can_merge = self._adjacency
        char_classes = classes[
            np.frombuffer("".join(normalized).encode("utf-32-le"), np.uint32)
        ]
        data, offsets = arrays.flatten_binary_array(pa.array(normalized, pa.string()))
        is_start = data & 0xC0 != 0x80
        is_start[is_start.copy()] = ~can_merge[np.roll(char_classes, 1), char_classes]
        return _split_at_boundaries(data, offsets, is_start)

    def ids(self, pre_token: str) -> list[int]:
        return self._encoder.encode(pre_token)


class _JsonTokenizer(PreTokenizer):
    """Base adapter for Hugging Face JSON tokenizers.

    Added tokens, special or not, are recognized within the text, matching the library default.
    """

    def __init__(self, config_json: str):
        self._definition = config_json

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _Pipeline(_JsonTokenizer):
    """Apply the configured normalizer and pre-tokenizer to the text between added tokens."""

    # Prefix each pre-token with its type, since ordinary text can match an added token after
    # normalization.
    _ADDED, _ORDINARY = "+", "-"

    def __init__(self, config_json: str):
        super().__init__(config_json)
        added_tokens = json.loads(config_json)["added_tokens"]
        unsupported_flags = ("normalized", "lstrip", "rstrip", "single_word")
        if any(token[flag] for token in added_tokens for flag in unsupported_flags):
            raise ValueError(
                "only added tokens that match the raw text exactly are supported"
            )
        self._added_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added_ids, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def split(self, texts: pa.Array) -> Words:
        pre_token_lists = map(self._split_text, arrays.as_list(texts))
        return Words.of(pa.array(pre_token_lists, pa.list_(pa.string())))

    def _split_text(self, text: str) -> list[str]:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        pre_tokens = []
        for index, part in enumerate(self._added.split(text)):
            if index % 2:
                pre_tokens.append(self._ADDED + part)
            elif part:
                part = normalizer.normalize_str(part) if normalizer else part
                spans = (
                    pre_tokenizer.pre_tokenize_str(part)
                    if pre_tokenizer
                    else [(part, None)]
                )
                pre_tokens += (self._ORDINARY + span for span, _ in spans)
        return pre_tokens

    def ids(self, pre_token: str) -> list[int]:
        if pre_token[0] == self._ADDED:
            return [self._added_ids[pre_token[1:]]]
        return [token.id for token in self._library.model.tokenize(pre_token[1:])]


def _byte_set(pattern: bytes) -> np.ndarray:
    return np.array([bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256)])


def _is_in(byte_set: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute ``byte_set[data]`` without upcasting each byte to an index-sized integer."""
    return np.frombuffer(data.tobytes().translate(byte_set.tobytes()), bool)


def _byte_alphabet() -> dict[int, int]:
    """Map space and non-printable Latin-1 bytes to U+0100 onward, as byte-level vocabularies do."""
    remapped_bytes = (
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    )
    return {byte: 0x100 + index for index, byte in enumerate(remapped_bytes)}


class _ByteLevel(_JsonTokenizer):
    """Split raw bytes only where the byte-level regex is also guaranteed to split."""

    _SPACE = _byte_set(rb"[ \t-\r]")
    # Covers ASCII whitespace and the UTF-8 lead bytes that can start a Unicode space.
    _MAY_BE_SPACE = _byte_set(rb"[\x00-\x20\xc2\xe1-\xe3]")
    _LETTER = _byte_set(rb"[A-Za-z]")
    _STOP = _byte_set(rb"[.,;:!?]")
    _LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
    _ALPHABET = _byte_alphabet()

    @staticmethod
    def suits(config: dict) -> bool:
        pre_tokenizer_config = config["pre_tokenizer"] or {}
        return (
            config["normalizer"] is None
            and pre_tokenizer_config.get("type") == "ByteLevel"
            and pre_tokenizer_config.get("use_regex", True)
            and not pre_tokenizer_config["add_prefix_space"]
            and not any(
                token["lstrip"]
                or token["rstrip"]
                or re.search(r"[\s.,;:!?]|^\w+$", token["content"])
                for token in config["added_tokens"]
            )
        )

    @cached_property
    def _surely_word(self) -> np.ndarray:
        """Return a mask of the bytes that cannot start whitespace or an added token."""
        mask = ~self._MAY_BE_SPACE
        for token in self._library.get_added_tokens_decoder().values():
            mask[token.content.encode()[0]] = False
        return mask

    def split(self, texts: pa.Array) -> Words:
        data, offsets = arrays.flatten_binary_array(texts)
        next_is_word = np.roll(_is_in(self._surely_word, data), -1)
        next_is_word[offsets[offsets > 0] - 1] = False
        space_before_word = _is_in(self._SPACE, data) & next_is_word
        punct_after_word = _is_in(self._STOP, data) & np.roll(
            _is_in(self._LETTER, data), 1
        )
        return _split_at_boundaries(data, offsets, space_before_word | punct_after_word)

    def ids(self, pre_token: str) -> list[int]:
        if not self._LATIN_WORD.fullmatch(pre_token):
            return self._library.encode(pre_token, add_special_tokens=False).ids
        # The regex would not split a single word, so call the model directly, which is 3x faster.
        byte_level_text = pre_token.encode().decode("latin-1").translate(self._ALPHABET)
        return [token.id for token in self._library.model.tokenize(byte_level_text)]
