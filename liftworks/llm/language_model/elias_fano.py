"""Compressed integer sequences that support vectorized search without decompression.

Each is backed by plain arrays of 64-bit words, which may be views of a memory-mapped file.
"""

from functools import cached_property

import numpy as np


class PackedIntegers:
    """Bit-packed integers with a fixed width of up to 56 bits. The first word stores the width."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.width = int(words[0])
        self._at_byte = np.ndarray(
            (words.nbytes - 15,), "<i8", words, offset=8, strides=(1,)
        )

    @classmethod
    def of(cls, values: np.ndarray, width: int) -> "PackedIntegers":
        words = np.zeros(len(values) * width // 64 + 3, np.uint64)
        words[0] = width
        bit_offsets = np.arange(len(values)) * width
        word_indices = (bit_offsets >> 6) + 1
        shifts = (bit_offsets & 63).astype(np.uint8)
        values = values.astype(np.uint64)
        np.add.at(words, word_indices, values << shifts)
        np.add.at(words, word_indices + 1, values >> 1 >> (63 - shifts))
        return cls(words)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return (
            self._at_byte[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self.width) - 1
        )


def _build_select_index(words: np.ndarray) -> np.ndarray:
    """Return the positions of all set bits. The index takes one pass, so it is not persisted."""
    positions = np.flatnonzero(
        np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
    )
    return positions.astype(np.min_scalar_type(-64 * len(words)))


class EliasFano:
    """Encodes ``n`` non-decreasing integers up to ``u`` in about ``2 + log2(u / n)`` bits each.

    The low bits of each value are bit-packed. The high bits identify its bucket and are
    unary-coded: a 0 starts each bucket, followed by a 1 for each value in it.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self.arrays = low, high
        self._low, self._high = PackedIntegers(low), high

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing sequence."""
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        one_positions = (values >> width) + np.arange(1, len(values) + 1)
        bits = np.zeros((one_positions[-1] // 64 + 2) * 64, bool)
        bits[one_positions] = True
        high = np.packbits(bits, bitorder="little").view("<u8")
        return cls(PackedIntegers.of(values & (1 << width) - 1, width).words, high)

    @cached_property
    def _ones(self) -> np.ndarray:
        return _build_select_index(self._high)

    @cached_property
    def _zeros(self) -> np.ndarray:
        return _build_select_index(~self._high)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones[indices] - indices - 1) << self._low.width | self._low[
            indices
        ]

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        buckets = np.minimum(targets >> self._low.width, len(self._zeros) - 2)
        indices, ends = (
            self._zeros[bucket] - bucket for bucket in (buckets, buckets + 1)
        )
        target_low_bits = targets & (1 << self._low.width) - 1

        # Binary search within the buckets. Queries are sorted by search depth, so early iterations
        # process only the largest buckets and smaller ones are added as the step size shrinks.
        depths = np.frexp(ends - indices)[1].astype(np.uint8)
        order = np.argsort(depths, kind="stable")
        left = indices[order]
        right = ends[order] - 1
        low = target_low_bits[order]
        depth_offsets = np.cumsum(np.bincount(depths))[:-1]
        for power, start in reversed(list(enumerate(depth_offsets))):
            probes = np.minimum(left[start:] + (2**power - 1), right[start:])
            left[start:] += (self._low[probes] < low[start:]) * 2**power
        indices[order] = np.minimum(left, right + 1)
        return indices, (indices < ends) & (self._low[indices] == target_low_bits)
