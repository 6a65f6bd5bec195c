"""Vectorised operations on ragged arrays, stored as flat values plus row offsets."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def as_list(strings: pa.Array) -> list:
    """Convert a string or binary array to a Python list, ten times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each value's bytes."""
    hashes = map(xxhash.xxh3_64_intdigest, as_list(strings.cast(pa.binary())))
    return np.fromiter(hashes, np.uint64, len(strings))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last."""
    return np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each row."""
    return np.diff(lengths_to_offsets(values)[offsets])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always True."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    return np.flatnonzero(changes(*columns))


def radix_argsort(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows of non-negative integers.

    Uses a radix sort with very wide digits: as many bits as fit alongside the row index in a 64-bit
    word. NumPy sorts these packed keys three times faster than it runs an argsort.
    """
    row_indices = order = np.arange(len(columns[0]))
    index_bits = len(row_indices).bit_length()
    for digit in _iter_radix_digits(columns[::-1], 63 - index_bits):
        packed = digit if order is row_indices else digit[order]
        packed <<= index_bits
        packed |= row_indices
        packed.sort()
        packed &= (1 << index_bits) - 1
        order = packed if order is row_indices else order[packed]
    return order


def _iter_radix_digits(
    columns: Sequence[np.ndarray], width: int
) -> Iterator[np.ndarray]:
    """Yield the columns' significant bits as ``width``-bit digits, least significant first."""
    digit, used_bits = 0, 0
    for column in columns:
        column, bits = (
            column.astype(np.int64, copy=False),
            int(column.max(initial=0)).bit_length(),
        )
        while used_bits + bits > width:
            free_bits = width - used_bits
            yield digit | (column & (1 << free_bits) - 1) << used_bits
            digit = 0
            used_bits = 0
            column = column >> free_bits
            bits = bits - free_bits
        digit = digit | column << used_bits
        used_bits = used_bits + bits
    if used_bits:
        yield digit


def distinct_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first row index of each distinct tuple of non-negative integers, in sorted order,
    and the inverse indices mapping each row to its distinct tuple."""
    order = radix_argsort(*columns)
    is_first = changes(*(column[order] for column in columns))
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return order[is_first], inverse


def sum_by_key(
    key_columns: Sequence[np.ndarray], values: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return the sorted distinct keys, then each key's sum of ``values`` (or count, if omitted)."""
    order = radix_argsort(*key_columns)
    key_columns = [column[order] for column in key_columns]
    group_offsets = np.append(find_run_starts(*key_columns), len(order))
    sums = (
        np.diff(group_offsets)
        if values is None
        else row_sums(values[order], group_offsets)
    )
    return [*(column[group_offsets[:-1]] for column in key_columns), sums]


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of a list column, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_binary_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, which must not contain nulls."""
    column = column.cast(pa.binary())
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(column) + 1, 4 * column.offset)
    offsets = offsets.astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_integers(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode rows of non-negative integers as LEB128, so small values are cheap to shuffle."""
    if values.min(initial=0) < 0:
        raise ValueError("only non-negative integers can be packed")
    byte_widths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_widths += values >= 1 << shift
    starts = lengths_to_offsets(byte_widths)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return build_binary_array(data, starts[offsets])


def unpack_integers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_integers`` back into values and offsets."""
    data, byte_offsets = flatten_binary_array(column)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    # Index -1 wraps around to the last byte, which is safe because it also terminates a value.
    pending = np.flatnonzero(data[ends - 1] > 127)
    positions = ends[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 127
        remaining = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[remaining]
        positions = positions[remaining] - 1
    return values, np.searchsorted(ends, byte_offsets)
