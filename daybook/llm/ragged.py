"""Ragged array helpers for Arrow and NumPy: variable-length rows as flat values plus offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row offsets of a string or binary array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def flatten_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a numeric list array, dropping nulls."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    values, offsets = drop_nulls(lists.flatten(), lengths_to_offsets(lengths))
    return values.to_numpy(), offsets


def drop_nulls(values: pa.Array, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    if not values.null_count:
        return values, offsets
    return (
        values.drop_null(),
        lengths_to_offsets(values.is_valid().to_numpy(zero_copy_only=False))[offsets],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the integer ranges with the given starts, lengths and step into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - step * offsets[:-1], lengths) + np.arange(
        0, step * offsets[-1], step
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of True."""
    bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return bounds[::2], bounds[1::2]


def uint64_windows(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return the eight bytes at each offset, including `len(data)`, as a zero-padded uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    return values


def pack_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row's non-negative integers as varints (seven bits per byte, low bits first)."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    byte_offsets = lengths_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        remaining = np.flatnonzero(has_more)
        values = values[remaining] >> 7
        positions = positions[remaining] + 1
    return binary_array(data, byte_offsets[offsets])


def unpack_varints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(packed)
    last_byte_indices = np.flatnonzero(data < 128)
    sizes = np.diff(last_byte_indices, prepend=-1)
    values = data[last_byte_indices].astype(np.int32)
    for lookback in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > lookback)
        values[pending] = (
            values[pending] << 7 | data[last_byte_indices[pending] - lookback] & 127
        )
    return values, last_byte_indices.searchsorted(offsets)
