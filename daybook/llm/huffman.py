"""A canonical, length-limited Huffman code with vectorised batch encoding and decoding."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from daybook.llm import ragged

# Bounds the decoding table, which has an entry for every bit pattern of the maximum code length.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return optimal prefix code lengths of at most `max_bits`, with 0 for unused symbols.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990).
    """
    used = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used) > 1 << max_bits:
        raise ValueError(
            f"{len(used)} symbols cannot have codes of at most {max_bits} bits"
        )
    used = used[counts[used].argsort(kind="stable")]
    levels, packages = [], counts[:0]
    for _ in range(max_bits):
        weights = np.concatenate([counts[used], packages])
        order = weights.argsort(kind="stable")
        levels.append(order < len(used))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used) - 2, 1)
    for is_symbol in reversed(levels):
        num_symbols = int(is_symbol[:num_selected].sum())
        lengths[used[:num_symbols]] += 1
        num_selected = 2 * (num_selected - num_symbols)
    return lengths


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code: ordered by length, then symbol, so `lengths` fully defines it.

    Rows are byte-aligned. A checkpoint stores the bit offset of each block of `block_symbols`
    symbols within its row, so blocks can be decoded independently.
    """

    lengths: np.ndarray
    block_symbols: int

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.Array, pa.Array]:
        """Return each row's encoded bits (most significant bit first) and its checkpoints."""
        sizes = np.diff(offsets)
        positions = ragged.lengths_to_offsets(self.lengths.take(symbols))
        bit_offsets = positions[offsets]
        block_counts = -(-sizes // self.block_symbols)
        block_starts = ragged.concat_ranges(
            offsets[:-1], block_counts, self.block_symbols
        )
        checkpoints = positions[block_starts] - bit_offsets[:-1].repeat(block_counts)

        byte_offsets = ragged.lengths_to_offsets((np.diff(bit_offsets) + 7) // 8)
        positions = positions[:-1]
        positions += (8 * byte_offsets - bit_offsets)[:-1].repeat(sizes)
        codes = self._codes.take(symbols)
        codes >>= positions.astype(np.uint8) & 31
        positions >>= 5
        # Each uint64 packs the codes starting in one 32-bit word; its low half carries to the next.
        packed = np.zeros(byte_offsets[-1] // 4 + 1, np.uint64)
        np.add.at(packed, positions, codes)
        packed[1:] |= packed[:-1] << np.uint64(32)
        data = (packed >> np.uint64(32)).astype(">u4").view(np.uint8)
        return (
            ragged.binary_array(data, byte_offsets),
            ragged.list_array(checkpoints, ragged.lengths_to_offsets(block_counts)),
        )

    def decode(
        self, bits: pa.Array, checkpoints: pa.Array, sizes: np.ndarray
    ) -> pa.Array:
        """Return each row's symbols, decoding all blocks in lockstep with one lookup per symbol."""
        data, byte_offsets = ragged.flatten_bytes(bits)
        starts, block_offsets = ragged.flatten_values(checkpoints)
        block_counts = np.diff(block_offsets)
        positions = starts + 8 * byte_offsets[:-1].repeat(block_counts)
        # Concatenate each 32-bit word with the next, so one read covers any code that starts in it.
        words = np.pad(data, (0, 8 - len(data) % 4)).view(">u4").astype(np.uint64)
        words = words[:-1] << np.uint64(32) | words[1:]
        decoded = np.empty(
            (min(self.block_symbols, sizes.max(initial=0)), len(positions)), np.int32
        )
        for symbols in decoded:
            lookahead = words.take(positions >> 5, mode="clip") << (
                positions & 31
            ).view(np.uint64)
            lookahead >>= np.uint64(64 - self._longest)
            self._table.take(lookahead.view(np.int64), out=symbols, mode="clip")
            positions += self.lengths.take(symbols)
        # A row's last block may read past the end of the row, so mask out the extra symbols.
        is_valid = (
            np.arange(len(decoded))
            < ragged.concat_ranges(sizes, block_counts, -self.block_symbols)[:, None]
        )
        return ragged.list_array(decoded.T[is_valid], ragged.lengths_to_offsets(sizes))

    @cached_property
    def _longest(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from each `_longest`-bit pattern to the symbol whose code is its prefix."""
        order = self.lengths.argsort(kind="stable").astype(np.int32)
        order = order[self.lengths[order] > 0]
        return order.repeat(1 << self._longest - self.lengths[order].astype(np.int64))

    @cached_property
    def _codes(self) -> np.ndarray:
        """Each symbol's code, left-aligned in 64 bits."""
        starts = np.flatnonzero(np.diff(self._table, prepend=-1))
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._table[starts]] = starts.astype(np.uint64) << np.uint64(
            64 - self._longest
        )
        return codes
