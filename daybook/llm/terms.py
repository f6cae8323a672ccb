"""Word tokenization for models and matchers: lowercase, strip punctuation and hash."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybook.llm.ragged import uint64_windows, flatten_bytes, mix64

_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)
# The last two UTF-8 bytes of each full-width punctuation character.
_FULL_WIDTH_PUNCTUATION = [
    int.from_bytes(char.encode()[1:], "big")
    for char in map(chr, range(0xFF01, 0xFF66))
    if not char.isalnum()
]


@dataclass(frozen=True)
class WordBatch:
    """The words in a batch of texts. Text i spans word indices [offsets[i], offsets[i + 1])."""

    chunks: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Split texts on non-alphanumeric ASCII and on Unicode spaces and punctuation blocks.
        Each kana or ideograph is a separate word, because those scripts do not use spaces.
        """
        data, text_offsets = flatten_bytes(pc.utf8_lower(texts))
        is_word_byte = (
            (data - np.uint8(ord("a")) < 26)
            | (data - np.uint8(ord("0")) < 10)
            | (data > 127)
        )
        # In UTF-8, U+0080 to U+00BF use two bytes; U+2000 to U+207F and U+3000 to U+303F use three.
        is_word_byte[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = False
        three_byte_starts = np.flatnonzero(data - np.uint8(0xE2) <= 0xE9 - 0xE2)
        prefixes = (
            data[three_byte_starts].astype(np.uint16) << 8 | data[three_byte_starts + 1]
        )
        is_word_byte[
            three_byte_starts[np.isin(prefixes, [0xE280, 0xE281, 0xE380])][:, None]
            + np.arange(3)
        ] = False
        full_width_starts = np.flatnonzero(data == 0xEF)
        suffixes = (
            data[full_width_starts + 1].astype(np.uint16) << 8
            | data[full_width_starts + 2]
        )
        is_word_byte[
            full_width_starts[np.isin(suffixes, _FULL_WIDTH_PUNCTUATION)][:, None]
            + np.arange(3)
        ] = False

        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[text_offsets] = False
        continues_word[
            three_byte_starts[prefixes > 0xE380][:, None] + np.array([0, 3])
        ] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        sizes = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
        return cls(
            uint64_windows(data, "<"), starts, sizes, starts.searchsorted(text_offsets)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        hashes = mix64(
            self.chunks[self.starts] & _PREFIX_BYTE_MASKS.take(self.sizes, mode="clip")
        )
        pending_indices = np.flatnonzero(self.sizes > 8)
        byte_offset = 8
        while len(pending_indices):
            remaining_bytes = self.sizes[pending_indices] - byte_offset
            chunk = self.chunks[
                self.starts[pending_indices] + byte_offset
            ] & _PREFIX_BYTE_MASKS.take(remaining_bytes, mode="clip")
            hashes[pending_indices] = mix64(mix64(hashes[pending_indices]) ^ chunk)
            pending_indices = pending_indices[remaining_bytes > 8]
            byte_offset = byte_offset + 8
        return hashes

    def stems(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and `size`-byte prefix hashes of words with at least `size` (<= 8) bytes."""
        word_indices = np.flatnonzero(self.sizes >= size)
        return word_indices, mix64(
            ~(self.chunks[self.starts[word_indices]] & _PREFIX_BYTE_MASKS[size])
        )
