"""Locality-sensitive hashing (LSH) and exact edit distance for sequences of 64-bit symbols.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence.
Each step emits the current symbol, then advances or stays based on a random bit determined by the
step and the symbol. Two walks that diverge at an edit tend to resynchronize and stay aligned, so a
small edit distance gives a small Hamming distance, and sampled output coordinates form an LSH key.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from daybook.llm.ragged import mix64

_KEYS_PER_WALK, _COORDINATES_PER_KEY = 8, 4
_NUM_TRIALS = 1000


@dataclass(frozen=True)
class RandomWalkHasher:
    """Computes LSH keys for windows of `size` symbols by sampling their CGK embeddings."""

    size: int
    # Multipliers indexed by (step, walk). The top bit of multiplier * symbol determines the move.
    moves: np.ndarray
    # Steps whose output is sampled, indexed by (position in key, key, walk).
    coordinates: np.ndarray

    @classmethod
    def draw(
        cls, size: int, num_walks: int, rng: np.random.Generator
    ) -> RandomWalkHasher:
        # A walk takes two steps per symbol on average; later coordinates are mostly padding.
        num_steps = max(7 * size // 4, 1)
        shape = (_COORDINATES_PER_KEY, _KEYS_PER_WALK, num_walks)
        moves = _random_symbols(rng, (num_steps, num_walks))
        return cls(size, moves, rng.integers(num_steps, size=shape))

    def keys(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return one row of LSH keys per window start, zero-padding each window past its end."""
        num_walks = self.moves.shape[1]
        positions = starts[:, None] + np.arange(len(self.moves) + 1)
        in_bounds = positions < np.minimum(starts + self.size, ends)[:, None]
        windows = np.where(in_bounds, symbols.take(positions, mode="clip"), 0)
        cursors = np.arange(0, windows.size, windows.shape[1])[None, :].repeat(
            num_walks, axis=0
        )
        embeddings = np.empty((len(self.moves), *cursors.shape), np.uint64)
        for step_output, moves in zip(embeddings, self.moves):
            windows.take(cursors, out=step_output, mode="clip")
            cursors += (step_output * moves[:, None]).view(np.int64) < 0
        keys = np.arange(_KEYS_PER_WALK * num_walks, dtype=np.uint64).reshape(
            -1, num_walks, 1
        )
        for sampled_steps in self.coordinates:
            keys = mix64(keys) + embeddings[sampled_steps, np.arange(num_walks)]
        return keys.reshape(-1, len(starts)).T


@cache
def calibrated_hashes(size: int, edits: int, recall: float) -> RandomWalkHasher:
    """Build a hasher with enough walks to reach `recall` on simulated windows with `edits` edits."""
    rng = np.random.default_rng([size, edits])
    originals = _random_symbols(rng, (_NUM_TRIALS, size + edits))
    edited = np.array(
        [_apply_random_edits(row, size, edits, rng)[:size] for row in originals],
        np.uint64,
    )
    symbols = np.concatenate([originals[:, :size], edited]).ravel()
    walks, missed_starts = [], np.arange(_NUM_TRIALS) * size
    # Target half the allowed false negative rate to leave a margin for simulation error.
    while len(missed_starts) > (1 - recall) * _NUM_TRIALS / 2:
        walks.append(RandomWalkHasher.draw(size, 1, rng))
        original_keys, edited_keys = (
            walks[-1].keys(symbols, starts, starts + size)
            for starts in (missed_starts, missed_starts + edited.size)
        )
        missed_starts = missed_starts[(original_keys != edited_keys).all(axis=1)]
    moves, coordinates = zip(*((walk.moves, walk.coordinates) for walk in walks))
    return RandomWalkHasher(
        size, np.concatenate(moves, axis=-1), np.concatenate(coordinates, axis=-1)
    )


def find_best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the substring of `text` closest to `pattern`.

    Ties go to the earliest end offset. Uses the bit-parallel algorithm of Myers (1999), which
    encodes a column of the edit distance matrix as integer bit vectors.
    """
    match_masks: dict[int, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << position
    last_bit = len(pattern) - 1
    full_mask = (1 << len(pattern)) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        match_mask = match_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def _random_symbols(rng: np.random.Generator, shape: tuple[int, ...]) -> np.ndarray:
    return rng.integers(1 << 64, size=shape, dtype=np.uint64) | np.uint64(1)


def _apply_random_edits(
    symbols: np.ndarray, size: int, edits: int, rng: np.random.Generator
) -> list[int]:
    """Return a copy with random insertions, deletions and substitutions in the first `size` symbols."""
    edited = symbols.tolist()
    for new_symbol in _random_symbols(rng, (edits,)).tolist():
        pos, edit_type = divmod(int(rng.integers(3 * size)), 3)
        edited[pos : pos + 1] = ([new_symbol, edited[pos]], [], [new_symbol])[edit_type]
    return edited
