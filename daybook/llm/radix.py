"""NumPy kernels for the suffix sort: window anchors (minimizers) and a depth-limited radix sort."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from daybook.llm.ragged import uint64_windows, concat_ranges, mix64

# Each pass sorts on a 64-bit key: a 24-bit group id followed by a digit of this many bytes.
DIGIT_BYTES = 5
MAX_GROUPS = 1 << 64 - 8 * DIGIT_BYTES
# Periodic text has the same anchor throughout, so runs are split after this many windows.
MAX_RUN_LENGTH = 256
# Windows hashed per chunk, sized to fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
_BYTE_HASHES = mix64(mix64(np.arange(1, 257, dtype=np.uint64))) | np.uint64(1)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, stored as parallel arrays."""

    texts: np.ndarray
    offsets: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    # Anchor occurrences per run. Two windows in a run can be equal only if this exceeds one.
    occurrences: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> AnchorRuns:
    """Split each text's sliding windows into runs that share an anchor.

    A window's anchor (minimizer) is the minimum hash of its `gram`-byte substrings. It depends only
    on the window's content, so equal windows share an anchor, as do most adjacent windows.
    """
    anchors = np.empty(max(len(data) - window + 1, 0), np.uint64)
    ends_in_anchor = np.empty(len(anchors), bool)
    for start in range(0, len(anchors), _CHUNK_SIZE):
        hashes = _hash_ngrams(data[start : start + _CHUNK_SIZE + window - 1], gram)
        anchors[start : start + _CHUNK_SIZE] = minima = _sliding_minimum(
            hashes, window - gram + 1
        )
        ends_in_anchor[start : start + _CHUNK_SIZE] = minima == hashes[window - gram :]
    bounds = np.union1d(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, offsets)
    rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
    stops = np.minimum(bounds[1:], offsets[rows + 1] - window + 1)
    run_counts = np.maximum(-((bounds[:-1] - stops) // MAX_RUN_LENGTH), 0)
    rows = rows.repeat(run_counts)
    starts = concat_ranges(bounds[:-1], run_counts, MAX_RUN_LENGTH)
    stops = np.minimum(stops.repeat(run_counts), starts + MAX_RUN_LENGTH)
    anchor_hits = np.flatnonzero(ends_in_anchor)
    occurrences = (
        1 + anchor_hits.searchsorted(stops) - anchor_hits.searchsorted(starts + 1)
    )
    anchors = anchors[starts].view(np.int64)
    return AnchorRuns(
        rows, starts - offsets[rows], stops - starts, anchors, occurrences
    )


def find_duplicate_suffixes(
    data: np.ndarray, suffixes: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Return the sorted suffixes of `data` whose first `depth` bytes match another in their group.

    Uses a most-significant-digit radix sort. Each pass sorts and splits every group by the next
    digit. Suffixes in singleton groups are unique and are dropped from later passes.
    """
    if len(suffixes) >= MAX_GROUPS:
        raise ValueError(
            f"{len(suffixes)} suffixes are too many for one sort; use smaller batches"
        )
    digits = uint64_windows(data, ">").astype(np.uint64)
    groups = groups.astype(np.uint64)
    for offset in range(0, depth, DIGIT_BYTES):
        width = min(DIGIT_BYTES, depth - offset)
        keys = groups << np.uint64(8 * DIGIT_BYTES)
        keys |= digits[offset:][suffixes] >> np.uint64(64 - 8 * width)
        # Keys are mostly sorted after the first pass, which the stable sort takes advantage of.
        order = keys.argsort(kind="stable" if offset else None)
        keys = keys[order]
        is_group_start = np.ones(len(keys) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        tied = ~(is_group_start[:-1] & is_group_start[1:])
        suffixes = suffixes[order[tied]]
        groups = is_group_start[:-1][tied].cumsum(dtype=np.uint64)
    return suffixes


def _hash_ngrams(data: np.ndarray, gram: int) -> np.ndarray:
    hashes, current_width = _BYTE_HASHES.take(data), 1
    while step := min(current_width, gram - current_width):
        hashes = (
            hashes[:-step] * _BYTE_HASHES[current_width.bit_length()] + hashes[step:]
        )
        current_width += step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
