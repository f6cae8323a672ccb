"""Patience diff: align two line sequences using lines that are unique in both as anchors."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence

Lines = Sequence[Hashable]
IndexPair = tuple[int, int]


def find_matching_blocks(source: Lines, target: Lines) -> list[range]:
    """Return the maximal ranges of `source` lines that align with consecutive `target` lines."""
    blocks: list[range] = []
    expected = None
    for source_idx, target_idx in sorted(_align_lines(source, target)):
        start = (
            blocks.pop().start if (source_idx, target_idx) == expected else source_idx
        )
        blocks.append(range(start, source_idx + 1))
        expected = source_idx + 1, target_idx + 1
    return blocks


def _align_lines(source: Lines, target: Lines) -> list[IndexPair]:
    """Match the common prefix, suffix and anchors, then repeat for each gap between anchors."""
    pairs = []
    gaps = [(range(len(source)), range(len(target)))]
    while gaps:
        left, right = gaps.pop()
        for end, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while left and right and source[left[end]] == target[right[end]]:
                pairs.append((left[end], right[end]))
                left, right = left[rest], right[rest]
        if not (left and right):
            continue
        if anchors := _longest_increasing_subsequence(
            _find_anchors(
                _index_line_positions(source, left),
                _index_line_positions(target, right),
            )
        ):
            pairs += anchors
            bounds = [
                (left.start - 1, right.start - 1),
                *anchors,
                (left.stop, right.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(bounds, bounds[1:])
            ]
    return pairs


def _index_line_positions(lines: Lines, indices: range) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for idx in indices:
        positions[lines[idx]].append(idx)
    return positions


def _find_anchors(
    source: dict[Hashable, list[int]], target: dict[Hashable, list[int]]
) -> list[IndexPair]:
    """Pair the lines unique on both sides, falling back to pairing repeated lines in order."""
    shared = [(source[line], target[line]) for line in source.keys() & target.keys()]
    unique = [(left, right) for left, right in shared if len(left) == len(right) == 1]
    return sorted(pair for left, right in unique or shared for pair in zip(left, right))


def _longest_increasing_subsequence(pairs: list[IndexPair]) -> list[IndexPair]:
    """Return the longest subsequence of the sorted pairs whose second index also increases.

    Uses patience sorting.
    """
    pile_tops: list[int] = []
    pile_indices = []
    for _, target_idx in pairs:
        pile_indices.append(bisect_left(pile_tops, target_idx))
        pile_tops[pile_indices[-1] : pile_indices[-1] + 1] = [target_idx]
    subsequence: list[IndexPair] = []
    for pair, pile_idx in zip(reversed(pairs), reversed(pile_indices)):
        if pile_idx == len(pile_tops) - 1 - len(subsequence):
            subsequence.append(pair)
    return subsequence[::-1]
