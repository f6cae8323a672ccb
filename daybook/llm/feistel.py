"""A keyed permutation of any range of integers, using a Feistel network with cycle walking."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from hashlib import shake_256
from math import prod

_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A format-preserving cipher. Set `backwards` to apply the inverse permutation."""

    key: bytes
    backwards: bool = False

    def permute(self, value: int, size: int, tweak: str) -> int:
        """Permute `value` within [0, size). Each size and tweak gives an independent permutation.

        The network defines a secret ordering, and each value maps to its successor. This forms a
        single cycle, so there are no fixed points unless `size` is 1.
        """
        position = self._encipher(value, size, tweak, range(_ROUNDS))
        position += -1 if self.backwards else 1
        return self._encipher(position % size, size, tweak, range(_ROUNDS)[::-1])

    def permute_symbols(
        self,
        symbols: Sequence[str],
        alphabets: Sequence[Sequence[str]],
        tweak: str,
        is_valid: Callable[[str], object] = bool,
    ) -> list[str]:
        """Map `symbols` through a permutation of the valid sequences, one alphabet per position."""
        value, size = 0, prod(map(len, alphabets))
        for symbol, alphabet in zip(symbols, alphabets):
            value = value * len(alphabet) + alphabet.index(symbol)
        while True:
            quotient = value = self.permute(value, size, tweak)
            permuted = []
            for alphabet in reversed(alphabets):
                quotient, index = divmod(quotient, len(alphabet))
                permuted.insert(0, alphabet[index])
            if is_valid("".join(permuted)):
                return permuted

    def _encipher(self, value: int, size: int, tweak: str, rounds: range) -> int:
        """Run the network over the next power of four, cycle walking until back in range."""
        half_bits = ((size - 1).bit_length() + 1) // 2
        keyed_hash = shake_256(repr((self.key, tweak, hex(size))).encode())
        while True:
            halves = list(divmod(value, 1 << half_bits))
            for round_index in rounds:
                round_hash = keyed_hash.copy()
                round_hash.update(b"%d:%x" % (round_index, halves[1 - round_index % 2]))
                mask = int.from_bytes(round_hash.digest(half_bits // 8 + 1), "big")
                halves[round_index % 2] ^= mask % (1 << half_bits)
            value = halves[0] << half_bits | halves[1]
            if value < size:
                return value
