"""Keyed permutations of any finite range, using a Feistel network with cycle walking.

See Black and Rogaway, "Ciphers with arbitrary finite domains", 2002.
"""

import hashlib
import math
from collections.abc import Sequence

_ROUNDS = 10
# Round values are this many bytes wider than their modulus to avoid modulo bias.
_EXTRA_BYTES = 8


class FeistelPermutation:
    """Maps each value to the one ``step`` positions later in a secret ordering of its range.

    The Feistel network defines the ordering. With a step of 1 no value is its own pseudonym, and a
    step of -1 inverts the mapping. Each ``tweak`` selects an independent ordering.
    """

    def __init__(self, key: bytes, step: int = 1) -> None:
        if not key:
            raise ValueError("The key must not be empty")
        self._key = hashlib.sha256(key).digest()
        self._step = step

    def _round_value(
        self, context: str, round_index: int, half: int, modulus: int
    ) -> int:
        message = self._key + f"{context}|{round_index}|{half}".encode()
        num_bytes = modulus.bit_length() // 8 + _EXTRA_BYTES
        return int.from_bytes(hashlib.shake_256(message).digest(num_bytes))

    def _network(self, value: int, size: int, tweak: str, direction: int) -> int:
        """Encrypt (1) or decrypt (-1) over a square domain, cycle walking until back in range."""
        modulus = math.isqrt(size - 1) + 1
        context = f"{tweak}|{size}"
        while True:
            halves = list(divmod(value, modulus))
            for round_index in range(_ROUNDS)[::direction]:
                half_index = round_index % 2
                mask = self._round_value(
                    context, round_index, halves[1 - half_index], modulus
                )
                halves[half_index] = (halves[half_index] + direction * mask) % modulus
            value = halves[0] * modulus + halves[1]
            if value < size:
                return value

    def number(self, value: int, size: int, tweak: str) -> int:
        """Permute ``value`` within ``range(size)``."""
        position = self._network(value, size, tweak, 1)
        return self._network((position + self._step) % size, size, tweak, -1)

    def digits(self, digits: str, tweak: str) -> str:
        """Map a digit string to another of the same length."""
        return str(self.number(int(digits), 10 ** len(digits), tweak)).zfill(
            len(digits)
        )

    def fields(self, values: Sequence, choices: Sequence[Sequence], tweak: str) -> list:
        """Map a whole record to another in the Cartesian product of ``choices``."""
        rank = 0
        for value, domain in zip(values, choices, strict=True):
            rank = rank * len(domain) + domain.index(value)
        rank = self.number(rank, math.prod(map(len, choices)), tweak)
        permuted = []
        for domain in reversed(choices):
            rank, index = divmod(rank, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]
