"""A keyed permutation of the integers below an arbitrary bound, using a Feistel network with cycle walking.

Based on Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002), with keyed BLAKE2b as the round function.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from hashlib import blake2b
from math import prod

_ROUNDS = 10


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation determined by key, tweak and domain. Set `backwards` to apply its inverse."""

    key: bytes
    backwards: bool = False

    def number(
        self,
        tweak: str,
        value: int,
        bound: int,
        is_valid: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Permute a valid integer within the set of valid integers below `bound`."""
        half_bits = max(((bound - 1).bit_length() + 1) // 2, 1)
        keyed_hash = blake2b(
            f"{tweak}/{bound}/".encode(), key=blake2b(self.key).digest()
        )
        rounds = range(_ROUNDS)[::-1] if self.backwards else range(_ROUNDS)
        while True:
            halves = list(divmod(value, 2**half_bits))
            for round_no in rounds:
                round_hash = keyed_hash.copy()
                round_hash.update(f"{round_no}/{halves[1 - round_no % 2]}".encode())
                halves[round_no % 2] ^= (
                    int.from_bytes(round_hash.digest()) % 2**half_bits
                )
            value = halves[0] << half_bits | halves[1]
            if value < bound and is_valid(value):
                return value

    def fields[Field](
        self,
        tweak: str,
        values: Sequence[Field],
        domains: Sequence[Sequence[Field]],
        is_valid: Callable[[list[Field]], bool] = lambda _: True,
    ) -> list[Field]:
        """Permute a valid row, keeping each field in its own domain; every input field affects all output fields."""

        def unrank(rank: int) -> list[Field]:
            row = []
            for domain in reversed(domains):
                rank, index = divmod(rank, len(domain))
                row.append(domain[index])
            return row[::-1]

        rank = 0
        for value, domain in zip(values, domains, strict=True):
            rank = rank * len(domain) + domain.index(value)
        return unrank(
            self.number(
                tweak,
                rank,
                prod(map(len, domains)),
                lambda candidate: is_valid(unrank(candidate)),
            )
        )
