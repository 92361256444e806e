"""A keyed permutation of an arbitrary integer range, built on a Feistel network."""

import hashlib
from collections.abc import Sequence

from runledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

ROUNDS = 10
BLOCK_VALUES = 128


class FeistelPermutation:
    """Maps each value to the one ``step`` positions ahead in a keyed ordering of its domain.

    The ordering comes from a balanced Feistel cipher, restricted to the domain by cycle walking
    (Black and Rogaway, 2002). No value maps to itself, and negating ``step`` inverts the mapping.
    """

    def __init__(self, secret: bytes, step: int = 1) -> None:
        if not secret:
            raise ValueError("the secret is empty")
        self.key = hashlib.sha256(secret).digest()
        self.step = step

    def number(self, value: int, size: int, domain: str) -> int:
        """Permute a value within ``range(size)``. Each ``domain`` name has its own ordering."""
        position = self._walk(value, size, domain, range(ROUNDS))
        return self._walk(
            (position + self.step) % size, size, domain, range(ROUNDS)[::-1]
        )

    def choices[T](
        self, values: Sequence[T], alphabets: Sequence[Sequence[T]], domain: str
    ) -> list[T]:
        """Permute a sequence in which each position takes a value from its own alphabet.

        Long sequences are permuted in chained blocks: each ordering depends on all earlier blocks.
        """
        permuted = []
        for start in range(0, len(values), BLOCK_VALUES):
            block = slice(start, start + BLOCK_VALUES)
            permuted += self._block(values[block], alphabets[block], domain)
            plaintext = list((values if self.step > 0 else permuted)[block])
            domain = hashlib.sha256(f"{domain}{plaintext!a}".encode()).hexdigest()
        return permuted

    def _block[T](
        self, values: Sequence[T], alphabets: Sequence[Sequence[T]], domain: str
    ) -> list[T]:
        encoded, size = 0, 1
        for value, alphabet in zip(values, alphabets, strict=True):
            encoded += size * alphabet.index(value)
            size *= len(alphabet)
        encoded = self.number(encoded, size, domain)
        permuted = []
        for alphabet in alphabets:
            encoded, digit = divmod(encoded, len(alphabet))
            permuted.append(alphabet[digit])
        return permuted

    def _walk(self, value: int, size: int, domain: str, rounds: range) -> int:
        half_bits = ((size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        half_bytes = half_bits // 8 + 1
        key_prefix = self.key + f"{domain}:{size:x}:".encode()
        while True:
            left, right = value >> half_bits, value & mask
            for round_index in rounds:
                round_hash = hashlib.shake_256(
                    key_prefix + bytes([round_index]) + right.to_bytes(half_bytes)
                )
                left, right = (
                    right,
                    left ^ int.from_bytes(round_hash.digest(half_bytes)) & mask,
                )
            value = right << half_bits | left
            if value < size:
                return value
