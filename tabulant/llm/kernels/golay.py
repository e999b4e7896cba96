"""Fuzzy hashing of 64-bit fingerprints with the perfect (23, 12, 7) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. After a single
bit flip, it decodes to either the same codeword or one of five others.

Each fingerprint is split into three segments. If two fingerprints differ in at most four bits, some
pair of segments contains at most two of those bits. Flipping at most one bit in each fingerprint
therefore makes these segments equal, so they decode to the same pair of codewords. The codeword
pairs are used as bucket keys.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

MAX_DISTANCE = 4

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_MAX_NEIGHBOURS = 5
# (lowest bit, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


class Decoder:
    """Syndrome decoder: a word's remainder modulo the generator identifies its error pattern."""

    def __init__(self) -> None:
        errors = np.array(
            [
                sum(1 << bit for bit in bits)
                for weight in range(4)
                for bits in combinations(range(_WORD_BITS), weight)
            ]
        )
        self._errors = errors[np.argsort(_syndromes(errors))]

    def indices(self, words: np.ndarray, flip_masks: np.ndarray) -> np.ndarray:
        """Return the nearest codeword's index for each word (rows) and flip mask (columns)."""
        errors = self._errors[_syndromes(words)[:, None] ^ _syndromes(flip_masks)]
        return (words[:, None] ^ flip_masks ^ errors) >> _CHECK_BITS

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (rows, keys) arrays with between 3 and 33 bucket keys per fingerprint."""
        codewords = [
            self._nearby(fingerprints >> low & (1 << n) - 1, n) for low, n in _SEGMENTS
        ]
        # Column 0 is the unflipped codeword. At most one segment per pair may use a neighbour.
        column_pairs = [(0, 0)]
        for neighbour in range(1, _MAX_NEIGHBOURS + 1):
            column_pairs += [(neighbour, 0), (0, neighbour)]
        left, right = map(list, zip(*column_pairs))
        keys = np.hstack(
            [
                (pair_id << _INDEX_BITS | first[:, left]) << _INDEX_BITS
                | second[:, right]
                for pair_id, (first, second) in enumerate(combinations(codewords, 2))
            ]
        )
        rows, columns = (keys >= 0).nonzero()
        return rows, keys[rows, columns]

    def _nearby(self, words: np.ndarray, width: int) -> np.ndarray:
        """Return the codeword indices of each word and its single-bit flips, padded with -1."""
        decoded = self.indices(
            words, np.array([0, *(1 << bit for bit in range(width))])
        )
        nearest = decoded[:, :1]
        neighbours = np.sort(decoded[:, 1:])
        neighbours[(neighbours == nearest) | (np.diff(neighbours, prepend=-1) == 0)] = (
            -1
        )
        return np.hstack([nearest, np.sort(neighbours)[:, -_MAX_NEIGHBOURS:]])


def _syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words
