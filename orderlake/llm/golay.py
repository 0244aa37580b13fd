"""Fuzzy hashing of 64-bit fingerprints with the perfect binary Golay code (23, 12, 7).

Every 23-bit word is within Hamming distance 3 of exactly one codeword. Decoding a word and its 23
neighbours gives one or six codewords, and two words within Hamming distance 2 share at least one:
the codeword of their common neighbour (Berkovich and El-Qawasmeh, "Reversing the Error-Correction
Scheme for a Fault-Tolerant Indexing", 2000).
"""

from itertools import combinations

import numpy as np

# Fingerprints within this Hamming distance are guaranteed to share a key.
MAX_DISTANCE = 3

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_WORD_BITS, _CHECK_BITS = 23, 11

# Each half of a fingerprint is split into three blocks, given as [start, end) bit ranges.
_BLOCKS = ((0, 11), (11, 22), (22, 32))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words


class GolayHash:
    """Syndrome decoder that maps each of 2,048 syndromes to an error pattern of up to three bits."""

    def __init__(self):
        error_positions = (
            bits
            for weight in range(4)
            for bits in combinations(range(_WORD_BITS), weight)
        )
        error_patterns = np.array(
            [sum(1 << bit for bit in bits) for bits in error_positions]
        )
        self.errors = error_patterns[np.argsort(_compute_syndromes(error_patterns))]
        self.flips = error_patterns[: _WORD_BITS + 1]

    def nearby(self, words: np.ndarray) -> np.ndarray:
        """Return the sorted 12-bit codeword indices for each word and its single-bit neighbours."""
        syndromes = _compute_syndromes(words)[:, None] ^ _compute_syndromes(self.flips)
        return np.sort(
            (words[:, None] ^ self.flips ^ self.errors[syndromes]) >> _CHECK_BITS
        )

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened bucket keys and the key count per fingerprint (32 on average).

        A segment is a fingerprint half with one block removed. If three bits differ, one half
        contains at most one of them. For some removed block, one segment therefore matches exactly
        and the other differs in at most two bits. Each key concatenates one exact segment with a
        codeword near the other, giving 33 or 34 selective bits versus 12 for a codeword alone.
        """
        halves = fingerprints & 0xFFFFFFFF, fingerprints >> 32 & 0xFFFFFFFF
        tables = []
        for start, end in _BLOCKS:
            low, high = (
                half >> end << start | half & (1 << start) - 1 for half in halves
            )
            for exact, fuzzy in ((low, high), (high, low)):
                prefix = len(tables) << _WORD_BITS | exact[:, None]
                tables.append(prefix << _WORD_BITS - _CHECK_BITS | self.nearby(fuzzy))
        keys = np.hstack(tables)
        is_distinct = np.diff(keys, prepend=-1) != 0
        return keys[is_distinct], is_distinct.sum(axis=1)
