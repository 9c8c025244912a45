"""Join keys for 64-bit fingerprints, based on the perfect binary Golay code (23, 12, 7).

A fingerprint is split into three segments in cyclic order. For any two bit errors, some segment has
none and the next has at most one. A key therefore combines the exact value of one segment with the
index of a codeword near the next. Every segment is within Hamming distance 3 of exactly one codeword,
its nearest, so a segment with one bit error is within distance 4 of that codeword. At most six
codewords lie within distance 4 of a segment.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 2

# The generator polynomial of the code, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, and its sizes in bits.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11

# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


class GolayDecoder:
    """Syndrome decoder with a lookup table of error patterns of up to four bits, ordered by Hamming weight."""

    def __init__(self):
        error_positions = (
            bits
            for weight in range(5)
            for bits in combinations(range(_WORD_BITS), weight)
        )
        errors = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
        errors_by_syndrome: list[list[int]] = [[] for _ in range(1 << _CHECK_BITS)]
        for error, syndrome in zip(errors.tolist(), _syndromes(errors).tolist()):
            errors_by_syndrome[syndrome].append(error)
        self._errors = np.array(
            [np.resize(patterns, 6) for patterns in errors_by_syndrome], np.int32
        )

    def nearby(self, words: np.ndarray) -> np.ndarray:
        """Return six indices of codewords within distance 4 of each word, nearest first. A single match is repeated."""
        return (words[..., None] ^ self._errors[_syndromes(words)]) >> _CHECK_BITS

    def keys(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return join keys indexed by fingerprint, segment and nearby codeword.

        If two fingerprints differ in at most `MAX_DISTANCE` bits, each has a nearest-codeword key of the other.
        """
        segments = np.stack(
            [
                (fingerprints >> offset) & ((1 << width) - 1)
                for offset, width in _SEGMENTS
            ],
            axis=1,
        )
        exact_keys = segments * len(_SEGMENTS) + np.arange(len(_SEGMENTS))
        return exact_keys[..., None] << _INDEX_BITS | self.nearby(
            np.roll(segments, -1, axis=1)
        )


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome: its remainder modulo the generator polynomial."""
    for bit in reversed(range(_INDEX_BITS)):
        words = words ^ ((words >> (bit + _CHECK_BITS)) & 1) * (
            _GENERATOR_POLYNOMIAL << bit
        )
    return words
