"""Golay-code fuzzy join keys for 64-bit fingerprints (Berkovich and El-Qawasmeh, 2000).

The binary Golay code is perfect: each 23-bit word is within three bits of exactly one of 4096
codewords, its nearest codeword. A word's nearby codewords are those nearest to it and to its 23
one-bit neighbours; there are either one or six. If two words differ in one bit, the nearest
codeword of each is a nearby codeword of the other. If they differ in two bits, they share a nearby
codeword: the one nearest to a word between them.

A fingerprint is split into three segments. If two fingerprints differ in at most three bits, then

- some segment is equal, and the next one, cyclically, differs in at most two bits; or
- each segment differs in exactly one bit.

The first case is keyed by a segment and a nearby codeword of the next. The second is keyed by one
codeword per segment: the left side of a pair varies the first, the right side the other two.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

WORD_BITS = 23
CHECK_BITS = 11
INDEX_BITS = WORD_BITS - CHECK_BITS

# The generator polynomial of the code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b1100_0111_0101

# The bit offset and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

MAX_NEARBY = 6

# Join side flags. A key pairs each of its left-side fingerprints with each right-side one.
LEFT, RIGHT = 1, 2


class GolayCode:
    """Syndrome decoder that maps each of the 2048 syndromes to an error of up to three bits."""

    def __init__(self) -> None:
        bits = [1 << position for position in range(WORD_BITS)]
        patterns = np.array(
            [sum(subset) for n in range(4) for subset in combinations(bits, n)]
        )
        self._errors = np.zeros(1 << CHECK_BITS, np.int64)
        self._errors[_syndromes(patterns)] = patterns
        self._flips = np.array([0, *bits])

    def own(self, words: np.ndarray) -> np.ndarray:
        """Return the index of the codeword nearest to each word."""
        return (words ^ self._errors[_syndromes(words)]) >> CHECK_BITS

    def nearby(self, words: np.ndarray) -> np.ndarray:
        """Return the indices of each word's distinct nearby codewords, padded to six with -1."""
        indices = np.sort(self.own(words[:, None] ^ self._flips), axis=1)
        indices[:, 1:][indices[:, 1:] == indices[:, :-1]] = -1
        return np.sort(indices, axis=1)[:, -MAX_NEARBY:]

    def keys(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield batches of (fingerprints, join keys, join side flags).

        Any two fingerprints within ``MAX_DISTANCE`` share a key on opposite sides. About one in
        30 million unrelated pairs does so by chance.
        """
        segments = [
            (fingerprints >> offset) & ((1 << width) - 1) for offset, width in SEGMENTS
        ]
        nearest = [self.own(segment)[:, None] for segment in segments]
        nearby = [self.nearby(segment) for segment in segments]
        for table, segment in enumerate(segments):
            next_nearby = nearby[(table + 1) % len(SEGMENTS)]
            yield *_combine_keys(
                fingerprints, table, segment[:, None], next_nearby
            ), LEFT | RIGHT
        yield *_combine_keys(
            fingerprints, len(SEGMENTS), nearby[0], nearest[1], nearest[2]
        ), LEFT
        yield *_combine_keys(
            fingerprints, len(SEGMENTS), nearest[0], nearby[1], nearby[2]
        ), RIGHT


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome: its remainder modulo the generator polynomial."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ ((words >> (shift + CHECK_BITS)) & 1) * (GENERATOR << shift)
    return words


def _combine_keys(
    fingerprints: np.ndarray, table: int, *key_parts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build keys from the Cartesian product of each fingerprint's key parts, skipping -1."""
    indices = np.arange(len(fingerprints))
    keys = np.zeros(len(fingerprints), np.int64)
    for values in key_parts:
        rows, columns = np.nonzero(values[indices] >= 0)
        indices = indices[rows]
        keys = (keys[rows] << INDEX_BITS) | values[indices, columns]
    return fingerprints[indices], keys * (len(SEGMENTS) + 1) + table
