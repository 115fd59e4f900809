"""The words of whole texts, found in their UTF-8 bytes by numpy.

A word is a maximal run of bytes of one class, so no Python string is made per
word: a word stands as a 64-bit hash of its bytes and the place where it
starts. Equal words have equal hashes; different words share one with a
probability of about one in 2^64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are taken in groups of about this many bytes; a longer text is a group of its own.
GROUP_BYTES = 4_000_000
# Bytes whose words are hashed at once.
HASH_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(17).integers(1, 2**63, 256, dtype=np.uint64)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of the bytes that lie in one of the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


def text_groups(texts: pa.Array, size: int = GROUP_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of consecutive texts of about ``size`` bytes, each with the number of its first text; null counts as empty."""
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    before = np.concatenate([[0], np.cumsum(pc.binary_length(filled).to_numpy())])
    start = 0
    while start < len(filled):
        end = max(start + 1, int(np.searchsorted(before, before[start] + size, side="right")) - 1)
        yield start, filled.slice(start, end - start)
        start = end


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1``, modulo 2^64."""
    factors = np.full(n, base, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


class TextBytes:
    """The bytes of a group of texts in one row; ``bounds`` holds where each text starts, and the end."""

    _up = _powers(_BASE, HASH_BYTES)
    _down = _powers(pow(_BASE, -1, 2**64), HASH_BYTES)

    def __init__(self, texts: pa.Array):
        """``texts`` is a large string array without nulls."""
        _, offsets, data = texts.buffers()
        places = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        self.data = np.frombuffer(data, dtype=np.uint8)[places[0] : places[-1]] if data else np.zeros(0, np.uint8)
        self.bounds = places - places[0]

    def count(self, kind: np.ndarray) -> np.ndarray:
        """How many bytes of a class each text has."""
        return np.diff(np.searchsorted(np.flatnonzero(kind[self.data]), self.bounds))

    def words(self, letters: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text number of every word, in order; ``lower`` treats A to Z as a to z."""
        inside = letters[self.data]
        edge = np.zeros(len(inside) + 1, dtype=bool)
        edge[self.bounds] = True
        change = edge.copy()
        change[1:-1] |= inside[1:] != inside[:-1]
        cuts = np.flatnonzero(change)
        kept = inside[cuts[:-1]] if len(cuts) > 1 else np.zeros(0, bool)
        starts, ends = cuts[:-1][kept], cuts[1:][kept]
        codes = _CODES.copy()
        if lower:
            codes[65:91] = codes[97:123]
        return self._hash(codes, starts, ends), np.searchsorted(self.bounds, starts, side="right") - 1

    def hashes(self) -> np.ndarray:
        """The hash of every whole text."""
        return self._hash(_CODES, self.bounds[:-1], self.bounds[1:])

    def _hash(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ascending stretches, taken in runs of about ``HASH_BYTES``."""
        hashes, first = np.empty(len(starts), dtype=np.uint64), 0
        while first < len(starts):
            last = max(first + 1, int(np.searchsorted(ends, starts[first] + HASH_BYTES, side="right")))
            hashes[first:last] = self._hash_run(codes, starts[first:last], ends[first:last])
            first = last
        return hashes

    def _hash_run(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The polynomial over each stretch's bytes, from running sums over all of them."""
        low, n = starts[0], int(ends[-1] - starts[0])
        up, down = (self._up, self._down) if n <= HASH_BYTES else (_powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n))
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(codes[self.data[low : low + n]] * up[:n], out=sums[1:])
        value = (sums[ends - low] - sums[starts - low]) * down[np.minimum(starts - low, len(down) - 1)]
        value ^= value >> np.uint64(32)
        return value * np.uint64(_BASE)
