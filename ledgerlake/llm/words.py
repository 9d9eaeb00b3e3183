"""Vectorised word hashes for Arrow batches of text.

Words are runs of bytes other than space and the controls 0x09 to 0x0D.  A word's hash
is a difference of prefix sums over the bytes of the batch, so numpy handles all words
of many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once; one longer text is hashed alone.
BLOCK_BYTES = 1 << 20

IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False

_BASE = 0x9E3779B97F4A7C15 | 1
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, extended when a longer block comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up, self.down


_POWERS = _Powers()


@dataclass
class Words:
    """The words of some consecutive texts of a batch."""

    first: int  #: index of the first text in the batch
    bounds: np.ndarray  #: text i has the words bounds[i] to bounds[i + 1]
    hashes: np.ndarray  #: one 64-bit hash a word

    def texts(self) -> Iterator[tuple[int, np.ndarray]]:
        for i in range(len(self.bounds) - 1):
            yield self.first + i, self.hashes[self.bounds[i]:self.bounds[i + 1]]

    def owner(self) -> np.ndarray:
        """For each word, the index of its text within these texts."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def hash_words(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """Hash the words of each text; a null text has none.  ``lower`` folds A to Z first."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + BLOCK_BYTES, "right")) - 1)
        yield _hash_block(first, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first], lower)
        first = last


def _hash_block(first: int, data: np.ndarray, ends: np.ndarray, lower: bool) -> Words:
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inside = IS_WORD[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[ends] = False  # a word ends with its text
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[ends] = False
    start = np.flatnonzero(inside & ~before[:-1])
    end = np.flatnonzero(inside & ~after[1:]) + 1
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[:len(data)], out=sums[1:])
    return Words(first, np.searchsorted(start, ends), mix((sums[end] - sums[start]) * down[start]))
