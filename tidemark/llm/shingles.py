"""Word shingles of texts as 64-bit hashes, computed with numpy on whole text buffers.

Words are maximal runs of bytes other than ASCII white space; ASCII letters are
lower-cased. A text with fewer words than the shingle width has one shingle, its
whole word sequence; a text without words has none.
"""

from __future__ import annotations

import numpy as np

MASK = (1 << 64) - 1
BASE = 0x9E3779B97F4A7C15 | 1


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A random-looking 64-bit value per byte; capitals share those of small letters."""
    values = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    values[65:91] = values[97:123]
    return values


BYTE_VALUES = _byte_values()
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class Shingler:
    """Shingle hashes of UTF-8 texts; keeps the powers of its hash base between texts."""

    def __init__(self, width: int):
        self.width = width
        self._powers = np.ones(1, np.uint64)
        self._inverse = np.ones(1, np.uint64)

    def _grow(self, length: int) -> None:
        if len(self._powers) <= length:
            size = max(length + 1, 1 << 16)
            steps = np.full(size, BASE, np.uint64)
            back = np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
            steps[0] = back[0] = 1
            self._powers, self._inverse = np.cumprod(steps), np.cumprod(back)

    def word_hashes(self, text: bytes) -> np.ndarray:
        """One 64-bit hash per word, in text order."""
        data = np.frombuffer(text, np.uint8)
        if not len(data):
            return np.empty(0, np.uint64)
        self._grow(len(data))
        inside = np.empty(len(data) + 2, np.int8)
        inside[0] = inside[-1] = 0
        np.logical_not(IS_SPACE[data], out=inside[1:-1].view(bool))
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * self._powers[:len(data)], out=sums[1:])
        return _mixed((sums[ends] - sums[starts]) * self._inverse[starts])

    def distinct(self, text: bytes | None) -> np.ndarray:
        """The text's distinct shingle hashes, ascending."""
        words = self.word_hashes(text or b"")
        if not len(words):
            return words
        width = min(self.width, len(words))
        count = len(words) - width + 1
        combined = np.zeros(count, np.uint64)
        for i in range(width):
            combined = combined * np.uint64(BASE) + words[i:i + count]
        ordered = np.sort(_mixed(combined + np.uint64(width)))
        return ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))]
