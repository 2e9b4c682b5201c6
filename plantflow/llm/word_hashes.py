"""64-bit hashes of all words of a batch of texts at once, computed with NumPy on the bytes that Arrow holds."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
WORD, BLANK, MARK = 0, 1, 2

_draw = np.random.default_rng(11)
_STEP = np.uint64(0x9E3779B97F4A7C13)
_VALUES = _draw.integers(1, 1 << 63, 256, np.uint64)
_VALUES[65:91] = _VALUES[97:123]  # A-Z count as a-z
_FACTORS = _draw.integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def byte_kinds(blanks: bytes, marks: bytes = b"") -> np.ndarray:
    """A table of byte kinds: ``blanks`` part words, ``marks`` also part runs of words, all else is in words."""
    kinds = np.zeros(256, np.uint8)
    kinds[list(blanks)] = BLANK
    kinds[list(marks)] = MARK
    return kinds


WHITE_SPACE = byte_kinds(b" \t\n\x0b\x0c\r")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the others."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Words(NamedTuple):
    """Words of some texts in order: byte range in ``data``, row of the text, hash, and number of marks before."""

    data: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    marks: np.ndarray

    def runs(self, width: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``width`` words, by first word, and which of them lie in one text without a mark."""
        hashes = self.hash if hashes is None else hashes
        count = max(0, len(hashes) - width + 1)
        total = np.full(count, width, np.uint64)
        for at in range(width):
            total += hashes[at : at + count] * _FACTORS[at]
        last = slice(width - 1, width - 1 + count)
        return mix(total), (self.row[:count] == self.row[last]) & (self.marks[:count] == self.marks[last])


def _words(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> Words:
    kind = kinds[data]
    inside = kind == WORD
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = inside[begins]
    start = np.flatnonzero(first)
    letters = np.cumsum(inside, dtype=np.int64)
    at = letters[start] - 1  # the word's first letter among all letters
    size = np.diff(at, append=letters[-1] if len(letters) else 0)
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, none, none.astype(np.uint64), none)
    place = np.arange(letters[-1]) - np.repeat(at, size)
    powers = np.multiply.accumulate(np.full(int(size.max()), _STEP))
    hashes = np.add.reduceat(_VALUES[data[inside]] * powers[place], at)
    row = np.searchsorted(offsets, start, "right") - 1
    marks = np.cumsum(kind == MARK, dtype=np.int64)[start]
    return Words(data, start, start + size, row, mix(hashes), marks)


def hashed_words(texts: pa.Array, kinds: np.ndarray = WHITE_SPACE, chunk: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Words]]:
    """Words of ``texts`` in chunks of about ``chunk`` bytes: first row, end row, and words with rows counted from the first.

    Memory follows the chunk or the longest text, whichever is larger. A null text has no words.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + chunk, "right")) - 1)
        part = offsets[low : high + 1]
        yield low, high, _words(data[part[0] : part[-1]], part - part[0], kinds)
        low = high
