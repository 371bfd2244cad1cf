"""Whole batches of texts as NumPy arrays: words, word hashes and shingle hashes.

Texts arrive as Arrow batches whose UTF-8 bytes lie in one buffer, so words are
found and hashed for thousands of documents at once. Long batches are cut into
slices of a few hundred kilobytes, which bounds memory whatever the batch size;
a single longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from martops.functions.long_texts import release_memory

SLICE_BYTES = 1 << 19
#: Odd multiplier of the polynomial byte hash and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_codes() -> np.ndarray:
    """A random 64-bit code per byte; A-Z share the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    codes[65:91] = codes[97:123]
    return codes


_CODES = _byte_codes()
#: Which bytes belong to a word: all but white space; or letters, digits and everything beyond ASCII.
NOT_SPACE = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LETTERS = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for at least ``length`` bytes."""
    size = 1 << max(SLICE_BYTES.bit_length(), int(length).bit_length())
    if size not in _powers:
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if size > 2 * SLICE_BYTES:  # a rare long text: do not keep its tables
            return tables[0], tables[1]
        _powers[size] = (tables[0], tables[1])
    return _powers[size]


class Texts(NamedTuple):
    """A slice of texts: rows ``first`` up to ``first + len(offsets) - 1`` of the batch."""

    first: int
    data: np.ndarray  # UTF-8 bytes
    offsets: np.ndarray  # start of each text in data, and the end


class Words(NamedTuple):
    """The words of a slice, in order."""

    text: np.ndarray  # index of the word's text in the slice
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray  # of the lower-cased word
    first_word: np.ndarray  # index of each text's first word, and the end
    sums: np.ndarray  # running byte hash of the slice

    def beginnings(self, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of every word; shorter words keep their own hash."""
        end = np.minimum(self.start + size, self.end)
        return mix((self.sums[end] - self.sums[self.start]) * _power_tables(len(self.sums))[1][self.start])


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into slices of about ``most`` bytes; null is empty text."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1)
        end = min(end, len(column))
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end
    release_memory()


def runs(texts: Texts, inside_run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the longest runs of allowed bytes; runs stop at the texts' ends."""
    inside = inside_run[texts.data]
    cut = np.zeros(len(texts.data) + 1, dtype=bool)
    cut[texts.offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~cut[:-1]
    after = np.concatenate((inside[1:], [False])) & ~cut[1:]
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def words(texts: Texts, inside_word: np.ndarray = NOT_SPACE) -> Words:
    """Find and hash the words: longest runs of the bytes that ``inside_word`` allows."""
    data, offsets = texts.data, texts.offsets
    count = len(offsets) - 1
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, none.astype(np.uint64), np.zeros(count + 1, np.int64), np.zeros(1, np.uint64))
    start, end = runs(texts, inside_word)
    power, inverse = _power_tables(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * power[: len(data)], out=total[1:])
    hashed = mix((total[end] - total[start]) * inverse[start])
    first_word = np.searchsorted(start, offsets)
    return Words(np.repeat(np.arange(count), np.diff(first_word)), start, end, hashed, first_word, total)


def shingles(found: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and the text each belongs to.

    A text with fewer words gives one hash of its whole word sequence; a text
    without words gives none.
    """
    lengths = np.diff(found.first_word)
    if not len(found.hash):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    padded = np.concatenate((found.hash, np.zeros(size, np.uint64)))
    left = found.first_word[1:][found.text] - np.arange(len(found.hash))  # words up to the text's end
    value = np.full(len(found.hash), size, dtype=np.uint64)
    for k in range(size):
        value = mix(value * np.uint64(_BASE) + np.where(left > k, padded[k : k + len(found.hash)], np.uint64(k)))
    keep = (left >= size) | ((lengths[found.text] < size) & (left == lengths[found.text]))
    return value[keep], found.text[keep]
