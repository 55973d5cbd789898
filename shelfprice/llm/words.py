"""Word and shingle hashes of whole Arrow string columns, computed with numpy.

A word is a run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return); A-Z count as a-z. Hashes have 64
bits and depend on nothing but the words, so they agree between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Texts are hashed in slices of about this many bytes, to bound the temporary arrays.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
# Bytes that belong to words: all but white space, or letters and digits only.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
_PLACES = mix(np.arange(1, 17, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)) | np.uint64(1)


class _Powers:
    """Powers of the base and of its inverse, extended as longer texts arrive."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = max(n + 1, SLICE_BYTES)
            ones = np.ones(size, dtype=np.uint64)
            self.up, self.down = ones.copy(), ones.copy()
            self.up[1:] = np.uint64(_BASE)
            self.down[1:] = np.uint64(_BASE_INVERSE)
            np.multiply.accumulate(self.up, out=self.up)
            np.multiply.accumulate(self.down, out=self.down)
        return self.up, self.down


_POWERS = _Powers()


class Words(NamedTuple):
    """The words of texts first..first+len(counts)-1 of a column, in order."""

    first: int
    counts: np.ndarray  # words per text
    hashes: np.ndarray  # one per word
    starts: np.ndarray  # byte positions within the slice's data
    ends: np.ndarray
    data: np.ndarray


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and text limits of a string column; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    if not wide and not pa.types.is_string(column.type):
        column = column.cast(pa.string())
    _, limits, data = column.buffers()
    if limits is None or len(column) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    limits = np.frombuffer(limits, dtype=np.int64 if wide else np.int32)
    limits = limits[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data, limits


def each_words(column: pa.Array, wordlike: np.ndarray = NOT_SPACE) -> Iterator[Words]:
    """The words of every text, in slices of whole texts; wordlike marks the bytes that words consist of."""
    data, limits = text_buffers(column)
    first, n = 0, len(limits) - 1
    while first < n:
        last = int(np.searchsorted(limits, limits[first] + SLICE_BYTES, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield _words(data[limits[first] : limits[last]], limits[first : last + 1] - limits[first], first, wordlike)
        first = last


def _words(data: np.ndarray, limits: np.ndarray, first: int, wordlike: np.ndarray) -> Words:
    texts, size = len(limits) - 1, len(data)
    if size == 0:
        none = np.zeros(0, dtype=np.int64)
        return Words(first, np.zeros(texts, dtype=np.int64), none.astype(np.uint64), none, none, data)
    inside = wordlike[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = limits[:-1][limits[:-1] < size]
    begins[edges] = inside[edges]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:] | begins[1:]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    up, down = _POWERS.upto(size)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * up[:size], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    counts = np.diff(np.searchsorted(starts, limits))
    return Words(first, counts, hashes, starts, ends, data)


def grams(hashes: np.ndarray, places: tuple[int, ...]) -> np.ndarray:
    """Hash of the words at these distances from each word that has them all."""
    n = len(hashes) - places[-1]
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(n, len(places), dtype=np.uint64)
    for k, place in enumerate(places):
        total += hashes[place : place + n] * _PLACES[k]
    return mix(total)


def each_shingle_set(column: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Per text, the sorted hashes of its distinct shingles of ``width`` words.

    A text with fewer words has one shingle, of all its words; a text without
    words has none.
    """
    for words in each_words(column):
        limits = np.concatenate(([0], np.cumsum(words.counts)))
        whole = grams(words.hashes, tuple(range(width)))
        for a, b in zip(limits[:-1].tolist(), limits[1:].tolist()):
            if b - a >= width:
                yield np.unique(whole[a : b - width + 1])
            else:
                yield grams(words.hashes[a:b], tuple(range(b - a))) if b > a else whole[:0]
