"""Word hashing for whole Arrow batches of text.

A word is a maximal run of non-separator bytes.  All separators used here are
ASCII, so UTF-8 text can be cut into words byte by byte.  Words become 64-bit
hashes with a handful of NumPy passes per batch, and windows of consecutive
words are hashed from those, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; bounds the working memory of one step.
BLOCK = 1 << 20
#: Texts are handled in slices of about this many bytes (one text at least).
SLICE = 8 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for the bytes of the given ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = byte_class((0x20, 0x20), (0x09, 0x0D))
#: Every ASCII character other than letters and digits.
PUNCTUATION = byte_class((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[65:91] += 32


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_TABLES: dict[str, np.ndarray] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _TABLES or len(_TABLES["power"]) < n:
        size = max(n, BLOCK + 4096)
        _TABLES.update(power=_powers(_BASE, size), inverse=_powers(_INVERSE, size))
    return _TABLES["power"], _TABLES["inverse"]


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection for every seed)."""
    h = h + np.uint64((seed * 0xD1B54A32D192ED03 + _BASE) % (1 << 64))
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Words(NamedTuple):
    """The words of several texts, in order.

    ``first[i]:first[i + 1]`` are the words of text i; ``data[start:end]`` are
    a word's bytes (lower-cased if asked for).
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """The column in consecutive slices of bounded size, with their first row."""
    texts = texts.fill_null("").cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + SLICE, "right")) - 1)
        yield at, texts.slice(at, to - at)
        at = to


def split_words(texts: pa.Array, separators: np.ndarray, lower: bool = False) -> Words:
    """Hash the words of a slice of texts; a text without words has none."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    edges = ends - ends[0]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[ends[0] : ends[-1]] if buffer else np.empty(0, np.uint8)
    data = (_LOWER if lower else _SAME)[data]
    inside = ~separators[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cuts = edges[:-1][edges[:-1] < len(data)]
    opens[cuts] = inside[cuts]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | opens[1:]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + BLOCK, "right")))
        low, high = start[at], end[to - 1]
        power, inverse = _tables(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * power[: high - low], out=sums[1:])
        hashes[at:to] = (sums[end[at:to] - low] - sums[start[at:to] - low]) * inverse[start[at:to] - low]
        at = to
    return Words(mix(hashes), np.searchsorted(start, edges), start, end, data)


def window_hashes(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive values, by their start."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    base = (0xA24BAED4963EE407 + 2 * seed * _BASE) % (1 << 64) | 1
    run, length = mix(hashes, seed), 1
    total, done = None, 0
    left = size
    while left:
        if left & 1:
            if total is None:
                total = run
            else:
                n = min(len(total), len(run) - done)
                total = total[:n] * np.uint64(pow(base, length, 1 << 64)) + run[done : done + n]
            done += length
        left >>= 1
        if left:
            run = run[:-length] * np.uint64(pow(base, length, 1 << 64)) + run[length:]
            length *= 2
    return mix(total[: len(hashes) - size + 1], seed + size)


def sliding(extreme: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``np.minimum`` or ``np.maximum`` of every run of ``size`` values."""
    run, length = values, 1
    while length * 2 <= size:
        run = extreme(run[:-length], run[length:])
        length *= 2
    rest = size - length
    return extreme(run[: len(run) - rest], run[rest:]) if rest else run


def whole_windows(words: Words, size: int) -> np.ndarray:
    """True at each window start whose ``size`` words belong to one text."""
    n = max(0, len(words.hashes) - size + 1)
    last = np.repeat(words.first[1:], np.diff(words.first))[:n]
    return np.arange(n) + size <= last


def covered(starts: np.ndarray, size: int | np.ndarray, n: int) -> np.ndarray:
    """True for each of n words that lies in a window beginning at ``starts``."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + size, -1)
    return np.cumsum(steps[:-1]) > 0
