"""Splitting and hashing the words of whole Arrow batches at once.

The text of an Arrow string column is one run of UTF-8 bytes. Word bounds and
64-bit word hashes are found with array arithmetic over that run, so no Python
object is made for any word. Equal words have equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes handled at once; keeps the working arrays inside the processor's cache.
SLICE_BYTES = 1 << 18

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit sways every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def starts_of_runs(x: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, x[1:] != x[:-1])) if len(x) else np.zeros(0, np.int64)


def place_in_run(x: np.ndarray) -> np.ndarray:
    """How many equal values stand right before each value."""
    first = starts_of_runs(x)
    return np.arange(len(x)) - np.repeat(first, np.diff(first, append=len(x)))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


def fold_case(byte: np.ndarray) -> np.ndarray:
    return np.where((byte >= 65) & (byte <= 90), byte + 32, byte)


def _tables(separators: set[int]) -> tuple[np.ndarray, np.ndarray]:
    every = np.arange(256)
    return _BYTE_VALUE[fold_case(every)], np.isin(every, list(separators))


#: Words end at white space only; letter case of A-Z is ignored in hashes.
SPACED = _tables({32, *range(9, 14)})
#: Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
ALNUM = _tables(set(range(128)) - {*b"0123456789", *range(65, 91), *range(97, 123)})


class Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            base = 0x5851F42D4C957F2D
            size = max(n, SLICE_BYTES + 1)
            with np.errstate(over="ignore"):
                self.up, self.down = (
                    np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(size - 1, b, np.uint64), dtype=np.uint64)))
                    for b in (base, pow(base, -1, 1 << 64)))
        return self.up, self.down


_POWERS = Powers()


class Words(NamedTuple):
    """Words of consecutive texts: ``row[i]:row[i + 1]`` are the words of text i."""

    hashes: np.ndarray
    row: np.ndarray
    #: First byte and the byte after the last, counted from the start of the slice's bytes.
    start: np.ndarray
    end: np.ndarray
    #: The slice's bytes and the bounds of its texts in them.
    data: np.ndarray
    bounds: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the bounds of its texts; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def words_of(data: np.ndarray, bounds: np.ndarray, kind: tuple[np.ndarray, np.ndarray] = SPACED) -> Words:
    """Words of texts that lie one after another in ``data``."""
    value, separator = kind
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(separator[data], out=inside[1:-1])
    edge = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edge[::2], edge[1::2]
    # A text may begin right where the one before it ended in a word.
    cut = bounds[1:-1]
    cut = np.unique(cut[(cut > 0) & (cut < len(data))])
    cut = cut[inside[cut] & inside[cut + 1]]
    if len(cut):
        start, end = np.sort(np.concatenate((start, cut))), np.sort(np.concatenate((end, cut)))
    up, down = _POWERS.upto(len(data) + 1)
    with np.errstate(over="ignore"):
        total = np.empty(len(data) + 1, np.uint64)
        total[0] = 0
        np.cumsum(value[data] * up[:len(data)], out=total[1:])
        hashes = mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))
    return Words(hashes, np.searchsorted(start, bounds), start, end, data, bounds)


def slices(column: pa.Array, kind: tuple[np.ndarray, np.ndarray] = SPACED) -> Iterator[tuple[int, int, Words]]:
    """``(first, last, words)`` of consecutive rows, about ``SLICE_BYTES`` at a time, whole texts only."""
    data, bounds = text_bytes(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        own = bounds[first:last + 1]
        yield first, last, words_of(data[own[0]:own[-1]], own - own[0], kind)
        first = last


def grams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside each text, with each text's bounds among them.

    A text of fewer words, but not none, gives one run of all its words.
    """
    count = np.diff(words.row)
    made = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    bounds = np.concatenate(([0], np.cumsum(made)))
    row = np.repeat(np.arange(len(count)), made)
    at = words.row[row] + np.arange(bounds[-1]) - bounds[row]
    padded = np.concatenate((words.hashes, np.zeros(n, np.uint64)))
    out = np.zeros(len(at), np.uint64)
    short = np.repeat(count, made)
    with np.errstate(over="ignore"):
        for k in range(n):
            nxt = padded[at + k]
            if (short < n).any():
                nxt = np.where(k < short, nxt, np.uint64(0))
            out = out * _ODD + nxt
        return mix(out), bounds
