"""Words of whole Arrow text batches as flat numpy arrays of positions and 64-bit hashes.

Texts are handled as UTF-8 bytes, ASCII letters lower-cased on request. Every byte is either inside
a word or a separator, so a table of 256 flags states a word rule. Equal words always get equal
hashes, on every machine and in every run; the hash is a polynomial over the bytes modulo 2^64 with
a final mix, so all words of a batch are hashed by a few array operations. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of texts handled at once; a longer text is handled alone, its hashes piece by piece.
PIECE = 1 << 20

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1342543DE82EF95

# Words are runs of anything but white space ...
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
# ... or runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

SAME = np.arange(256, dtype=np.uint8)
LOWER = SAME.copy()
LOWER[0x41:0x5B] += 0x20


class Words(NamedTuple):
    """Words of several texts: text i has the words first[i] to first[i + 1] - 1."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers (at least) of an odd base and of its inverse, modulo 2^64."""
    have = _POWERS.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, PIECE + 1)
        have = tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, b, np.uint64))])
                     for b in (base, pow(base, -1, 1 << 64)))
        if size <= 2 * PIECE:
            _POWERS[base] = have
    return have


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value (a one-to-one map)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """A hash of values[start:end] for each span; it depends on the values alone."""
    power, inverse = powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * power[:len(values)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * inverse[start])


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words."""
    n = max(len(hashes) - size + 1, 0)
    start = np.arange(n)
    return span_hashes(hashes, start, start + size, WORD_BASE) if n else np.zeros(0, np.uint64)


def words(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray = SPACED,
          fold: np.ndarray = SAME) -> Words:
    """Words of the texts data[bounds[i]:bounds[i + 1]]."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(len(bounds), np.int64), none, none, none.astype(np.uint64))
    flag = inside[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    opens = flag.copy()
    opens[1:] &= ~flag[:-1] | cut[1:-1]
    closes = flag.copy()
    closes[:-1] &= ~flag[1:] | cut[1:-1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.zeros(len(start), np.uint64)
    at = 0
    while at < len(start):
        to = max(int(np.searchsorted(end, start[at] + PIECE, "right")), at + 1)
        low = start[at]
        hashes[at:to] = span_hashes(fold[data[low:end[to - 1]]], start[at:to] - low, end[at:to] - low,
                                    BYTE_BASE)
        at = to
    return Words(np.searchsorted(start, bounds), start, end, hashes)


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and text bounds of a string column, nulls as empty texts; nothing is copied per text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def pieces(column: pa.Array, size: int = PIECE) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, bounds) of runs of rows with up to ``size`` bytes."""
    data, bounds = buffers(column)
    row, rows = 0, len(bounds) - 1
    while row < rows:
        to = max(int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1, row + 1)
        yield row, to, data[bounds[row]:bounds[to]], bounds[row:to + 1] - bounds[row]
        row = to
