"""Words, lines and n-grams of many texts at once, as 64-bit hashes in numpy arrays.

Two different pieces of text share a hash with a chance of about 2**-64, which the callers accept as equality.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that are hashed in one go, few enough for the processor's cache; a longer word is hashed alone.
SPAN = 1 << 16
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_LOWER = _BYTE[_LOWER]
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[str, np.ndarray] = {}


def lowered(data: np.ndarray) -> bytes:
    """The bytes with letters A to Z in lower case."""
    return _LOWER[data].tobytes()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    if name not in _powers or len(_powers[name]) < n:
        steps = np.full(max(n, SPAN + 1), base)
        steps[0] = 1
        table = np.cumprod(steps)
        if n > SPAN + 1:
            return table
        _powers[name] = table
    return _powers[name]


def slices(column: pa.Array, limit: int = SPAN) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``limit`` bytes together: first row, offsets, bytes. Nulls are empty."""
    column = column.fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, wide)[column.offset:column.offset + len(column) + 1].astype(np.int64) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]]
        first = last


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """Rolling polynomial hash of each piece ``data[start:end]``; pieces are in order and don't overlap."""
    table = _BYTE_LOWER if lower else _BYTE
    out = np.zeros(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + SPAN, "right")))
        a, b = start[i:j] - start[i], end[i:j] - start[i]
        n = int(b[-1])
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(table[data[start[i]:start[i] + n]] * _power("up", _BASE, n)[:n], out=sums[1:])
        out[i:j] = (sums[b] - sums[a]) * _power("down", _BASE_INVERSE, n + 1)[a]
        i = j
    return mixed(out)


def words(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every run of non-blank bytes; no word reaches into the next text."""
    n = len(data)
    inked = ~BLANK[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    before, after = np.ones(n, bool), np.ones(n, bool)
    before[1:] = ~inked[:-1]
    after[:-1] = ~inked[1:]
    start = np.flatnonzero(inked & (before | cut[:-1]))
    end = np.flatnonzero(inked & (after | cut[1:])) + 1
    return start, end, np.searchsorted(offsets, start, "right") - 1


def ngrams(word: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` words within one text, and the number of its first word."""
    if len(word) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = len(word) - n + 1
    total = np.zeros(last, np.uint64)
    for k in range(n):
        total = total * _BASE + word[k:k + last]
    first = np.flatnonzero(text[:last] == text[n - 1:])
    return mixed(total[first]), first


def distinct(value: np.ndarray) -> np.ndarray:
    """The different values in ascending order; for short arrays much faster than ``np.unique``."""
    ranked = np.sort(value)
    new = np.ones(len(ranked), bool)
    np.not_equal(ranked[1:], ranked[:-1], out=new[1:])
    return ranked[new]


def repeated(value: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once in their text, and which of them are not the first to do so."""
    key = value ^ mixed(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    ranked = key[order]
    same = ranked[1:] == ranked[:-1]
    again, many = np.zeros(len(key), bool), np.zeros(len(key), bool)
    again[order[1:]] = same
    many[order[1:]] = same
    many[order[:-1]] |= same
    return many, again
