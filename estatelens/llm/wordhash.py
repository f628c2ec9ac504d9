"""Vectorised hashing of the words, lines and windows of many texts at once.

The functions work on the UTF-8 bytes of an Arrow string column, so no text
becomes a Python string. Hashes are 64 bits wide: a polynomial over the bytes
of a span, taken from prefix sums, and then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes hashed at a time; one longer text is hashed alone.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and each text's start with the last one's end.

    Nulls are empty texts.
    """
    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at.astype(np.int64) - at[0]


def slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows of about ``SLICE_BYTES``: first row, bytes, offsets."""
    data, at = utf8(column)
    first, n = 0, len(at) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, "right")) - 1)
        yield first, data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def lower(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case; other bytes stay."""
    return _LOWER[data]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) <= n:
        step = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        row = np.full(max(n, SLICE_BYTES) + 1, step, np.uint64)
        row[0] = 1
        _powers[kind] = np.cumprod(row, dtype=np.uint64)
    return _powers[kind]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hash of every prefix, the empty one first."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("up", len(data))[:len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span [start, end), equal for equal bytes anywhere."""
    return mix((prefix[end] - prefix[start]) * _power("down", len(prefix))[start])


def words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each text's first word (and the end).

    Words are runs of bytes other than space and the five controls from tab
    to carriage return; they never cross texts.
    """
    space = _SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    begins, ends = edge[:-1].copy(), edge[1:].copy()
    begins[1:] |= space[:-1]
    ends[:-1] |= space[1:]
    start, end = np.flatnonzero(~space & begins), np.flatnonzero(~space & ends) + 1
    return start, end, np.searchsorted(start, at)


def windows(word: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and where they start."""
    n = len(word) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = np.flatnonzero(text[:n] == text[size - 1:])
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += word[k:k + n] * np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 1 << 64))
    return mix(total[inside]), inside
