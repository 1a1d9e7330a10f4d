"""Whole-array word splitting and hashing for Arrow text columns.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return.  All words of a batch are found and hashed with a
few array passes over its bytes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes hashed at a time; memory per task stays near 40 times this, whatever the texts' lengths.
CHUNK = 1 << 20
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; null rows are empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each row's first word (n + 1 values)."""
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = ~SPACE[data]
    fresh = np.zeros(len(data) + 1, dtype=bool)
    fresh[offsets] = True
    starts = np.flatnonzero(word[1:-1] & (~word[:-2] | fresh[:-1]))
    ends = np.flatnonzero(word[1:-1] & (~word[2:] | fresh[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


_POWERS, _INVERSES = _powers(_BASE, CHUNK + 1), _powers(_INVERSE, CHUNK + 1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each span's bytes, with A-Z lower-cased unless told otherwise."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, np.searchsorted(ends, base + CHUNK, "right"))
        piece = data[base:ends[to - 1]]
        powers, inverses = _POWERS, _INVERSES
        if len(piece) > CHUNK:  # one word longer than a chunk
            powers, inverses = _powers(_BASE, len(piece) + 1), _powers(_INVERSE, len(piece) + 1)
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[LOWER[piece] if lower else piece] * powers[:len(piece)], out=sums[1:])
        s, e = starts[at:to] - base, ends[at:to] - base
        out[at:to] = (sums[e] - sums[s]) * inverses[s]
        at = to
    return mix(out)


def hashed_words(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column, and the index of each row's first word (n + 1 values)."""
    data, offsets = text_bytes(column)
    starts, ends, first = word_spans(data, offsets)
    return hash_spans(data, starts, ends, lower), first


def slices(batch: pa.RecordBatch, column: str, most: int = 4 * CHUNK) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``most`` bytes (a longer text comes alone)."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to
