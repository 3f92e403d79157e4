"""Byte-level text kernels for Arrow batches.

Words and letters are taken on the UTF-8 bytes of whole texts: white space is
the six ASCII characters, and only A-Z are lower-cased.  All kernels work on a
slice of documents at a time, so that their scratch arrays stay small however
many rows a batch has; one document is never split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 17
SLICE_ROWS = 256

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of successive slices of a text column; null counts as empty."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, starts, data = column.buffers()
    if len(column) == 0:
        return
    offsets = np.frombuffer(starts, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = min(at + SLICE_ROWS, len(column), max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1))
        yield at, end, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


class Powers:
    """Powers of the hash base and of its inverse, grown to the longest slice seen."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(SLICE_BYTES * 2, n)
            up = np.full(size, _BASE, np.uint64)
            down = np.full(size, _INVERSE, np.uint64)
            up[0] = down[0] = 1
            cls.up, cls.down = np.cumprod(up), np.cumprod(down)
        return cls.up, cls.down


def word_bounds(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of all words of a slice; ``between`` marks the bytes that separate words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~between[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
    return starts, ends


def count_words(column: pa.Array) -> np.ndarray:
    """Number of words of every text."""
    out = np.zeros(len(column), np.int64)
    for first, end, data, offsets in text_slices(column):
        starts, _ = word_bounds(data, offsets)
        out[first:end] = np.diff(np.searchsorted(starts, offsets))
    return out


def word_hashes(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all lower-cased words of a slice, and where each document's words begin."""
    starts, ends = word_bounds(data, offsets, between)
    up, down = Powers.of(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[LOWER[data]] * up[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct 64-bit hashes of its runs of ``words`` words).

    A text with fewer words has its whole word sequence as its only shingle;
    one without words has none.  Two different shingles share a hash with a
    chance of about 2^-64."""
    factors = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for first, _, data, offsets in text_slices(column):
        hashes, at = word_hashes(data, offsets)
        runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            runs += hashes[k:k + len(runs)] * factors[k]
        runs = mix(runs)
        for row, (s, e) in enumerate(zip(at[:-1].tolist(), at[1:].tolist()), first):
            if e - s >= words:
                yield row, np.unique(runs[s:e - words + 1])
            elif e > s:
                yield row, mix(np.array([np.sum(hashes[s:e] * factors[:e - s]) + np.uint64(e - s)], np.uint64))
            else:
                yield row, np.zeros(0, np.uint64)


def ngram_buckets(data: np.ndarray, offsets: np.ndarray, n: int, bits: int) -> np.ndarray:
    """Bucket below 2^bits of the n bytes from each position; 2^bits where they would leave the document."""
    code = np.full(len(data), n, np.uint32)
    for k in range(n):
        code[:len(data) - k] = code[:len(data) - k] * np.uint32(0x01000193) + data[k:]
    code = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)
    for k in range(1, n):
        tail = offsets[1:] - k
        code[tail[tail >= 0]] = 1 << bits
    return code
