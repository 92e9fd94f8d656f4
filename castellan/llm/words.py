"""Vectorised word splitting and hashing over Arrow batches of text.

Words are maximal runs of bytes other than the six ASCII white-space characters, with
A-Z folded to a-z. All functions work on slices of whole texts, so memory follows the
slice and the longest single text, never the partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
# One random odd 64-bit number per byte value; the same on every machine.
_BYTE_CODE = np.random.Generator(np.random.PCG64(20240229)).integers(
    0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit words that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, base in (("up", _BASE), ("down", _UNBASE)):
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


POWERS = Powers()


def prefix_hashes(data: np.ndarray, fold: bool = False) -> np.ndarray:
    """Polynomial prefix sums: entry i covers the first i bytes."""
    up, _ = POWERS.upto(len(data) + 1)
    codes = _BYTE_CODE[_FOLD] if fold else _BYTE_CODE
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * up[:-1], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of data[start:end] for every pair, independent of its place."""
    _, down = POWERS.upto(len(sums))
    return (sums[ends] - sums[starts]) * down[starts]


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of whole rows of about ``size`` bytes; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, per-row word offsets) of all words of a slice."""
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit hash of every case-folded word, per-row word offsets)."""
    starts, ends, rows = word_bounds(data, offsets)
    return mix64(range_hashes(prefix_hashes(data, fold=True), starts, ends)), rows


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Per row the sorted distinct hashes of its runs of ``width`` words.

    A row with fewer words has one hash for all of them; a row without words has none.
    """
    words, rows = word_hashes(data, offsets)
    joined = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for k in range(width):
        joined += words[k:k + len(joined)] * np.uint64(pow(_UNBASE, k + 1, 1 << 64))
    joined = mix64(joined)
    out = []
    for first, last in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if last - first >= width:
            out.append(np.unique(joined[first:last - width + 1]))
        elif last > first:
            few = sum(int(w) * pow(_UNBASE, k + 1, 1 << 64) for k, w in enumerate(words[first:last]))
            out.append(mix64(np.array([(few + last - first) % (1 << 64)], dtype=np.uint64)))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out
