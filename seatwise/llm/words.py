"""Vectorised word splitting and hashing for Arrow batches of text.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return.  Everything works on the UTF-8 bytes of a batch at
once, in slices of bounded size, so a worker's memory does not depend on how
long a text is beyond the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2 << 20
NO_ID = 2**63 - 1  # stands for a null document id inside operators that order documents by id

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.default_rng(20240917).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; grown on demand and kept per worker."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    v = values ^ (values >> np.uint64(30))
    v = v * np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


def range_sums(codes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Position-independent polynomial hash of codes[start:stop] for each range."""
    n = len(codes)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(codes * powers(_BASE, n), out=sums[1:])
    inverse = powers(pow(_BASE, -1, 2**64), n + 1)
    return mix((sums[stops] - sums[starts]) * inverse[starts] + (stops - starts).astype(np.uint64))


def hash_ranges(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """64-bit hashes of ascending, disjoint byte ranges, computed in slices of bounded size."""
    out = np.empty(len(starts), dtype=np.uint64)
    lo = 0
    while lo < len(starts):
        hi = max(lo + 1, int(np.searchsorted(stops, starts[lo] + SLICE_BYTES, side="right")))
        base = starts[lo]
        out[lo:hi] = range_sums(_BYTE_CODES[data[base:stops[hi - 1]]], starts[lo:hi] - base, stops[lo:hi] - base)
        lo = hi
    return out


@dataclass
class Words:
    """The words of a batch: byte ranges, and ``first[i]:first[i+1]`` as the words of text i."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    first: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.stops)


def text_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and text offsets of a string column; null counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Find the words of every text; ``lower`` turns A-Z (and only these) into a-z first."""
    data, offsets = text_buffer(texts)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = ~_BLANK[data]
    fresh = np.zeros(len(data) + 1, dtype=bool)  # where another text begins
    fresh[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | fresh[1:-1]
    ends[:-1] &= ~inside[1:] | fresh[1:-1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, offsets, starts, stops, np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``size`` consecutive words that stays in one text."""
    n = len(hashes)
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    room = np.repeat(first[1:], np.diff(first)) - np.arange(n) >= size
    starts = np.flatnonzero(room)
    out = np.empty(len(starts), dtype=np.uint64)
    step = SLICE_BYTES // 8
    for lo in range(0, len(starts), step):
        at = starts[lo:lo + step]
        base = at[0]
        out[lo:lo + step] = range_sums(hashes[base:at[-1] + size], at - base, at - base + size)
    return starts, out


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 * SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of ``column``, or one row."""
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        _, offsets = text_buffer(batch.column(column))
        lo = 0
        while lo < n:
            hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, side="right")) - 1)
            yield batch.slice(lo, min(hi, n) - lo)
            lo = hi
