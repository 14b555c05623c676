"""Hashes of words and of word runs, computed on the UTF-8 bytes of Arrow text.

Words are runs of the bytes that a 256-entry mask marks; A-Z count as a-z.
Everything is vectorised over about a megabyte of text at a time, so memory
follows the longest single text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
HASH_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Words are whatever stands between ASCII white space.
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

#: Words are runs of digits, letters a-z and all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every bit."""
    for factor in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(factor)
    return x ^ (x >> np.uint64(32))


_BASE = 0x9E3779B97F4A7C15
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_PLACE = mix(np.arange(1001, 1065, dtype=np.uint64)) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse modulo 2^64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, HASH_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


class Words(NamedTuple):
    """Words of rows ``lo`` to ``hi``: row ``lo + i`` has ``first[i]`` to ``first[i + 1]``."""

    lo: int
    hi: int
    hashes: np.ndarray
    first: np.ndarray


def _hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        at = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, at + HASH_BYTES, "right")))
        part = raw[at:ends[j - 1]]
        power, inverse = _power_tables(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * power[:-1], out=total[1:])
        a, b = starts[i:j] - at, ends[i:j] - at
        out[i:j] = (total[b] - total[a]) * inverse[a]
        i = j
    return mix(out)


def words(texts: pa.Array, is_word: np.ndarray) -> Iterator[Words]:
    """Word hashes of every row, in row order; a null has no words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2] or b"", np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + SLICE_BYTES, "right")) - 1)
        raw = _LOWER[data[offsets[lo]:offsets[hi]]]
        cuts = offsets[lo:hi + 1] - offsets[lo]
        inside = is_word[raw]
        begins, stops = np.zeros(len(raw) + 1, bool), np.zeros(len(raw) + 1, bool)
        begins[:-1] = inside
        begins[1:-1] &= ~inside[:-1]
        stops[1:] = inside
        stops[1:-1] &= ~inside[1:]
        here = cuts[cuts < len(raw)]
        begins[here] = inside[here]
        here = cuts[cuts > 0]
        stops[here] = inside[here - 1]
        starts = np.flatnonzero(begins)
        yield Words(lo, hi, _hashes(raw, starts, np.flatnonzero(stops)), np.searchsorted(starts, cuts))
        lo = hi


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` consecutive words, by its first word."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, np.uint64)
    for j in range(size):
        out += hashes[j:j + n] * _PLACE[j]
    return mix(out)


def shingle_sets(texts: pa.Array, size: int, is_word: np.ndarray = SPACED) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of every row; a shorter text is one shingle, none without words."""
    for part in words(texts, is_word):
        every = runs(part.hashes, size)
        for a, b in zip(part.first[:-1], part.first[1:]):
            if b - a >= size:
                yield np.unique(every[a:b - size + 1])
            else:
                yield runs(part.hashes[a:b], b - a) if b > a else np.empty(0, np.uint64)
