"""Vectorised words and word hashes over Arrow text columns.

A text column's bytes are read in place: no Python string is made per word.  Hashes are
64-bit polynomials taken from prefix sums, so any word or run of words costs two look-ups.
A word is a run of bytes other than space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, row offsets, bytes) for runs of whole texts of about `size` bytes.

    A null text counts as empty.  A text longer than `size` forms a slice of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        yield row, bounds[row:stop + 1] - bounds[row], raw[bounds[row]:bounds[stop]]
        row = stop


@lru_cache(maxsize=4)
def _short_powers(base: int) -> np.ndarray:
    return _make_powers(base, SLICE_BYTES + 1)


def _make_powers(base: int, n: int) -> np.ndarray:
    out = np.ones(max(n, 1), np.uint64)
    done = 1
    while done < n:
        more = min(done, n - done)
        np.multiply(out[:more], np.uint64(pow(base, done, 1 << 64)), out=out[done:done + more])
        done += more
    return out


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    return _short_powers(base)[:n] if n <= SLICE_BYTES + 1 else _make_powers(base, n)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for every (start, end), the same wherever the run stands."""
    n = len(values)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(base, n), out=total[1:])
    back = powers(pow(base, -1, 1 << 64), n + 1)
    return mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of the first word of each text (and the total)."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not((data == 32) | ((data >= 9) & (data <= 13)), out=inside[1:-1])
    first = inside[1:] & ~inside[:-1]
    last = inside[:-1] & ~inside[1:]
    cut = offsets[1:-1]
    touching = cut[inside[cut] & inside[cut + 1]] if len(data) else cut[:0]
    first[touching] = True
    last[touching] = True
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last), np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word starts, ends, 64-bit hashes, and the number of the first word of each text."""
    starts, ends, rows = word_bounds(data, offsets)
    return starts, ends, run_hashes(data, starts, ends, BYTE_BASE), rows


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` consecutive words; runs over text borders are the caller's to skip."""
    n = max(len(words) - size + 1, 0)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out += words[k:k + n] * np.uint64(pow(WORD_BASE, k + 1, 1 << 64))
    return mix(out)
