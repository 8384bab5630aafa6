"""Words and shingles of whole Arrow text columns as NumPy arrays of 64-bit hashes.

All helpers work on chunks of a few megabytes (or one longer text), so a task's memory does
not depend on how many rows it reads.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE ** i`` and ``BASE ** -i`` modulo 2**64 for i below ``n``."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(2 * n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits look random."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``i`` to ``j`` of a text column with their UTF-8 bytes and ``j - i + 1`` offsets.

    Null counts as empty.
    """
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, int)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + limit, "right")) - 1)
        yield i, j, data[ends[i]:ends[j]], ends[i:j + 1] - ends[i]
        i = j


def word_hashes(data: np.ndarray, ends: np.ndarray, lower: bool = False) -> tuple[np.ndarray, ...]:
    """Words of a chunk: their hashes, first bytes, ends, and each row's first word (one more at the end)."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int), np.zeros(len(ends), int)
    blank = SPACE[data]
    cut = np.zeros(n + 1, bool)
    cut[ends] = True
    before, after = cut[:n].copy(), cut[1:].copy()
    before[1:] |= blank[:-1]
    after[:-1] |= blank[1:]
    begin, end = np.flatnonzero(~blank & before), np.flatnonzero(~blank & after) + 1
    up, down = powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((BYTE_VALUE[LOWER] if lower else BYTE_VALUE)[data] * up, out=sums[1:])
    return mixed((sums[end] - sums[begin]) * down[begin]), begin, end, np.searchsorted(begin, ends)


def run_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive items."""
    n = len(items) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    # runs of doubled lengths, put together by the binary digits of the length
    part, size, out, done = items, 1, np.zeros(n, np.uint64), 0
    while True:
        step = np.uint64(pow(BASE, size, 1 << 64))
        if length & size:
            out = out * step + part[done:done + n]
            done += size
        if done == length:
            return mixed(out)
        part, size = part[:-size] * step + part[size:], size * 2


def shingle_sets(column: pa.Array, k: int, lower: bool) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``k`` words.

    A text of fewer words is one run as a whole; a text without words has none.
    """
    for i, j, data, ends in text_chunks(column):
        words, _, _, first = word_hashes(data, ends, lower)
        runs = run_hashes(words, k)
        for row in range(j - i):
            a, b = first[row], first[row + 1]
            if b - a >= k:
                yield np.unique(runs[a:b - k + 1])
            else:
                yield run_hashes(words[a:b], b - a) if b > a else runs[:0]


def four_grams(units: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each run of four units (bytes or 16-bit characters) within a row of a chunk as one number, and each row's first run.

    Rows hold at least three units.
    """
    bits = 8 * units.itemsize
    d = units.astype(np.uint32 if bits == 8 else np.uint64)
    grams = (d[:-3] << 3 * bits) | (d[1:-2] << 2 * bits) | (d[2:-1] << bits) | d[3:] if len(d) > 3 else d[:0]
    inside = np.ones(len(grams), bool)
    for back in (1, 2, 3):
        across = ends[1:-1] - back
        inside[across[across < len(grams)]] = False
    return grams[inside], np.r_[0, np.cumsum(np.diff(ends) - 3)]
