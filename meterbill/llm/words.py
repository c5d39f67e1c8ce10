"""Words and word hashes of whole document batches, computed with NumPy inside tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes have 64 bits: for texts of a billion distinct
words, the chance that any given word shares its hash is below one in ten billion.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once; a longer document is handled alone.
CHUNK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_SOLID = np.ones(256, dtype=bool)
_SOLID[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_tables: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """Powers of ``base``; the usual chunk's table is kept, a longer one isn't."""
    if n > CHUNK_BYTES * 2:
        return _powers(base, n)
    if base not in _tables:
        _tables[base] = _powers(base, CHUNK_BYTES * 2)
    return _tables[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (splitmix64's last steps)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of a run of documents.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of document
    ``i`` are those numbered ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = True):
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets
        solid = _SOLID[data]
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[offsets] = True
        before = np.concatenate(([False], solid[:-1])) if len(data) else solid
        after = np.concatenate((solid[1:], [False])) if len(data) else solid
        self.starts = np.flatnonzero(solid & (cut[:-1] | ~before))
        self.ends = np.flatnonzero(solid & (cut[1:] | ~after)) + 1
        self.bounds = np.searchsorted(self.starts, offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        n = len(self.data)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, n + 1)[:n], out=sums[1:])
        value = (sums[self.ends] - sums[self.starts]) * _power_table(_INVERSE, n + 1)[self.starts]
        return mix(value + (self.ends - self.starts).astype(np.uint64))


def byte_hashes(data: np.ndarray) -> Callable[[np.ndarray, int | np.ndarray], np.ndarray]:
    """A function that gives the hashes of strings in ``data`` from their first bytes and lengths."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data) + 1)[: len(data)], out=sums[1:])
    back = _power_table(_INVERSE, len(data) + 1)
    return lambda first, length: mix((sums[first + length] - sums[first]) * back[first] + np.asarray(length).astype(np.uint64))


def join_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` neighbouring values, the first run first."""
    if len(hashes) < n:
        return hashes[:0]
    out = np.zeros(len(hashes) - n + 1, dtype=np.uint64)
    for k in range(n):
        out = mix(out * np.uint64(3) + hashes[k : k + len(out)])
    return out


def shingle_set(words: np.ndarray, shingles: np.ndarray, first: int, last: int, n: int) -> np.ndarray:
    """Distinct shingles of the words ``first`` to ``last``, sorted.

    ``shingles`` are the batch's runs of ``n`` words. A document with fewer
    words has its whole sequence as one shingle, and none without words.
    """
    if last - first >= n:
        return np.unique(shingles[first : last - n + 1])
    return join_hashes(words[first:last], last - first) if last > first else words[:0]


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> list[np.ndarray]:
    """The shingle set of each document of a chunk, without regard to the case of A-Z."""
    found = Words(data, offsets)
    hashes = found.hashes()
    shingles, bounds = join_hashes(hashes, n), found.bounds.tolist()
    return [shingle_set(hashes, shingles, first, last, n) for first, last in zip(bounds, bounds[1:], strict=False)]


def chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a column of texts into (first row, row after the last, bytes, offsets).

    NULL counts as an empty text. Documents stay whole.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1)
        last = min(last, len(texts))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last
