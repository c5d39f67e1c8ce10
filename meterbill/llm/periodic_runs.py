"""Stretches of text in which the same words come round again and again.

Looping generators, broken scrapers and padded pages repeat a phrase many times in a
row. Such runs are found with an enhanced suffix array over each document's words. A
phrase of ``d`` words that is said twice in a row and then broken off puts the
suffixes at its two beginnings into different parts of an interval of suffixes whose
common prefix is ``d`` words long. So for every such interval, each suffix of its
smaller part is moved by ``d`` words either way and looked up in the other part.
Squares found like this are rotated to the left as far as they go, which gives the
whole run, and squares of the same run are merged. No tree is built: an interval is
only a pair of places in the array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbill.llm.suffix_arrays import common_lengths, suffix_array
from meterbill.llm.words import Words, chunks

RUN_DDL = "array<struct<start: long, length: long, period: long>>"


def interval_sides(common: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place of the left part and the place after the right part, for each of the ``chosen`` places.

    ``common[k]`` is the common prefix of the suffixes at places ``k - 1`` and ``k``.
    Around ``k``, the left part goes back while common prefixes are longer than
    ``common[k]``, the right part goes on while they are at least as long.
    """
    least, depth = [common], common[chosen]
    longest = np.diff(np.flatnonzero(np.concatenate(([True], common == 0, [True])))).max(initial=1)
    while 1 << len(least) <= longest:
        half = 1 << (len(least) - 1)
        least.append(np.minimum(least[-1], np.append(least[-1][half:], np.zeros(min(half, len(common)), common.dtype))))
    left, right = chosen.copy(), chosen + 1
    for level in reversed(range(len(least))):
        size = 1 << level
        left -= size * ((left >= size) & (least[level][np.maximum(left - size, 0)] > depth))
        inside = right < len(common)
        right += size * (inside & (least[level][np.where(inside, right, 0)] >= depth))
    return left - 1, right


def find_runs(words: np.ndarray, sizes: np.ndarray, least_words: int, least_repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of all runs in documents of ``sizes`` words, whose word hashes follow each other.

    First words are counted through all documents, which no run crosses.
    """
    document = np.repeat(np.arange(len(sizes)), sizes + 1)
    ends = np.cumsum(sizes + 1) - 1
    symbols = np.full(len(document), (1 << 32) - 1, np.int64)
    symbols[np.delete(np.arange(len(document)), ends)] = np.unique(words, return_inverse=True)[1]
    tables: list[np.ndarray] = []
    order, rank = suffix_array(symbols | document << 32, tables=tables)
    common = np.zeros(len(order), np.int32)
    alike = np.flatnonzero(tables[0][order[1:]] == tables[0][order[:-1]]) + 1
    common[alike] = common_lengths(tables, order[alike - 1], order[alike])

    chosen = alike[least_repeats * common[alike].astype(np.int64) <= sizes[document[order[alike]]]]
    left, right = interval_sides(common, chosen)
    from_left = chosen - left <= right - chosen
    begin, size = np.where(from_left, left, chosen), np.where(from_left, chosen - left, right - chosen)
    low, high = np.where(from_left, chosen, left), np.where(from_left, right, chosen)
    which = np.repeat(np.arange(len(chosen)), size)
    suffix = order[np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size) + begin[which]].astype(np.int64)
    period = common[chosen][which].astype(np.int64)
    squares, periods = [], []
    for other in (suffix + period, suffix - period):
        inside = (other >= 0) & (other < len(rank))
        place = rank[np.where(inside, other, 0)]
        met = inside & (place >= low[which]) & (place < high[which])
        squares.append(np.minimum(suffix, other)[met])
        periods.append(period[met])
    square, period = np.concatenate(squares), np.concatenate(periods)

    start = square.copy()
    for level in reversed(range(len(tables))):
        earlier = start - (1 << level)
        at = np.maximum(earlier, 0)
        start = np.where((earlier >= 0) & (tables[level][at] == tables[level][at + period]), earlier, start)
    end = square + 2 * period
    long_enough = end - start >= np.maximum(least_words, least_repeats * period)
    start, end, period = start[long_enough], end[long_enough], period[long_enough]
    # The same stretch also repeats at multiples of its period.
    by_place = np.lexsort((period, end, start))
    start, end, period = start[by_place], end[by_place], period[by_place]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    by_period = np.lexsort((period, start))
    start, end, period = start[by_period], end[by_period], period[by_period]
    return start - document[start], end - start, period


def without_repeats(found: Words, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> pa.Array:
    """Each document's words, joined by single spaces, with only the first period of every run."""
    change = np.zeros(len(found.starts) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    starts, lengths = found.starts[kept], (found.ends - found.starts)[kept] + 1
    # Every word is copied with one more byte, which becomes the space after it.
    firsts = np.cumsum(lengths) - lengths
    data = np.append(found.data, np.uint8(32))[np.arange(lengths.sum()) + np.repeat(starts - firsts, lengths)]
    data[firsts + lengths - 1] = 32
    n_before = np.concatenate(([0], np.cumsum(kept)))[found.bounds]
    where = np.concatenate(([0], np.cumsum(lengths)))[n_before]
    last = where[1:][where[1:] > where[:-1]] - 1
    filled = np.concatenate(([0], np.cumsum(where[1:] > where[:-1])))
    data = np.delete(data, last)
    return pa.LargeStringArray.from_buffers(len(where) - 1, pa.py_buffer(where - filled), pa.py_buffer(data))


def periodic_runs(documents: DataFrame, least_words: int = 6, least_repeats: int = 4) -> DataFrame:
    """All runs of every row of ``documents`` (doc_id, text), and the texts without the repeats.

    Returns doc_id, n_words, runs and collapsed. A run is a stretch of ``least_words``
    or more words that repeats its first ``period`` words at least ``least_repeats``
    times, cannot be made longer, and has no smaller period; ``start`` is its first
    word's number from 0. Runs are sorted by start, then period. ``collapsed`` has the
    words, joined by single spaces, with only the first period of each run. NULL, empty
    and blank texts have no words and collapse to an empty text. Case counts. Repeated
    rows are returned each time; other columns are left out.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in chunks(batch.column(1)):
                found = Words(data, offsets, lower=False)
                start, length, period = find_runs(found.hashes(), np.diff(found.bounds), least_words, least_repeats)
                document = np.searchsorted(found.bounds, start, side="right") - 1
                runs = pa.StructArray.from_arrays([
                    pa.array(start - found.bounds[document], pa.int64()), pa.array(length, pa.int64()), pa.array(period, pa.int64())],
                    names=["start", "length", "period"])
                n_runs = np.searchsorted(document, np.arange(last - first + 1))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[first:last], pa.array(np.diff(found.bounds), pa.int64()),
                    pa.ListArray.from_arrays(pa.array(n_runs, pa.int32()), runs),
                    without_repeats(found, start, length, period).cast(pa.string())],
                    names=["doc_id", "n_words", "runs", "collapsed"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(search, f"doc_id long, n_words long, runs {RUN_DDL}, collapsed string")
