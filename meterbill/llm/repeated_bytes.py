"""Exact removal of long strings that an earlier document holds already.

A string counts if it has ``width`` bytes or more. Every place where one could begin has
a mark: the least hash among the shorter strings inside it, so equal strings have equal
marks. Neighbouring places mostly share their mark and form one stretch of text. A
stretch that an earlier document has as a whole is repeated. Where stretches with the
same mark differ, their texts are compared string by string: they come together in
shards, each shard gets a suffix array, common prefixes show which strings are equal,
and the sorted strings of earlier shards with the same mark are merged in by binary
search. All other text is never moved for a comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill.llm.suffix_arrays import common_prefixes, suffix_array
from meterbill.llm.words import byte_hashes, chunks
from meterbill.session import stored

WIDTH = 50
# Bytes of the strings whose least hash marks a place.
MARK_BYTES = 20
# Longest stretch, in places.
LONGEST = 32


def stretches(data: np.ndarray, offsets: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, ...]:
    """Document, first byte, byte after the last, mark and hash of the stretches of a run of documents.

    A stretch covers all strings of ``width`` bytes that begin in it.
    """
    n = len(data) - width + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    between = byte_hashes(data)
    least, reach = between(np.arange(len(data) - MARK_BYTES + 1), MARK_BYTES), 1
    while reach < width - MARK_BYTES + 1:
        step = min(reach, width - MARK_BYTES + 1 - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    inside = np.ones(n, dtype=bool)
    for end in np.unique(offsets[1:-1]).tolist():
        inside[max(0, end - width + 1) : end] = False
    new = np.ones(n, dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | ~inside[:-1]
    place = np.arange(n)
    new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % LONGEST == 0
    first = np.flatnonzero(new)
    last = np.append(first[1:], n) - 1
    # Places outside documents form stretches of their own or end one.
    last -= np.where(inside[first], (last - first + 1) - np.add.reduceat(inside, first), 0)
    first, last = first[inside[first]], last[inside[first]]
    return np.searchsorted(offsets, first, side="right") - 1, first, last + width, least[first], between(first, last + width - first)


def repeated_strings(batches: Iterator[pa.RecordBatch], width: int = WIDTH) -> Iterator[pa.RecordBatch]:
    """Where the texts of (mark, doc_id, start, text) have strings of an earlier document: doc_id, start, length.

    Rows are sorted by mark and doc_id. Each batch is a shard.
    """
    known, known_doc, last_mark = np.zeros(0, np.uint64), np.zeros(0, np.int64), None
    for batch in batches:
        if not len(batch):
            continue
        marks, docs, starts = (np.asarray(batch.column(i)) for i in range(3))
        texts = batch.column(3).cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        row = np.repeat(np.arange(len(docs)), np.diff(offsets))
        whole = np.arange(len(data)) + width <= offsets[row + 1]

        order, _ = suffix_array(data)
        equal = common_prefixes(data, order, width) >= width
        # Places in the array where a new string begins.
        string = np.flatnonzero(np.concatenate(([True], ~equal)))
        holder = np.where(whole[order], docs[row[order]], np.iinfo(np.int64).max)
        earliest = np.minimum.reduceat(holder, string)
        counted = earliest < np.iinfo(np.int64).max
        sizes = np.diff(np.append(string, len(order)))
        # Any member that lies in one text spells the string.
        speller = np.maximum.reduceat(np.where(whole[order], order, -1), string)
        keys = np.zeros(len(string), np.uint64)
        keys[counted] = byte_hashes(data)(speller[counted].astype(np.int64), width)
        if len(known):
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            earliest = np.where(counted & (known[at] == keys), np.minimum(earliest, known_doc[at]), earliest)
        repeated = np.zeros(len(data), dtype=bool)
        repeated[order] = np.repeat(earliest, sizes) < docs[row[order]]
        repeated &= whole
        edge = np.flatnonzero(np.diff(np.concatenate(([0], np.where(repeated, row + 1, 0), [0]))))
        first = edge[np.append(repeated, False)[edge]]
        after = edge[np.concatenate(([False], repeated))[edge]]
        yield pa.RecordBatch.from_arrays([
            pa.array(docs[row[first]]), pa.array(starts[row[first]] + first - offsets[row[first]]), pa.array(after - first + width - 1)],
            names=["doc_id", "start", "length"])

        # Only the last mark can go on in the next shard.
        of_last = counted & (marks[row[np.maximum(speller, 0)]] == marks[-1])
        found, found_doc = keys[of_last], earliest[of_last]
        if last_mark == marks[-1]:
            found, found_doc = np.concatenate((known, found)), np.concatenate((known_doc, found_doc))
        by_key = np.lexsort((found_doc, found))
        known, known_doc, last_mark = found[by_key], found_doc[by_key], marks[-1]
        new = np.ones(len(known), dtype=bool)
        new[1:] = known[1:] != known[:-1]
        known, known_doc = known[new], known_doc[new]


def without_earlier_strings(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """Cut every string of ``width`` bytes or more out of the texts if a document with a smaller id has it.

    Returns doc_id, n_bytes, removed (start and length in bytes of each maximal removed
    run) and kept (the bytes left, joined; a cut may fall inside a character). Strings
    are judged on the texts as given and never cross documents. A NULL text is empty.
    A row without an id is earlier than none and keeps its text. Rows with the same id
    don't repeat each other.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    named = rows.where("doc_id IS NOT NULL")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in chunks(batch.column(1)):
                document, _, _, mark, content = stretches(data, offsets, width)
                yield pa.RecordBatch.from_arrays([
                    pa.array(mark.view(np.int64)), pa.array(content.view(np.int64)), batch.column(0).take(pa.array(first + document))],
                    names=["mark", "content", "doc_id"])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in chunks(batch.column(1)):
                document, begin, end, mark, content = stretches(data, offsets, width)
                chosen = np.flatnonzero(among(content, document, batch.column(2)[first:last]))
                text = data.tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(mark[chosen].view(np.int64)), batch.column(0).take(pa.array(first + document[chosen])),
                    pa.array(begin[chosen] - offsets[document[chosen]]),
                    pa.array([text[a:b] for a, b in zip(begin[chosen].tolist(), end[chosen].tolist(), strict=True)], pa.binary())],
                    names=["mark", "doc_id", "start", "text"])

    def among(content: np.ndarray, document: np.ndarray, lists: pa.Array) -> np.ndarray:
        """Whether each stretch is in its document's list."""
        found = np.zeros(len(content), dtype=bool)
        bounds = np.searchsorted(document, np.arange(len(lists) + 1))
        for i in np.flatnonzero(np.asarray(lists.is_valid())).tolist():
            here = slice(bounds[i], bounds[i + 1])
            found[here] = np.isin(content[here].view(np.int64), np.asarray(lists[i].values))
        return found

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in chunks(batch.column(1)):
                document, begin, end, _, content = stretches(data, offsets, width)
                chosen = among(content, document, batch.column(2)[first:last])
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, begin[chosen], 1)
                np.add.at(change, end[chosen], -1)
                for i, spans in enumerate(batch.column(3)[first:last]):
                    if spans.is_valid:
                        start, length = (np.asarray(spans.values.field(x)) for x in ("start", "length"))
                        np.add.at(change, offsets[i] + start, 1)
                        np.add.at(change, offsets[i] + start + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                starts = gone & np.append(True, ~gone[:-1])[: len(gone)]
                starts[offsets[:-1][offsets[:-1] < len(gone)]] |= gone[offsets[:-1][offsets[:-1] < len(gone)]]
                begin = np.flatnonzero(starts)
                left = np.concatenate(([0], np.cumsum(gone)))
                length = np.diff(np.append(left[begin], left[-1]))
                number = np.searchsorted(begin, offsets)
                owner = np.searchsorted(offsets, begin, side="right") - 1
                removed = pa.StructArray.from_arrays([pa.array(begin - offsets[owner]), pa.array(length)], names=["start", "length"])
                kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), last - first, [
                    None, pa.py_buffer((offsets - left[offsets]).astype(np.int64)), pa.py_buffer(data[~gone])])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[first:last], pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(number, pa.int32()), removed),
                    kept.cast(pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])

    by_mark = "OVER (PARTITION BY mark)"
    met = named.mapInArrow(index, "mark long, content long, doc_id long").selectExpr(
        "doc_id", "content", "min(doc_id) OVER (PARTITION BY mark, content) < doc_id AS whole",
        f"min(content) {by_mark} < max(content) {by_mark} AS differs").where("whole OR differs")
    found = stored(met.groupBy("doc_id").agg(
        F.collect_set(F.when(F.col("whole"), F.col("content"))).alias("repeated"),
        F.collect_set(F.when(~F.col("whole"), F.col("content"))).alias("unsure")), "stretches")
    spelled = named.join(found.where("size(unsure) > 0").select("doc_id", "unsure"), "doc_id").mapInArrow(
        spell, "mark long, doc_id long, start long, text binary")
    spans = spelled.repartition("mark").sortWithinPartitions("mark", "doc_id").mapInArrow(
        lambda batches: repeated_strings(batches, width), "doc_id long, start long, length long")
    by_document = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "length")).alias("spans"))
    return (
        rows.join(found.where("size(repeated) > 0").select("doc_id", "repeated"), "doc_id", "left").join(by_document, "doc_id", "left")
        .select("doc_id", "text", "repeated", "spans")
        .mapInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start: long, length: long>>, kept binary")
    )


def document_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is removed from each document, in numbers, and the checksum of what stays."""
    return without_earlier_strings(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", F.expr("aggregate(removed, 0L, (sum, run) -> sum + run.length)").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
