"""Removal of passages that other documents, or the same one, hold already.

Word for word, a passage is found wherever it stands, also inside a longer line or
across several short ones. Every run of ``LEAST_WORDS`` words has a mark, the least
hash among its runs of half that length, so equal runs have equal marks. Neighbouring
runs with the same mark are compared as one stretch. Only where stretches with the same
mark differ are their runs looked up one by one.

Copies with changes are found among paragraphs (lines). They get a MinHash of their
word shingles, cut into bands that are tuned for recall. Paragraphs with a band in
common are compared exactly, linked ones form components, and every component keeps
its first paragraph only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbill.llm.similar import outline, similar_groups
from meterbill.llm.words import Words, chunks, join_hashes, mix
from meterbill.session import stored

# Shorter paragraphs are left alone: headings, menus and set phrases recur in clean texts.
LEAST_WORDS = 50
RECALL = 0.9999


def tune_bands(similarity: float, recall: float = RECALL, rows: int = 4) -> int:
    """Bands of ``rows`` hashes needed to find a pair of the given similarity with probability ``recall``."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))


def min_hash_bands(values: np.ndarray, firsts: np.ndarray, bands: int, rows: int = 4) -> np.ndarray:
    """One key per paragraph and band; a paragraph's shingles start at its entry in ``firsts``."""
    keys = np.zeros((len(firsts), bands), dtype=np.uint64)
    seeds = mix(np.arange(1, bands * rows + 1, dtype=np.uint64))
    for k, seed in enumerate(seeds):
        least = np.minimum.reduceat((values ^ seed) * (seed | np.uint64(1)), firsts)
        keys[:, k // rows] = mix(keys[:, k // rows] + least + np.uint64(k))
    return keys


def sliding(least: np.ufunc, values: np.ndarray, n: int) -> np.ndarray:
    """``least`` (or another such function) of every ``n`` neighbouring values."""
    reach = 1
    while reach < n:
        step = min(reach, n - reach)
        values, reach = least(values[:-step], values[step:]), reach + step
    return values


def run_marks(found: Words, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, mark and hash of every run of ``n`` words within a document."""
    hashes = found.hashes()
    if len(hashes) < n:
        return np.zeros(0, np.int64), hashes[:0], hashes[:0]
    half = (n + 1) // 2
    inside = np.ones(len(hashes) - n + 1, dtype=bool)
    for end in np.unique(found.bounds[1:-1]).tolist():
        inside[max(0, end - n + 1) : end] = False
    parts = join_hashes(hashes, half)
    runs = mix(parts[: len(inside)] * np.uint64(3) + parts[n - half :])
    return np.flatnonzero(inside), sliding(np.minimum, parts, n - half + 1)[inside], runs[inside]


class Stretches:
    """Neighbouring runs of ``n`` words that share their mark, which mostly repeat together.

    ``first`` and ``last`` are the numbers of a stretch's outermost runs among those of
    the whole text, and ``content`` is a hash of all its words. A run's ``place`` has its
    line in the upper 32 bits and its first word in the lower ones, both counted in its
    document.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, n: int):
        found = Words(data, offsets)
        at, mark, self.runs = run_marks(found, n)
        document = np.searchsorted(found.bounds, at, side="right") - 1
        breaks = np.flatnonzero(data == 10)
        line = np.searchsorted(breaks, found.starts[at]) - np.searchsorted(breaks, offsets[document])
        self.places = line << 32 | at - found.bounds[document]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (mark[1:] != mark[:-1]) | (document[1:] != document[:-1])
        # A single place is the mark of at most ``span`` runs; texts that go round in circles have longer stretches, which are cut.
        number, span = np.arange(len(at)), n - (n + 1) // 2 + 1
        new |= (number - np.maximum.accumulate(np.where(new, number, 0))) % span == 0
        self.first = np.flatnonzero(new)
        self.last = np.append(self.first[1:], len(at))[: len(self.first)] - 1
        self.document, self.mark = document[self.first], mark[self.first]
        self.content = mix(mix(self.runs[self.first] * np.uint64(3) + self.runs[self.last]) + (self.last - self.first).astype(np.uint64))


def equal_passages(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Runs of ``least_words`` or more words of ``documents`` (doc_id, text) that stand word for word at an earlier place.

    Returns the columns of ``repeated_passages``. A run that overlaps its own earlier
    copy, as in a text of one word, is not counted.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in chunks(batch.column(1)):
                found = Stretches(data, offsets, least_words)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(first + found.document)), pa.array(found.mark.view(np.int64)), pa.array(found.content.view(np.int64)),
                    pa.array(found.places[found.first]), pa.array(found.last - found.first + 1)], names=["doc_id", "mark", "content", "place", "n"])

    def single_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in chunks(batch.column(1)):
                found = Stretches(data, offsets, least_words)
                bounds = np.searchsorted(found.document, np.arange(last - first + 1))
                chosen = np.zeros(len(found.first), dtype=bool)
                for i, places in enumerate(batch.column(2)[first:last]):
                    here = slice(bounds[i], bounds[i + 1])
                    chosen[here] = np.isin(found.places[found.first[here]], np.asarray(places.values))
                inside = np.repeat(chosen, found.last - found.first + 1)
                document = np.repeat(found.document, found.last - found.first + 1)[inside]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(first + document)), pa.array(found.runs[inside].view(np.int64)), pa.array(found.places[inside])],
                    names=["doc_id", "run", "place"])

    earliest = F.min(F.struct("doc_id", "place")).alias("kept")
    word = "& 4294967295L"
    is_repeat = f"(kept.doc_id < doc_id OR (place {word}) - (kept.place {word}) >= {least_words})"

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id IS NOT NULL")
    stretches = stored(rows.mapInArrow(index, "doc_id long, mark long, content long, place long, n long"), "stretches")
    contents = stored(stretches.groupBy("mark", "content").agg(earliest, F.count("*").alias("copies")), "contents")
    varied = contents.groupBy("mark").agg(F.count("*").alias("contents")).where("contents > 1").select("mark", F.lit(True).alias("varied"))
    shared = contents.join(varied, "mark", "left").where("copies > 1 OR varied").select("mark", "content", "kept", "varied")
    met = stored(stretches.join(shared, ["mark", "content"]).withColumn("repeated", F.expr(is_repeat)).where("repeated OR varied"), "met")

    # Stretches that differ may still have some runs in common.
    unsure = met.where("NOT repeated").groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    runs = stored(rows.join(unsure, "doc_id").select("doc_id", "text", "places").mapInArrow(single_runs, "doc_id long, run long, place long"), "runs")
    firsts = runs.groupBy("run").agg(earliest, F.count("*").alias("copies")).where("copies > 1")
    found = met.where("repeated").select("doc_id", "kept", "place", "n").unionByName(
        runs.join(firsts, "run").where(is_repeat).select("doc_id", "kept", "place", F.lit(1).cast("long").alias("n"))).distinct()
    # Neighbours that the same document holds are one passage.
    before = Window.partitionBy("doc_id", "kept.doc_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return found.withColumn("passage", F.expr(f"place {word}") - F.coalesce(F.sum("n").over(before), F.lit(0))).groupBy(
        "doc_id", F.col("kept.doc_id").alias("kept_doc_id"), "passage").agg(
            F.min(F.struct("place", F.col("kept.place").alias("kept_place"))).alias("begin"), (F.sum("n") + least_words - 1).alias("n_words")).select(
        "doc_id", F.expr("int(begin.place >> 32)").alias("paragraph"), F.expr(f"begin.place {word}").alias("first_word"), "n_words",
        "kept_doc_id", F.expr("int(begin.kept_place >> 32)").alias("kept_paragraph"), F.expr(f"begin.kept_place {word}").alias("kept_first_word"))


def repeated_passages(documents: DataFrame, least_words: int = LEAST_WORDS, words: int = 5, percent: int = 80) -> DataFrame:
    """Passages of ``documents`` (doc_id, text) that repeat an earlier one.

    Returns doc_id, paragraph (number from 0 of the line in which the passage starts),
    first_word (its number in the document from 0), n_words, and where the kept one
    stands: kept_doc_id, kept_paragraph, kept_first_word. Earlier means a smaller
    doc_id, then an earlier word. Passages are runs of ``least_words`` or more equal
    words (see ``equal_passages``), and whole paragraphs of that length if the sets of
    their shingles are similar by ``percent`` or more, directly or through others; a
    paragraph inside a run of equal words isn't listed again. Passages may overlap.
    NULL and empty texts have none; a repeated row counts once.
    """
    equal = stored(equal_passages(documents, least_words), "equal-passages")
    similar = similar_paragraphs(documents, least_words, words, percent)
    runs = equal.groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "n_words")).alias("runs"))
    covered = F.exists("runs", lambda run: (run["first_word"] <= F.col("first_word")) & (
        run["first_word"] + run["n_words"] >= F.col("first_word") + F.col("n_words")))
    return equal.unionByName(similar.join(runs, "doc_id", "left").where(~F.coalesce(covered, F.lit(False))).select(equal.columns))


def similar_paragraphs(documents: DataFrame, least_words: int = LEAST_WORDS, words: int = 5, percent: int = 80) -> DataFrame:
    """Whole paragraphs that are similar to an earlier one, with the columns of ``repeated_passages``."""
    bands = tune_bands(percent / 100)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = pc.split_pattern(pc.fill_null(batch.column(1), ""), "\n")
            parents, texts = pc.list_parent_indices(lines), pc.list_flatten(lines)
            numbers = np.arange(len(texts)) - np.asarray(lines.offsets)[np.asarray(parents)] + lines.offsets[0].as_py()
            # Words of the batch before each line.
            before, n_before = np.zeros(len(texts), np.int64), 0
            for first, last, data, offsets in chunks(texts):
                found = Words(data, offsets)
                sizes = np.diff(found.bounds)
                before[first:last] = n_before + found.bounds[:-1]
                n_before += found.bounds[-1]
                chosen = np.flatnonzero(sizes >= max(least_words, words))
                if not len(chosen):
                    continue
                shingles = join_hashes(found.hashes(), words)
                n = sizes[chosen] - words + 1
                firsts = np.cumsum(n) - n
                values = shingles[np.repeat(found.bounds[chosen] - firsts, n) + np.arange(n.sum())]
                keys = min_hash_bands(values, firsts, bands).view(np.int64)
                content = mix(np.add.reduceat(values * np.arange(1, len(values) * 2, 2, dtype=np.uint64)[
                    np.arange(len(values)) - np.repeat(firsts, n)], firsts) + n.astype(np.uint64)).view(np.int64)
                rows = pa.array(first + chosen)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(parents.take(rows)), pa.array(numbers[first + chosen], pa.int32()),
                    pa.array(before[first + chosen] - before[first + chosen - numbers[first + chosen]]),
                    pa.array(sizes[chosen], pa.int64()), pa.array(content), texts.take(rows),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, bands), pa.int32()), pa.array(keys.ravel())),
                    pa.array([outline(x) for x in np.split(values, firsts[1:])], pa.binary())],
                    names=["doc_id", "paragraph", "first_word", "n_words", "content", "text", "keys", "outline"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    indexed = stored(rows.mapInArrow(
        index, "doc_id long, paragraph int, first_word long, n_words long, content long, text string, keys array<long>, outline binary"), "paragraphs")
    # Equal paragraphs are one item, represented by the first of them.
    place = F.struct("doc_id", "paragraph", "first_word")
    items = stored(indexed.groupBy("content").agg(F.min(place).alias("first"), F.count("*").alias("n")), "items")
    firsts = indexed.join(items.select("content", F.col("first.doc_id"), F.col("first.paragraph")),
                          ["content", "doc_id", "paragraph"], "left_semi")
    groups = similar_groups(firsts.select(F.explode("keys").alias("key"), F.col("content").alias("id")),
                            firsts.select("content", "text").toDF("id", "text"), firsts.select("content", "n_words", "outline"), words, percent)
    named = items.join(groups, F.col("content") == F.col("node"), "left").select(
        "content", "first", "n", F.coalesce("component", "content").alias("component"))
    kept = named.groupBy("component").agg(F.min("first").alias("kept"), F.sum("n").alias("copies")).where("copies > 1")
    repeats = named.join(kept, "component").select("content", "kept")
    return indexed.join(repeats, "content").where(place != F.col("kept")).select(
        "doc_id", "paragraph", "first_word", "n_words", F.col("kept.doc_id").alias("kept_doc_id"),
        F.col("kept.paragraph").alias("kept_paragraph"), F.col("kept.first_word").alias("kept_first_word")).distinct()


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of the documents that repeats an earlier one."""
    return repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def without_words(text: str, passages: list[tuple[int, int]]) -> str:
    """``text`` without the given (first word, number of words); a line break next to a cut stays."""
    data = text.encode()
    found = Words(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    kept = np.ones(len(found.starts), dtype=bool)
    for first, n in passages:
        kept[first : first + n] = False
    edges = np.flatnonzero(np.diff(np.concatenate(([False], kept, [False])).astype(np.int8)))
    out, n_words = [], len(kept)
    for first, last in edges.reshape(-1, 2).tolist():
        if out:
            left = data[found.ends[end - 1] : found.starts[end]]
            right = data[found.ends[first - 1] : found.starts[first]]
            out.append(right if b"\n" in right and b"\n" not in left else left)
        begin = 0 if first == 0 else found.starts[first]
        out.append(data[begin : len(data) if last == n_words else found.ends[last - 1]])
        end = last
    return b"".join(out).decode()


def remove_repeats(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Cut repeated passages out of the texts; documents with nothing else in them go.

    Other columns stay as they were, but for ``n_chars``, which follows the text. Documents
    with a NULL id, a NULL text or a blank one stay as they are. Rows with the same id are
    cut alike. An empty table gives an empty result.
    """

    @F.udf("string", useArrow=True)
    def rest(text: str | None, passages: list | None) -> str | None:
        return None if text is None else without_words(text, [(x["first_word"], x["n_words"]) for x in passages])

    removed = repeated_passages(documents).groupBy(F.col("doc_id").alias("of_id")).agg(
        F.collect_set(F.struct("first_word", "n_words")).alias("removed"))
    cut, text = F.col("removed").isNotNull(), F.col("document.text")
    changed = (
        documents.select(F.struct("*").alias("document"))
        .join(removed, F.col("document.doc_id") == F.col("of_id"), "left")
        .withColumn("rest", rest(F.when(cut, text), "removed"))
        .where(~cut | F.col("rest").rlike(r"[^\x20\x09-\x0D]"))
    )
    new = {"text": F.col("rest"), "n_chars": F.length("rest").cast("long")}
    return changed.select(*(
        F.when(cut, new[name]).otherwise(F.col("document")[name]).alias(name) if name in new else F.col("document")[name].alias(name)
        for name in documents.columns))
