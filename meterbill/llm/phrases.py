"""Phrases whose words keep company more often than chance allows.

Each shard of texts turns its word sequences into a count transducer: an acyclic
automaton that reads a phrase word by word and gives the number of its occurrences.
It is built from sorted n-grams, a word longer each time, so every n-gram adds one
state to the path of its beginning. The shards' transducers are then united: their
paths are dealt out by ranges of the phrases, and equal paths add up their weights.
A phrase is scored against the two parts at its weakest cut; the parts are looked up
by composing the united transducer with itself, as a join on the parts.

A phrase can't be more frequent than any part of it. So frequent words and pairs are
counted first, by hash, and then the triples made of them. They are marked in filters
of fixed size that every worker gets, and paths go on only over marked triples. The
filters may mark too much in a huge corpus, which costs time, but they never leave out
a frequent phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbill.llm.words import _LOWER, Words, chunks, join_hashes, mix
from meterbill.session import stored

# Bits of the filter of frequent words and pairs: 8 MB, whatever the corpus.
FILTER_BITS = 1 << 26
# Words from which a worker ends a shard.
SHARD_WORDS = 1 << 20
# Texts of a batch that are copied at once.
ROWS_AT_ONCE = 500
# Bits in one of Spark's bitmaps.
_MAP_BITS = 1 << 15

_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_ENDS_WORD = _ENDS_PIECE.copy()
_ENDS_WORD[[0x20, 0x09]] = True


class PieceWords(Words):
    """Words between punctuation marks; ``follows[i]`` tells whether the next word is in the same piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = _LOWER[data], offsets
        inside = np.concatenate(([False], ~_ENDS_WORD[data], [False]))
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[offsets] = True
        self.starts = np.flatnonzero(inside[1:-1] & (cut[:-1] | ~inside[:-2]))
        self.ends = np.flatnonzero(inside[1:-1] & (cut[1:] | ~inside[2:])) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        breaks = np.cumsum(np.concatenate(([0], _ENDS_PIECE[data])))[self.starts]
        document = np.searchsorted(offsets, self.starts, side="right")
        self.follows = np.append((breaks[1:] == breaks[:-1]) & (document[1:] == document[:-1]), False)[: len(self.starts)]


def by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, PieceWords]]:
    """The words of a batch (lang, text) in parts, one language after the other."""
    for language in pc.unique(batch.column(0)).to_pylist():
        rows = np.flatnonzero(pc.equal(batch.column(0), language))
        for some in np.array_split(rows, len(rows) // ROWS_AT_ONCE + 1):
            for _, _, data, offsets in chunks(batch.column(1).take(pa.array(some))):
                yield language, PieceWords(data, offsets)


def in_slices(batch: pa.RecordBatch, rows: int = 1 << 17) -> Iterator[pa.RecordBatch]:
    """A large batch in parts that the receiving side can hold easily."""
    return (batch.slice(first, rows) for first in range(0, len(batch), rows))


def marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = (keys & np.uint64(FILTER_BITS - 1)).astype(np.int64)
    return marks[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1


class Chains:
    """Keys of the words, pairs and triples of some text, and which of them the filters mark.

    The arrays have one entry per word; a pair or triple that leaves its piece of text,
    or has a part that isn't marked, isn't marked either.
    """

    def __init__(self, part: PieceWords, language: str, filters: list[np.ndarray]):
        self.words = part.hashes()
        n = len(self.words)
        salt = mix(np.frombuffer(language.encode().ljust(8, b"\0")[:8], np.uint64) + np.uint64(len(language)))[0]
        self.keys = [np.resize(mix(join_hashes(self.words, size) + salt + np.uint64(size)), n) for size in (1, 2, 3)]
        self.pair_inside = part.follows
        if filters:
            self.word = marked(filters[0], self.keys[0])
            self.pair = marked(filters[0], self.keys[1]) & part.follows & self.word & np.append(self.word[1:], False)[:n]
            self.triple_inside = self.pair & np.append(self.pair[1:], False)[:n]
        if len(filters) > 1:
            self.triple = marked(filters[1], self.keys[2]) & self.triple_inside


def frequent_filter(texts: DataFrame, least_count: int, filters: Broadcast | None = None) -> np.ndarray:
    """Marks for the words and pairs that occur ``least_count`` times or more in their language.

    With the filter of those in ``filters``, marks for the triples.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n_found = [], 0
            for language, part in by_language(batch):
                chains = Chains(part, language, filters.value if filters else [])
                found += [chains.keys[2][chains.triple_inside]] if filters else [chains.keys[0], chains.keys[1][chains.pair_inside]]
                n_found += len(found[-1])
                if n_found > SHARD_WORDS:
                    yield from counted_keys(found)
                    found, n_found = [], 0
            if found:
                yield from counted_keys(found)

    def counted_keys(found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.unique(np.concatenate(found), return_counts=True)
        return in_slices(pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts, pa.int64())], names=["key", "n"]))

    # Shards hold a key once and mostly differ, so keys are dealt out before they are summed.
    counted = texts.mapInArrow(count, "key long, n long").repartition("key").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)
    place = F.col("key").bitwiseAND(FILTER_BITS - 1)
    maps = counted.groupBy(F.shiftright(place, 15).alias("map")).agg(F.bitmap_construct_agg(place.bitwiseAND(_MAP_BITS - 1)).alias("bits"))
    marks = np.zeros(FILTER_BITS // 8, np.uint8)
    # At most FILTER_BITS / _MAP_BITS rows, 8 MB in all.
    for row in maps.collect():
        marks[row["map"] * _MAP_BITS // 8 :][: _MAP_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return marks


class CountTransducer:
    """Gives the number of occurrences of every phrase of a shard of one language.

    ``add`` takes the words of more text; ``paths`` ends the shard.
    """

    def __init__(self, longest: int):
        self.longest, self.words, self.reach, self.spelled, self.n_words = longest, [], [], {}, 0

    def add(self, part: PieceWords, chains: Chains) -> None:
        # The longest phrase from a word on: one word more than from the next word on, if their triple is marked.
        reach = np.where(chains.pair, 2, chains.word).astype(np.int8)
        for _ in range(self.longest - 2):
            reach = np.where(chains.triple, 1 + np.append(reach[1:], 0), reach).astype(np.int8)
        at = np.flatnonzero(chains.word)
        hashes, firsts = np.unique(chains.words[at], return_index=True)
        for word, i in zip(hashes.tolist(), at[firsts].tolist(), strict=True):
            if word not in self.spelled:
                self.spelled[word] = part.data[part.starts[i] : part.ends[i]].tobytes()
        self.words.append(chains.words)
        self.reach.append(np.minimum(reach, self.longest))
        self.n_words += len(chains.words)

    def states(self, words: np.ndarray, reach: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """State before, last word and weight of every state, by the length of its phrase."""
        at = np.flatnonzero(reach)
        state = np.zeros(len(at), np.int64)
        for length in range(1, reach.max(initial=0) + 1):
            goes_on = reach[at] >= length
            at = at[goes_on]
            paths, state, weights = np.unique(state[goes_on] << 32 | words[at + length - 1], return_inverse=True, return_counts=True)
            yield paths >> 32, paths & 0xFFFFFFFF, weights

    def paths(self, language: str) -> Iterator[pa.RecordBatch]:
        """All phrases and their numbers; the empty phrase has the number of words."""

        def rows(phrases: pa.Array, size: int, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
            return in_slices(pa.RecordBatch.from_arrays([
                pa.array([language] * len(weights), pa.string()), phrases, pa.array(np.full(len(weights), size, np.int32)), pa.array(weights, pa.int64())],
                names=["lang", "phrase", "size", "n"]))

        known = np.array(sorted(self.spelled), np.uint64)
        names = pa.array([self.spelled[x].decode() for x in known.tolist()], pa.string())
        phrases = pa.array([""])
        yield from rows(phrases, 0, np.array([self.n_words]))
        words = np.searchsorted(known, np.concatenate(self.words))
        for size, (before, last, weights) in enumerate(self.states(words, np.concatenate(self.reach)), 1):
            phrases = names.take(pa.array(last)) if size == 1 else pc.binary_join_element_wise(
                phrases.take(pa.array(before)), names.take(pa.array(last)), " ")
            yield from rows(phrases, size, weights)


def phrase_counts(documents: DataFrame, longest: int = 5, least_count: int = 100) -> DataFrame:
    """lang, phrase, size and n of all phrases of up to ``longest`` words said ``least_count`` times or more.

    Each language's empty phrase (size 0) has the number of all its words.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    context = documents.sparkSession.sparkContext
    words_and_pairs = frequent_filter(texts, least_count)
    triples = frequent_filter(texts, least_count, context.broadcast([words_and_pairs]))
    filters = context.broadcast([words_and_pairs, triples])

    def transduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, of = None, None
            for language, part in by_language(batch):
                if shard and (of != language or shard.n_words > SHARD_WORDS):
                    yield from shard.paths(of)
                    shard = None
                shard, of = shard or CountTransducer(longest), language
                shard.add(part, Chains(part, language, filters.value))
            if shard:
                yield from shard.paths(of)

    paths = stored(texts.mapInArrow(transduce, "lang string, phrase string, size int, n long"), "phrase-paths")
    united = paths.repartitionByRange("lang", "phrase", "size").groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    return stored(united.where((F.col("n") >= least_count) | (F.col("size") == 0)), "phrase-counts")


def collocations(documents: DataFrame, longest: int = 5, least_count: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of every language in ``documents`` (text, lang).

    Returns lang, rank (from 1), phrase, a (its occurrences), l and r (those of its two
    parts), n (all words of the language) and score, the whole part of
    ``1000 * a * n / (l * r)`` at the cut where it is lowest (the first such cut). Phrases
    have 2 to ``longest`` words of one piece of text between the marks ``.,;:!?`` and line
    breaks, and occur ``least_count`` times or more; A-Z count as a-z. A phrase that is
    always part of the same longer one is left out. Ties go to the more frequent, then
    to the first in byte order. A NULL language is ``und``, a NULL text is empty, repeated
    rows count each time, and other columns are ignored.
    """
    counted = phrase_counts(documents, longest, least_count)
    candidates = counted.where("size >= 2").withColumn("words", F.split("phrase", " "))
    longer = candidates.where("size >= 3")
    inside = longer.select("lang", "n", F.explode(F.array(
        F.expr("array_join(slice(words, 1, size - 1), ' ')"), F.expr("array_join(slice(words, 2, size - 1), ' ')"))).alias("phrase"))
    cuts = (
        candidates.join(inside, ["lang", "phrase", "n"], "left_anti")
        .withColumn("cut", F.explode(F.expr("sequence(1, size - 1)")))
        .select("lang", "phrase", F.col("n").alias("a"), "cut", F.expr("array_join(slice(words, 1, cut), ' ')").alias("first"),
                F.expr("array_join(slice(words, cut + 1, size - cut), ' ')").alias("rest"))
    )
    part = counted.where("size > 0")
    total = counted.where("size = 0").select("lang", F.col("n").alias("n"))
    exact = {x: F.col(x).cast("decimal(19,0)") for x in "alrn"}
    scored = (
        cuts.join(part.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(part.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .join(total, "lang")
        .withColumns({"above": exact["a"] * exact["n"] * F.lit(1000), "below": exact["l"] * exact["r"]})
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r")).alias("least"))
    )
    best_first = Window.partitionBy("lang").orderBy(F.desc("least.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "least.l", "least.r", "n", "least.score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
