"""Bigram language model whose counts lie in a log-frequency Bloom filter.

An n-gram seen ``c`` times is entered ``1 + floor(log2(c))`` times, once for each
level up to its own; asking for one level after another until one is missing gives
the count back, rounded down to a power of two. The filter holds every bigram: it is
dealt out in parts by the first word, and each part is as large as its entries ask for.
Parts follow from the text alone, so the same documents get the same scores under any
number of partitions. One in 250 bigrams that were never seen is taken for a seen one.

Words are counted exactly. Neither table is broadcast: documents form blocks, each
block asks for the counts of its own distinct words and bigrams, and the answers are
joined back to the block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill.llm.words import Words, chunks, mix
from meterbill.session import stored

# Share of the filter's bits that may be set, and bits set per level.
LOAD, HASHES = 0.5, 8
BLOCK_CHARS = 4_000_000
# Text whose counts one task adds up at most.
PART_CHARS = 8_000_000
# Stands for the end of a text, and for what comes before its first word.
END = np.uint64(0x5DEECE66D)
_FRAGMENT = np.uint64((1 << 28) - 1)


def held_out(doc_id: int | None) -> bool:
    """Whether a document is kept from training: a tenth of all, by their ids."""
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % 10 == 0


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a chunk's words with an end after each document, and tokens per document."""
    found = Words(data, offsets)
    return np.insert(found.hashes(), found.bounds[1:], END), np.diff(found.bounds) + 1


def bigrams(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each token, and the pair as a 56-bit key."""
    before = np.concatenate(([END], sequence[:-1]))
    return before, (before & _FRAGMENT) << np.uint64(28) | (sequence >> np.uint64(20)) & _FRAGMENT


def part_of(words: np.ndarray, parts: int) -> np.ndarray:
    return ((words >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def add_up(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys, ascending, and the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    firsts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[firsts], *(np.add.reduceat(v[order], firsts) if len(keys) else v for v in values)


def levels(counts: np.ndarray) -> np.ndarray:
    return np.floor(np.log2(np.maximum(counts, 1))).astype(np.int64) + 1


def probe(keys: np.ndarray, level: int, number: int, bits: int) -> np.ndarray:
    """The filter's bits for the given keys at a level, by one of the hash functions."""
    seed = mix(np.array([level * HASHES + number + 1], dtype=np.uint64))
    return (mix(keys + seed) % np.uint64(bits)).astype(np.int64)


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A filter of all keys, with room for as many entries as their counts make."""
    own = levels(counts)
    bits = np.zeros(max(64, int(own.sum() * HASHES / -np.log1p(-LOAD))) + 7 & ~7, dtype=bool)
    for level in range(1, int(own.max(initial=0)) + 1):
        entered = keys[own >= level]
        for number in range(HASHES):
            bits[probe(entered, level, number, len(bits))] = True
    return bits


def filtered_levels(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Levels at which the filter holds each key; 0 if it is missing."""
    found, there, level = np.zeros(len(keys), np.uint8), np.arange(len(keys)), 1
    while len(there):
        for number in range(HASHES):
            there = there[bits[probe(keys[there], level, number, len(bits))]]
        found[there] = level
        level += 1
    return found


def _packed(keys: np.ndarray, width: int) -> bytes:
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def _unpacked(data: list[bytes], width: int) -> np.ndarray:
    short = np.frombuffer(b"".join(data), np.uint8).reshape(-1, width)
    keys = np.zeros((len(short), 8), np.uint8)
    keys[:, :width] = short
    return keys.view("<u8").ravel()


def score_documents(documents: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Score every row of ``documents`` (doc_id, text) with models trained on nine tenths of them.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (words by
    their smoothed frequency) and score (by the bigram model), both as log10
    probabilities of the text and its end. NULL counts as an empty text, whose only
    token is the end. Repeated rows are counted and scored each time.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.length("text")), F.min("doc_id"), F.max("doc_id")).first()
    n_blocks = max(1, -(-(size[0] or 0) // block_chars))
    width = max(1, -(-((size[2] or 0) - (size[1] or 0) + 1) // n_blocks))
    # Neighbouring ids share a block: files are mostly written in their order, so tasks count few blocks.
    block = F.coalesce(F.floor((F.col("doc_id") - F.lit(size[1] or 0)) / width), F.lit(0)).cast("long")
    rows = rows.select("doc_id", "text", block.alias("block"))
    parts = max(1, -(-(size[0] or 0) // PART_CHARS))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, ...]]] = {}
        n_held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for name, found in held.items():
                sequence, before, pairs, training = (np.concatenate(x) for x in zip(*found, strict=True))
                words, counts = add_up(sequence, training.astype(np.int64))
                own = part_of(before, parts)
                # Parts are below 2 ** 20 while a history's fragment has 28 bits to spare in the sort.
                by_part = np.argsort(own, kind="stable")
                own, pairs, trained = own[by_part], pairs[by_part], training[by_part].astype(np.int64)
                ends, word_part = np.searchsorted(own, np.arange(parts + 1)), part_of(words, parts)
                out = []
                for part in range(parts):
                    mine = word_part == part
                    keys, n = add_up(pairs[ends[part] : ends[part + 1]], trained[ends[part] : ends[part + 1]])
                    if mine.any() or len(keys):
                        out.append((part, name, words[mine].tobytes(), counts[mine].astype("<u4").tobytes(),
                                    _packed(keys, 7), n.astype("<u4").tobytes()))
                if out:
                    kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 4]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)],
                                                     names=["part", "block", "words", "counts", "pairs", "pair_counts"])
            held.clear()

        for batch in batches:
            training = np.array([not held_out(x) for x in batch.column(0).to_pylist()], dtype=bool)
            blocks = batch.column(2).to_numpy()
            for first, last, data, offsets in chunks(batch.column(1)):
                sequence, sizes = tokens(data, offsets)
                before, pairs = bigrams(sequence)
                trains, block_of = np.repeat(training[first:last], sizes), np.repeat(blocks[first:last], sizes)
                for name in np.unique(blocks[first:last]).tolist():
                    mine = block_of == name
                    held.setdefault(name, []).append((sequence[mine], before[mine], pairs[mine], trains[mine]))
                n_held += len(sequence)
                if n_held > 2_000_000:
                    yield from flush()
                    n_held = 0
        yield from flush()

    def answer(group: pa.Table) -> pa.Table:
        """Add up one part's counts, build its share of the filter and answer every block that asked."""
        column = {name: group.column(name).to_pylist() for name in group.column_names}
        asked = [np.frombuffer(x, "<u8") for x in column["words"]]
        words, counts = add_up(np.concatenate(asked), np.frombuffer(b"".join(column["counts"]), "<u4").astype(np.int64))
        pairs, pair_counts = add_up(_unpacked(column["pairs"], 7), np.frombuffer(b"".join(column["pair_counts"]), "<u4").astype(np.int64))
        # Held-out texts ask for bigrams that were never trained.
        trained = pair_counts > 0
        bits = build_filter(pairs[trained], pair_counts[trained])
        pair_levels = filtered_levels(bits, pairs)
        # What the filter says about each history: followers seen, and the sum of their rounded counts.
        history, followers, mass = add_up(pairs[trained] >> np.uint64(28), np.ones(int(trained.sum()), np.int64),
                                          2 ** (levels(pair_counts[trained]) - 1))
        of = np.minimum(np.searchsorted(history, words & _FRAGMENT), max(0, len(history) - 1))
        known = history[of] == words & _FRAGMENT if len(history) else np.zeros(len(words), bool)
        followers, mass = (np.where(known, x[of], 0) if len(history) else np.zeros(len(words), np.int64) for x in (followers, mass))
        facts = np.stack([counts, followers, mass], axis=1).astype("<i8")
        by_block: dict[int, tuple[list[np.ndarray], list[bytes]]] = {}
        for name, keys, own_pairs in zip(column["block"], asked, column["pairs"], strict=True):
            held = by_block.setdefault(name, ([], []))
            held[0].append(keys)
            held[1].append(own_pairs)
        out = [(column["part"][0], None, None, None, None, int(counts.sum()), int((counts > 0).sum()))]
        for name, (keys, own_pairs) in by_block.items():
            keys, own_pairs = np.unique(np.concatenate(keys)), np.unique(_unpacked(own_pairs, 7))
            # The block knows its bigrams, so their levels in ascending order are enough.
            out.append((column["part"][0], name, keys.tobytes(), facts[np.searchsorted(words, keys)].tobytes(),
                        pair_levels[np.searchsorted(pairs, own_pairs)].tobytes(), None, None))
        kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)],
                                    names=["part", "block", "words", "facts", "levels", "n_tokens", "n_types"])

    answers = stored(rows.mapInArrow(count, "part int, block long, words binary, counts binary, pairs binary, pair_counts binary")
                     .groupBy("part").applyInArrow(answer, "part int, block long, words binary, facts binary, levels binary, n_tokens long, n_types long"),
                     "word-counts")
    train_tokens, types = (x or 0 for x in answers.where("block IS NULL").agg(F.sum("n_tokens"), F.sum("n_types")).first())

    def score(texts: pa.Table, facts: pa.Table) -> pa.Table:
        words = np.frombuffer(b"".join(facts.column("words").to_pylist()), "<u8")
        about = np.frombuffer(b"".join(facts.column("facts").to_pylist()), "<i8").reshape(-1, 3).astype(np.float64)
        order = np.argsort(words)
        words, about = words[order], about[order]
        read = [tokens(data, offsets) for _, _, data, offsets in chunks(texts.column("text"))]
        pairs, own_parts = (np.concatenate(x) for x in zip(*(
            (pairs, part_of(before, parts)) for before, pairs in (bigrams(sequence) for sequence, _ in read)), strict=True))
        # Answers come in the order of parts, then of bigrams.
        order = np.lexsort((pairs, own_parts))
        new = np.ones(len(order), np.int64)
        new[1:] = (pairs[order][1:] != pairs[order][:-1]) | (own_parts[order][1:] != own_parts[order][:-1])
        by_part = np.argsort(facts.column("part").to_numpy())
        answered = np.frombuffer(b"".join(facts.column("levels").take(pa.array(by_part)).to_pylist()), np.uint8)
        pair_counts = np.zeros(len(order))
        pair_counts[order] = np.where(answered > 0, 2.0 ** (answered.astype(np.float64) - 1), 0.0)[np.cumsum(new) - 1]
        sums, done = [], 0
        for sequence, sizes in read:
            firsts = np.cumsum(sizes) - sizes
            own = np.searchsorted(words, sequence)
            count_ = about[own, 0]
            chance = (count_ + 0.1) / (train_tokens + 0.1 * (types + 1))
            # The end was counted with every document, so it is always among the words.
            history = about[np.concatenate((np.searchsorted(words, [END]), own[:-1]))]
            pair_count, done = pair_counts[done : done + len(sequence)], done + len(sequence)
            spread = np.maximum(history[:, 1], 1.0)
            model = (np.minimum(pair_count, history[:, 2]) + spread * chance) / (history[:, 2] + spread)
            sums.append(np.stack([sizes, np.add.reduceat(count_ > 0, firsts, dtype=np.int64),
                                  np.add.reduceat(np.log10(chance), firsts), np.add.reduceat(np.log10(model), firsts)]))
        n, n_known, base, model = np.concatenate(sums, axis=1)
        ids = texts.column("doc_id").to_pylist()
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "held_out": pa.array([held_out(x) for x in ids]),
                         "n_tokens": pa.array(n.astype(np.int64)), "n_known": pa.array(n_known.astype(np.int64)),
                         "train_tokens": pa.array(np.full(len(ids), train_tokens)), "base_score": pa.array(base), "score": pa.array(model)})

    return rows.groupBy("block").cogroup(answers.where("block IS NOT NULL").groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document."""
    return score_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
