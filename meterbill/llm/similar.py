"""Groups of similar items, found through keys that similar items share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbill.llm.components import components
from meterbill.llm.words import chunks, shingle_sets
from meterbill.session import stored

# Items under one key that are compared each with each.
FEW = 8


def outline(shingles: np.ndarray) -> bytes:
    """A bitmap of hashed shingles with a bit or two for each; repeated ones set no more bits."""
    bits = np.zeros(max(64, 1 << (len(shingles) - 1).bit_length() if len(shingles) else 0), dtype=bool)
    bits[shingles & np.uint64(len(bits) - 1)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def differing_bits(a: bytes, b: bytes) -> int:
    """Bits in which two outlines differ: at most as many as shingles that only one of the sets has."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    while len(y) > len(x):
        y = y[: len(y) // 2] | y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def possible_pairs(pairs: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b) without most of those that are less similar than ``percent``, and with all others.

    ``outlines`` has (id, n, outline), where a set has at most ``n`` shingles.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.asarray(batch.column(2)) + np.asarray(batch.column(4))
            apart = np.array([differing_bits(a, b) for a, b in zip(batch.column(3).to_pylist(), batch.column(5).to_pylist(), strict=True)], np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(apart * (100 + percent) <= n * (100 - percent)))

    ends = pairs.join(outlines.toDF("a", "n_a", "outline_a"), "a").join(outlines.toDF("b", "n_b", "outline_b"), "b")
    return ends.select("a", "b", "n_a", "outline_a", "n_b", "outline_b").mapInArrow(compare, "a long, b long").distinct()


def similar_pairs(pairs: DataFrame, texts: DataFrame, outlines: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts' shingle sets are similar by ``percent`` or more.

    ``texts`` has (id, text), ``outlines`` what ``possible_pairs`` needs, so that only
    texts that may be similar are brought together. Similarity is the share of common
    among all shingles of ``words`` words; texts without words are similar to nothing.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sets(column: pa.Array) -> Iterator[np.ndarray]:
            for _, _, data, offsets in chunks(column):
                yield from shingle_sets(data, offsets, words)

        for batch in batches:
            linked = []
            for a, b in zip(sets(batch.column(2)), sets(batch.column(3)), strict=True):
                common = 0
                if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)):
                    common = len(a) + len(b) - len(np.union1d(a, b))
                linked.append(common > 0 and 100 * common >= percent * (len(a) + len(b) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    possible = stored(possible_pairs(pairs, outlines, percent), "possible-pairs")
    ends = stored(possible.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "ends")
    needed = texts.join(ends, "id", "left_semi")
    with_a = possible.join(needed.toDF("a", "text_a"), "a")
    return with_a.join(needed.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def rare_shingles(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Shingles of which similar texts must have one in common: id, size, alone, shingle, reach.

    A text's shingles are ordered from the rarest to the most frequent. If two texts
    are similar, the first shingle that they share has only so many before it in
    either. ``reach`` is the largest set that a text may be similar to if ``shingle``
    is the first common one, ``size`` its own set's, and ``alone`` counts the shingles
    that no other text has. Texts with more of those than any similar text could lack
    are left out.
    """

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in chunks(batch.column(1)):
                sets = shingle_sets(data, offsets, words)
                sizes = np.array([len(x) for x in sets])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(np.repeat(first + np.arange(len(sets)), sizes))), pa.array(np.repeat(sizes, sizes)),
                    pa.array(np.concatenate(sets).view(np.int64))], names=["id", "size", "shingle"])

    shingles = texts.select("id", "text").mapInArrow(explode, "id long, size long, shingle long")
    frequent = shingles.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    ordered = shingles.join(frequent, "shingle").groupBy("id", "size").agg(
        F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("common"))
    return (
        ordered.select("id", "size", (F.col("size") - F.size("common")).alias("alone"), F.posexplode("common").alias("at", "found"))
        .select("id", "size", "alone", "found.shingle",
                F.expr(f"(size - alone - at) * {100 + percent} div {percent} - size").alias("reach"))
        .where(100 * F.col("reach") >= percent * F.col("size"))
    )


def merged(parts: DataFrame, links: DataFrame) -> DataFrame:
    """``parts`` (id, part) after ``links`` (a, b) between ids have joined some of them."""
    ends = links.join(parts.toDF("a", "part_a"), "a").join(parts.toDF("b", "part_b"), "b")
    groups = components(ends.select(F.col("part_a").alias("a"), F.col("part_b").alias("b")))
    return stored(parts.join(groups, F.col("part") == F.col("node"), "left").select(
        "id", F.coalesce("component", "part").alias("part")), "parts")


def similar_groups(keys: DataFrame, texts: DataFrame, outlines: DataFrame, words: int, percent: int) -> DataFrame:
    """Components (node, component) of the items whose texts are similar.

    ``keys`` has (key, id), ``texts`` (id, text), ``outlines`` (id, n, outline), and
    similarity is that of ``similar_pairs``. No link between two components that have a
    common key is missed, yet large groups don't cost all their pairs, since only items
    that are still in different components are compared:

    1. each item with its neighbour under each key, and with all others there if
       there are at most ``FEW``, so that the steps below only concern larger groups;
    2. each item with the most typical text among those that have one of its rarest
       shingles, the text with the smallest share of shingles to itself. In a group of
       near copies that is the one closest to their origin, and joins most of them;
    3. all pairs left that have a key and one of their rarest shingles in common.
    """
    here = "(PARTITION BY key ORDER BY id)"
    near = keys.select("key", "id", F.expr(f"lag(id) OVER {here}").alias("before"), F.expr(f"lead(id) OVER {here}").alias("after"))
    counted = near.where("before <> id OR after <> id").select(
        "key", "id", F.expr("count(*) OVER (PARTITION BY key ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)").alias("n"),
        *(F.expr(f"lag(id, {i}) OVER {here}").alias(f"before_{i}") for i in range(1, FEW)))
    before = F.when(F.col("n") <= FEW, F.array(*(f"before_{i}" for i in range(1, FEW)))).otherwise(F.array("before_1"))
    shared = stored(counted.select("key", "id", "n", F.array_compact(before).alias("before")), "shared-keys")
    first = stored(shared.select(F.explode("before").alias("a"), F.col("id").alias("b")).where("a <> b").distinct(), "pairs")
    groups = stored(components(similar_pairs(first, texts, outlines, words, percent)), "groups")

    placed = shared.where(F.col("n") > FEW).join(groups, F.col("id") == F.col("node"), "left").select(
        "key", "id", F.coalesce("component", "id").alias("part"))
    mixed = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("key")
    apart = stored(placed.join(mixed, "key").groupBy("id", "part").agg(F.collect_set("key").alias("keys")), "apart")
    parts = groups.toDF("id", "part").unionByName(apart.select("id", "part")).distinct()

    rare = stored(rare_shingles(texts.join(apart.select("id"), "id", "left_semi"), words, percent), "rare-shingles")
    typical = rare.groupBy("shingle").agg(F.min(F.struct(F.col("alone") / F.col("size"), "id", "size", "reach")).alias("typical"))
    second = stored(
        rare.join(typical, "shingle").where("id <> typical.id AND size <= typical.reach AND typical.size <= reach")
        .select(F.least("id", "typical.id").alias("a"), F.greatest("id", "typical.id").alias("b")).distinct()
        .join(first, ["a", "b"], "left_anti"), "pairs")
    parts = merged(parts, similar_pairs(second, texts, outlines, words, percent))

    rare = rare.join(parts, "id")
    sizes = rare.groupBy("shingle", "part").agg(F.min("size").alias("least_size"), F.max("reach").alias("most_reach"))
    a, b = (rare.select("shingle", *(F.col(x).alias(f"{x}_{side}") for x in ("id", "part", "size", "reach"))) for side in "ab")
    across = (
        a.join(sizes, "shingle").where("part_a < part AND least_size <= reach_a AND size_a <= most_reach")
        .join(b.withColumnRenamed("part_b", "part"), ["shingle", "part"]).where("size_b <= reach_a AND size_a <= reach_b")
        .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()
        .join(first.unionByName(second), ["a", "b"], "left_anti")
    )
    met = across.join(apart.select(F.col("id").alias("a"), F.col("keys").alias("keys_a")), "a").join(
        apart.select(F.col("id").alias("b"), F.col("keys").alias("keys_b")), "b").where(F.arrays_overlap("keys_a", "keys_b"))
    third = stored(met.select("a", "b"), "pairs")
    return merged(parts, similar_pairs(third, texts, outlines, words, percent)).toDF("node", "component")
