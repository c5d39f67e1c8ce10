"""Exact Jaccard join of documents on their word n-grams, by a partitioned universe.

Two sets of Jaccard similarity ``t`` differ in at most ``(1 - t) / (1 + t)`` of
their summed sizes. If all possible shingles are dealt by hash into more segments
than that, some segment must hold the same shingles in both sets (or differ by
one, for segments indexed with their one-deletion neighbourhood). Documents are
therefore indexed by the contents of their segments, and documents that meet
there are compared exactly.

How many segments there are, and which get deletion neighbourhoods, depends on
the band of set sizes and minimises the expected number of index entries and of
chance meetings. A segment that is empty in both sets says nothing. Documents
in which more segments are empty than the surplus allows are dealt out again by
another hash, so that no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill.llm.similar import outline, similar_groups
from meterbill.llm.words import chunks, mix, shingle_sets
from meterbill.session import stored

BAND_RATIO = 1.5
# Times that a document with many empty segments is dealt out by another hash.
DEALS = 4


def bands(percent: int, size: int) -> list[tuple[int, int, int]]:
    """Bands (number, smallest member, largest size) in which a set of ``size`` is indexed.

    A pair meets in the band of its larger set, so a set is also indexed in the
    next band if a similar set may lie there.
    """
    low, number, found = 1, 0, []
    while low * percent <= size * 100:
        high = max(low, int(low * BAND_RATIO))
        if high >= size:
            found.append((number, -(-low * percent // 100), high))
        low, number = high + 1, number + 1
    return found


@lru_cache(maxsize=None)
def allocate(smallest: int, differences: int) -> tuple[int, int, int]:
    """Segments with deletions, exact segments, and surplus, at the least expected cost."""
    best = (float("inf"), 0, 0, 0)
    for surplus in {0, 1, 2, *(differences // part + 1 for part in (24, 12, 8, 6, 5, 4, 3))}:
        need = differences + 1 + surplus
        for deletions in range(min(need // 2, 8) + 1):
            exact = need - 2 * deletions
            each = smallest / (exact + deletions)
            empty = exact * exp(-each) + 2 * deletions * (1 + each) * exp(-each) if exact + deletions > 1 else 0.0
            entries = exact + deletions * (1 + each)
            # Chernoff's bound on more empty segments than the surplus allows, which costs another deal.
            over = surplus + 1
            again = exp(over - empty + over * log(empty / over)) if 0 < empty < over else float(empty > 0)
            deals = sum(again**k for k in range(DEALS))
            best = min(best, (entries * deals + 10 * empty * again ** (DEALS - 1), deletions, exact, surplus))
    return best[1:]


def index_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The keys under which a set of hashed shingles is indexed."""
    keys = []
    for band, smallest, largest in bands(percent, len(shingles)):
        deletions, exact, surplus = allocate(smallest, (100 - percent) * 2 * largest // (100 + percent))
        n = deletions + exact
        for deal in range(DEALS):
            salt = np.uint64((band * DEALS + deal + 1) * 0xD1342543DE82EF95 % (1 << 64))
            segment = (mix(shingles ^ salt) % np.uint64(n)).astype(np.int64)
            order = np.argsort(segment, kind="stable")
            counts = np.bincount(segment, minlength=n)
            filled = np.flatnonzero(counts)
            firsts = (np.cumsum(counts) - counts)[filled]
            values = mix(shingles + salt)
            sums = np.zeros(n, dtype=np.uint64)
            sums[filled] = np.add.reduceat(values[order], firsts)
            name = mix(np.arange(n, dtype=np.uint64) + salt)
            empty = int((counts[deletions:] == 0).sum() + 2 * (counts[:deletions] <= 1).sum()) if n > 1 else 0
            last = deal == DEALS - 1 and empty > surplus
            keys.append(mix(sums + name) if last else mix(sums[filled] + name[filled]))
            if deletions:
                inside = segment < deletions
                if not last:
                    inside &= counts[segment] > 1
                keys.append(mix(sums[segment[inside]] - values[inside] + name[segment[inside]]))
            if empty <= surplus:
                break
    return np.unique(np.concatenate(keys)) if keys else shingles[:0]


def similar_documents(documents: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``documents`` (doc_id, text).

    Words are compared without regard to the case of A-Z. Documents are linked if
    their sets of ``words``-word shingles have a Jaccard similarity of ``percent``
    or more; a document with fewer words is one shingle. The component's id is the
    smallest doc_id that links reach. A NULL or blank text has no shingles and no
    links. Repeated rows are returned each time; a NULL doc_id is its own component.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in chunks(batch.column(1)):
                sets = shingle_sets(data, offsets, words)
                content = [int(mix(mix(x).sum(dtype=np.uint64) + np.array([len(x)], np.uint64)).view(np.int64)[0]) for x in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[first:last], pa.array([len(x) for x in sets], pa.int64()), pa.array(content, pa.int64()),
                    pa.array([index_keys(x, percent).view(np.int64) for x in sets], pa.list_(pa.int64())),
                    pa.array([outline(x) for x in sets], pa.binary())], names=["doc_id", "n_shingles", "content", "keys", "outline"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    indexed = stored(texts.mapInArrow(index, "doc_id long, n_shingles long, content long, keys array<long>, outline binary"), "shingle-index")
    # Equal sets are one item, named by its smallest document.
    items = stored(indexed.where("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("item")), "items")
    keys = indexed.join(items, F.col("doc_id") == F.col("item"), "left_semi").select(
        F.explode("keys").alias("key"), F.col("doc_id").alias("id"))

    groups = similar_groups(keys, texts.toDF("id", "text"), indexed.select("doc_id", "n_shingles", "outline"), words, percent)
    named = items.join(groups, F.col("item") == F.col("node"), "left").select(
        F.col("content").alias("of_content"), F.coalesce("component", "item").alias("component_id"))
    return indexed.join(named, (F.col("content") == F.col("of_content")) & (F.col("n_shingles") > 0), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def keep_one_of_each_component(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate component.

    Five-word shingles and a similarity of 0.8 or more make near duplicates. Of rows
    with the same doc_id and text, one stays. Different texts under one doc_id all stay,
    and so do NULL and blank texts. An empty table gives an empty result.
    """
    copies = similar_documents(documents, words=5, percent=80).where("component_id <> doc_id").select("doc_id").distinct()
    left = documents.join(copies, "doc_id", "left_anti").select(documents.columns)
    # Few ids are repeated, so only their texts are compared.
    repeated = stored(documents.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select(F.col("doc_id").alias("of_id")), "repeated-ids")
    same = left["doc_id"].eqNullSafe(repeated["of_id"])
    return left.join(repeated, same, "left_anti").unionByName(left.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
