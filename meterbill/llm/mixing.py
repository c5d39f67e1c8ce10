"""Interleaving of sources so that every stretch of the result has the target weights.

Each source's documents form blocks of equal size, and time is counted in blocks of
the result. From its exact weight, the i-th block of a source has a release time, at
which its target reaches i blocks, and a deadline, at which it reaches the next one.
Serving the earliest deadline first among the released blocks keeps every source
within one block of its target at any time, from the first block to the last.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from fractions import Fraction
from math import lcm

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbill.llm.running import running_total
from meterbill.session import stored

BLOCK_CHARS = 50_000
# The driver schedules about this many blocks at most: beyond ten billion characters, blocks grow with the input.
SCHEDULED_BLOCKS = 200_000


def schedule(weights: Mapping[str, float], blocks: Mapping[str, int]) -> dict[str, list[int]]:
    """The slots of each source's blocks, by earliest deadline among the released ones.

    A source whose blocks are all served leaves its later slots to the others, which
    still wait for their release.
    """
    # Whole numbers in the same proportions make release times and deadlines exact.
    exact = {source: Fraction(weight) for source, weight in weights.items()}
    scale = lcm(*(weight.denominator for weight in exact.values()))
    shares = {source: int(weight * scale) for source, weight in exact.items()}
    whole = sum(shares.values())
    slots: dict[str, list[int]] = {source: [] for source in blocks}
    coming = [(0, source) for source in sorted(blocks) if blocks[source]]
    waiting: list[tuple[int, str]] = []
    slot = 0
    while coming or waiting:
        if not waiting:
            slot = max(slot, coming[0][0])
        while coming and coming[0][0] <= slot:
            source = heapq.heappop(coming)[1]
            heapq.heappush(waiting, (-(-(len(slots[source]) + 1) * whole // shares[source]), source))
        source = heapq.heappop(waiting)[1]
        slots[source].append(slot)
        slot += 1
        served = len(slots[source])
        if served < blocks[source]:
            heapq.heappush(coming, (served * whole // shares[source], source))
    return slots


def mix_sources(documents: DataFrame, weights: Mapping[str, float], block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Give each row of ``documents`` (doc_id, source, text) its place in the mix.

    Returns doc_id, source, block, slot and place (the order within the slot);
    sorting by slot and place gives the mix. Weights hold for characters, as long as
    every source still has documents; the rest of the others follows at their own
    pace, and nothing is dropped or repeated. A NULL source is named '', and one
    without a positive weight is an error. A NULL text has no characters. ``weights`` has one
    entry per source and is held by the driver. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    rows = stored(documents.select("doc_id", F.coalesce("source", F.lit("")).alias("source"),
                                   F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("size")), "sizes")
    sizes = {row["source"]: row["size"] for row in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    unknown = sorted(source for source in sizes if not weights.get(source, 0) > 0)
    if unknown:
        raise ValueError(f"no positive weight for the sources {unknown[:10]}")
    block_chars = max(block_chars, sum(sizes.values()) // SCHEDULED_BLOCKS)
    # A source's last rows may be empty texts, which start where its characters end.
    slots = schedule(weights, {source: size // block_chars + 1 for source, size in sizes.items()})
    plan = spark.createDataFrame(list(slots.items()), "of_source string, slots array<long>").select(
        "of_source", F.posexplode("slots").alias("of_block", "slot"))
    blocks = running_total(rows, "source", ["doc_id", "size"], F.col("size"), "place").withColumn(
        "block", F.expr(f"place div {block_chars}"))
    return blocks.join(F.broadcast(plan), (F.col("source") == F.col("of_source")) & (F.col("block") == F.col("of_block"))).select(
        "doc_id", "source", "block", "slot", "place")


def damped_weights(documents: DataFrame, power: float = 0.5) -> dict[str, float]:
    """Target weights that grow with a power of each source's characters, so that small sources count for more."""
    sizes = documents.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(F.sum(F.length("text")).alias("size"))
    return {row["source"]: max(1.0, float(row["size"] or 0)) ** power for row in sizes.collect()}


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in a mix with damped weights."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mix_sources(documents, damped_weights(documents))


def in_mixed_order(spark: SparkSession, documents: DataFrame, tables_dir: str, order: str | None = None) -> DataFrame:
    """All documents, in the order of the mix, with their columns as they were.

    ``order`` names a further column for each row's slot in the mix. Later steps need it to
    follow the mix, since a stored table is not read back in the order of its rows.
    Repeated rows, NULL ids and empty texts stay; an empty table gives an empty result.
    """
    # Ids may be repeated: rows are told apart by all that they hold, and equal ones by a number.
    row = F.xxhash64("doc_id", "source", "text").alias("row")
    numbered = documents.select(F.struct("*").alias("document"), row).withColumn(
        "copy", F.row_number().over(Window.partitionBy("row").orderBy("row")))
    places = mix_sources(documents.select(row.alias("doc_id"), "source", "text"), damped_weights(documents)).select(
        F.col("doc_id").alias("row"), "slot", "place",
        F.row_number().over(Window.partitionBy("doc_id").orderBy("slot", "place")).alias("copy"))
    slot = [] if order is None else [F.col("slot").alias(order)]
    return numbered.join(places, ["row", "copy"]).orderBy("slot", "place", "document.doc_id").select("document.*", *slot)
