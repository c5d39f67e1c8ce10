"""Packing of documents into as few fixed-length training sequences as possible.

Only lengths matter for packing, and there are no more of them than a sequence has
tokens. The number of pieces of each length is therefore counted on the cluster,
the plan is made from that small table by bin completion, and every piece finds
its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill.llm.running import running_total
from meterbill.llm.tokens import default_tokenizer, encoder
from meterbill.session import stored

CAPACITY = 2048
# Work bounds of the search; beyond them, the best plan so far stands.
FILLINGS, STEPS, TRIES = 3, 400, 12
# Sequences that are planned together when they have to follow an order.
STRETCH = 300

Plan = list[tuple[tuple[int, ...], int]]


def fillings(room: int, counts: dict[int, int], lengths: list[int]) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room``, least waste first.

    ``lengths`` are those in stock, descending. A filling to which another piece
    could be added, or whose piece could be replaced by a longer one, is dominated:
    taking the longest fitting piece first avoids most of them.
    """
    found: list[tuple[int, tuple[int, ...]]] = []
    steps = STEPS

    def first_fit(left: int, low: int) -> int:
        high = len(lengths)
        while low < high:
            middle = (low + high) // 2
            low, high = (middle + 1, high) if lengths[middle] > left else (low, middle)
        return low

    # A sequence may hold as many pieces as tokens, so the way down is a list, not nested calls:
    # per piece chosen, the room left, the next length to try and whether any fitted.
    chosen: list[int] = []
    path = [(room, first_fit(room, 0), False)]
    while path:
        left, i, fitted = path.pop()
        while i < len(lengths) and chosen.count(lengths[i]) >= counts[lengths[i]]:
            i += 1
        if i < len(lengths):
            steps -= 1
            chosen.append(lengths[i])
            path += [(left, i, True), (left - lengths[i], first_fit(left - lengths[i], i), False)]
            continue
        if not fitted:
            found.append((left, tuple(chosen)))
            found.sort()
            del found[FILLINGS:]
            if left == 0:
                break
        if path:
            if steps <= 0:
                break
            before, i, _ = path.pop()
            rest = before - chosen.pop()
            hopeless = found and rest > found[0][0] and rest < lengths[-1]
            path.append((before, len(lengths) if hopeless else i + 1, True))

    return [chosen for _, chosen in found] or [()]


def complete_bins(stock: dict[int, int], capacity: int, turns: dict[int, int], allowed: float) -> tuple[Plan, int] | None:
    """Fill sequences around the longest piece left, as often as the stock allows.

    ``turns`` says at which step to take another than the best filling. Returns
    None as soon as the waste exceeds ``allowed``.
    """
    counts = dict(stock)
    lengths = sorted(counts, reverse=True)
    plan: Plan = []
    waste = step = 0
    while lengths:
        longest = lengths[0]
        counts[longest] -= 1
        ways = fillings(capacity - longest, counts, lengths)
        counts[longest] += 1
        bin_ = (longest, *ways[min(turns.get(step, 0), len(ways) - 1)])
        times = min(counts[x] // bin_.count(x) for x in set(bin_))
        for x in bin_:
            counts[x] -= times
        plan.append((bin_, times))
        lengths = [x for x in lengths if counts[x]] if any(not counts[x] for x in set(bin_)) else lengths
        waste += times * (capacity - sum(bin_))
        step += 1
        if waste > allowed + capacity - 1:
            return None
    return plan, sum(times for _, times in plan)


def plan_sequences(stock: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Which lengths to put together, and how often; ``stock`` counts pieces by length."""
    total = sum(length * n for length, n in stock.items())
    least = -(-total // capacity)
    best = complete_bins(stock, capacity, {}, float("inf"))
    for turn in range(TRIES):
        if best[1] == least:
            break
        other = complete_bins(stock, capacity, {turn // (FILLINGS - 1): 1 + turn % (FILLINGS - 1)}, (best[1] - 1) * capacity - total)
        if other and other[1] < best[1]:
            best = other
    return best[0]


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, order: str | None = None) -> DataFrame:
    """Pieces of the documents' ids: doc_id, piece, start, length, ids_crc32, and the documents' number ``order`` if named."""
    order = [] if order is None else [order]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, *place in zip(batch.column(0).to_pylist(), batch.column(1), *(c.to_pylist() for c in batch.columns[2:]), strict=True):
                ids = memoryview(encoder(tokenizer).encode(text.as_py()))
                n, start, piece = len(ids) // 4, 0, 0
                while start < n:
                    length = (n - start) % capacity or capacity
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), *place))
                    start, piece = start + length, piece + 1
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), *(pa.int64() for _ in order)]
            columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32", *order])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *(F.col(c).cast("long") for c in order)).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + "".join(f", `{c}` long" for c in order))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every row of ``pieces`` (doc_id, piece, start, length, ...) a sequence_id and an offset in it.

    Lengths go from 1 to ``capacity``. Repeated rows are packed each time; an empty
    table gives an empty result.
    """
    pieces = stored(pieces, "pieces")
    stock = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    used = dict.fromkeys(stock, 0)
    slots, sequence = [], 0
    for lengths, times in plan_sequences(stock, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        # Pieces of one length take consecutive ranks, and so do the sequences of one filling.
        sequence += times
    slots = np.array(sorted(slots), dtype=np.int64).reshape(-1, 4)
    by_rank = slots[:, 0] << np.int64(48) | slots[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(by_rank, batch.column("length").to_numpy() << np.int64(48) | rank, side="right") - 1
            columns = [c for name, c in zip(batch.schema.names, batch.columns, strict=True) if name != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(slots[at, 2] + rank - slots[at, 1]), pa.array(slots[at, 3])],
                names=[*(x for x in batch.schema.names if x != "rank"), "sequence_id", "offset"])

    ranked = running_total(pieces, "length", ["doc_id", "piece", "start"], F.lit(1), "rank")
    ranked = ranked.withColumn("rank", F.col("rank").cast("long"))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return ranked.select(*pieces.columns, "rank").mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_in_order(pieces: DataFrame, order: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack pieces like ``pack``, but into sequences whose ids follow the pieces' number ``order``.

    Pieces with neighbouring numbers form stretches of about ``STRETCH`` sequences, each
    packed on its own, so a sequence never holds pieces from far apart, at the price of
    about one more sequence per stretch. Within it, sequences go by their pieces' mean number.
    """

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in (order, "doc_id", "piece", "start")])
        lengths, numbers = table.column("length").to_numpy(), table.column(order).to_numpy()
        waiting = {length: iter(np.flatnonzero(lengths == length)) for length in np.unique(lengths).tolist()}
        stock = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)), strict=True))
        sequences = [[next(waiting[length]) for length in filling] for filling, times in plan_sequences(stock, capacity) for _ in range(times)]
        sequences.sort(key=lambda rows: np.average(numbers[rows], weights=lengths[rows]))
        ids, offsets = np.empty((2, len(lengths)), dtype=np.int64)
        for i, rows in enumerate(sequences):
            ids[rows] = i
            offsets[rows] = np.cumsum(lengths[rows]) - lengths[rows]
        ids += table.column("stretch").to_numpy() << np.int64(32)
        return table.drop_columns([order, "stretch"]).append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets))

    pieces = stored(pieces, "pieces")
    # One row per number is few: only these sums are added up in one task.
    stretches = pieces.groupBy(F.col(order).alias("_number")).agg(F.sum("length").alias("_tokens")).select(
        "_number", F.expr(f"coalesce(sum(_tokens) OVER (ORDER BY _number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) div {STRETCH * capacity}").alias("stretch"))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes if name != order)
    return pieces.join(stretches, F.col(order) == F.col("_number")).drop("_number").groupBy("stretch").applyInArrow(
        fill, f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's pieces in training sequences."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack(token_pieces(documents, default_tokenizer()))


def pack_stage(spark: SparkSession, documents: DataFrame, tables_dir: str, order: str | None = None) -> DataFrame:
    """Pack the documents of a pipeline, into sequences that follow their number ``order`` if it is named."""
    pieces = token_pieces(documents, default_tokenizer(), order=order)
    return pack(pieces) if order is None else pack_in_order(pieces, order)
