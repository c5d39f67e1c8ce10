"""Token files compressed by a range asymmetric numeral system (rANS).

A file holds documents' token ids in ascending doc_id order:

* ``TANS``;
* blocks of whole documents, each with many interleaved rANS states, so that NumPy
  codes a whole row of ids at a time;
* a footer with the frequency table shared by all blocks and a checkpoint for each:
  its position, its documents' ids and lengths, and a checksum of its bytes and token ids;
* the footer's length and checksum.

Any block can be decoded on its own, and files are independent of each other.
"""

from __future__ import annotations

import io
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill.llm.tokens import default_tokenizer, encoder
from meterbill.session import scratch_path, stored
from meterbill.sources.files import filesystem

MAGIC = b"TANS"
LANES = 4096
BLOCK_IDS = 1 << 20
FILE_IDS = 1 << 23
# Frequencies add up to 2 ** SCALE.
SCALE = 20
_LOW = np.uint64(1 << 31)
NO_ID = -(1 << 63)


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their frequencies, scaled to 2 ** SCALE with one at least."""
    symbols, counts = np.unique(ids, return_counts=True)
    if len(symbols) > 1 << SCALE:
        raise ValueError("more distinct ids than the frequency table can hold")
    scaled = np.maximum(1, counts * (1 << SCALE) // max(1, counts.sum()))
    excess = int(scaled.sum()) - (1 << SCALE)
    for i in np.argsort(-scaled, kind="stable"):
        change = min(excess, int(scaled[i]) - 1)
        scaled[i] -= change
        excess -= change
        if not excess:
            break
    return symbols.astype(np.uint32), scaled.astype(np.uint64)


def encode(symbols: np.ndarray, scaled: np.ndarray) -> bytes:
    """Code a row of symbol numbers; the final states come first, then the words in reading order."""
    starts = np.cumsum(scaled) - scaled
    state, words = np.full(LANES, _LOW, dtype=np.uint64), []
    for first in range((len(symbols) - 1) // LANES * LANES, -1, -LANES):
        row = symbols[first : first + LANES]
        x, f = state[: len(row)], scaled[row]
        full = x >= f << np.uint64(63 - SCALE)
        words.append(x[full].astype("<u4"))
        x = np.where(full, x >> np.uint64(32), x)
        whole = x // f
        state[: len(row)] = (whole << np.uint64(SCALE)) + (x - whole * f) + starts[row]
    return state.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))


def decode(data: bytes, n: int, scaled: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    """``n`` symbol numbers; ``lookup`` has the symbol of every number below 2 ** SCALE."""
    starts = np.cumsum(scaled) - scaled
    state = np.frombuffer(data, "<u8", LANES).copy()
    words, at, out = np.frombuffer(data, "<u4", offset=8 * LANES).astype(np.uint64), 0, np.empty(n, dtype=np.int64)
    for first in range(0, n, LANES):
        x = state[: min(LANES, n - first)]
        slot = x & np.uint64((1 << SCALE) - 1)
        row = lookup[slot]
        x = scaled[row] * (x >> np.uint64(SCALE)) + slot - starts[row]
        short = np.flatnonzero(x < _LOW)
        x[short] = x[short] << np.uint64(32) | words[at : at + len(short)]
        at += len(short)
        state[: len(x)], out[first : first + len(x)] = x, row
    return out


def file_bytes(doc_ids: list[int], documents: list[bytes]) -> bytes:
    """One file with the given documents' little-endian 32-bit ids."""
    ids = np.frombuffer(b"".join(documents), "<u4")
    names, scaled = frequencies(ids)
    number = np.zeros(int(names[-1]) + 1 if len(names) else 0, dtype=np.int64)
    number[names] = np.arange(len(names))
    sizes = np.array([len(x) // 4 for x in documents], dtype=np.int64)
    out, checkpoints, first, start = io.BytesIO(), [], 0, 0
    out.write(MAGIC)
    ends = np.cumsum(sizes)
    while first < len(documents):
        last = max(first + 1, int(np.searchsorted(ends, start + BLOCK_IDS, side="right")))
        block = ids[start : ends[last - 1]]
        data = encode(number[block], scaled)
        checkpoints.append((out.tell(), len(data), zlib.crc32(block, zlib.crc32(data)), first, last))
        out.write(data)
        first, start = last, int(ends[last - 1])
    arrays = (names.astype("<u4"), scaled.astype("<u4"), np.array(doc_ids, "<i8"), sizes.astype("<i8"),
              np.array(checkpoints, "<i8").reshape(-1))
    footer = b"".join(struct.pack("<Q", x.nbytes) + x.tobytes() for x in arrays)
    packed = zlib.compress(footer)
    return out.getvalue() + packed + struct.pack("<QI", len(packed), zlib.crc32(packed))


def read_file(data: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Each document's doc_id and ids, with all checksums verified."""
    size, checksum = struct.unpack("<QI", data[-12:])
    packed = data[-12 - size : -12]
    if data[:4] != MAGIC or zlib.crc32(packed) != checksum:
        raise ValueError("not a token file, or its footer is damaged")
    footer, arrays, at = zlib.decompress(packed), [], 0
    for kind in ("<u4", "<u4", "<i8", "<i8", "<i8"):
        n = struct.unpack_from("<Q", footer, at)[0]
        arrays.append(np.frombuffer(footer, kind, n // np.dtype(kind).itemsize, at + 8))
        at += 8 + n
    names, scaled, doc_ids, sizes, checkpoints = arrays
    scaled = scaled.astype(np.uint64)
    lookup = np.repeat(np.arange(len(names)), scaled.astype(np.int64))
    for position, length, expected, first, last in checkpoints.reshape(-1, 5).tolist():
        block = data[position : position + length]
        ids = names[decode(block, int(sizes[first:last].sum()), scaled, lookup)]
        if zlib.crc32(ids, zlib.crc32(block)) != expected:
            raise ValueError(f"the block at byte {position} is damaged")
        yield from zip(doc_ids[first:last].tolist(), np.split(ids, np.cumsum(sizes[first:last])[:-1]), strict=True)


def write_tokens(documents: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Tokenize ``documents`` (doc_id, text) into files under ``folder``, ascending in doc_id.

    Returns each file's name, first doc_id and number of ids. Every attempt of a task writes
    files of its own, and only those of successful attempts are returned. A NULL text
    is empty: its only id is the end. Rows with a NULL doc_id come first.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = filesystem(folder)
        store.create_dir(root, recursive=True)
        doc_ids, texts, size = [], [], 0

        def flush() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.tans"
            with store.open_output_stream(f"{root}/{name}") as file:
                file.write(file_bytes(doc_ids, texts))
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([doc_ids[0]]), pa.array([size])], names=["file", "first_id", "n_ids"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder(tokenizer).encode(text.as_py())
                doc_ids.append(NO_ID if doc_id is None else doc_id)
                texts.append(ids)
                size += len(ids) // 4
                if size >= FILE_IDS:
                    yield flush()
                    doc_ids, texts, size = [], [], 0
        if doc_ids:
            yield flush()

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, "file string, first_id long, n_ids long"), "token-files")


def read_tokens(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document in ``files``, as returned by write_tokens."""
    starts, total = [], 0
    for row in files.orderBy("first_id", "n_ids", "file").collect():
        starts.append((row["file"], total))
        total += row["n_ids"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = filesystem(folder)
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows = []
                with store.open_input_file(f"{root}/{name}") as file:
                    data = file.read()
                for doc_id, ids in read_file(data):
                    rows.append((None if doc_id == NO_ID else doc_id, start, len(ids), zlib.crc32(ids.astype("<u4"))))
                    start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                                                 names=["doc_id", "start", "n_tokens", "ids_crc32"])

    listed = spark.createDataFrame(starts, "file string, start long").repartition(max(1, len(starts)))
    return listed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids and read the files back."""
    folder = scratch_path(spark, "tokens")
    files = write_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder, default_tokenizer())
    return read_tokens(spark, files, folder)
