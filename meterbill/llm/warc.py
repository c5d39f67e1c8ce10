"""WARC archives compressed with Zstandard: one frame per record, with a shared dictionary.

The file starts with the dictionary in a skippable frame, as the WARC-Zstandard
format lays down, and every record follows as a frame of its own, so a reader can
start at any record and a damaged one spoils no other. Payloads stored before are
written as ``revisit`` records without a body.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill.session import scratch_path, stored
from meterbill.sources.files import filesystem

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 16 << 10
SAMPLES = 200
# Records may be shorter than any useful reference to them.
LEAST_SHARED_BYTES = 100
_DATE = "1970-01-01T00:00:00Z"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

RECORD_SCHEMA = ("page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
                 "record_type string, refers_to long")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; with ``refers_to``, a revisit without a body."""
    body = b"" if refers_to is not None else _HTTP + payload
    name = "" if page_id is None else page_id
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{name}>"),
        ("WARC-Date", _DATE),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Payload-Length", len(payload)),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(body)),
    ]
    if url is not None:
        fields.insert(2, ("WARC-Target-URI", "".join(url.splitlines())))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[int | None, str | None, bytes | None, int, str, str, int | None]:
    """Read a record back and check its version, lengths and digest."""
    head, mark, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if version != "WARC/1.1" or not mark:
        raise ValueError(f"not a WARC 1.1 record: {data[:40]!r}")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields['WARC-Record-ID']}: Content-Length is {length}, the record holds {len(rest) - 4}")
    number = lambda name: int(fields[name][len("<urn:page:"):-1] or -1) if name in fields else None
    own = fields["WARC-Record-ID"]
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha256:"), int(fields["WARC-Payload-Length"])
    payload = None
    if fields["WARC-Type"] == "response":
        payload = rest[:length].partition(b"\r\n\r\n")[2]
        if len(payload) != size or hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"{own}: the payload doesn't match its length or digest")
    page_id = None if own == "<urn:page:>" else number("WARC-Record-ID")
    return page_id, fields.get("WARC-Target-URI"), payload, size, digest, fields["WARC-Type"], number("WARC-Refers-To")


def train(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for records like ``samples``; None if they are too few or too alike."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except (zstandard.ZstdError, ValueError):
        return None


class ArchiveReader:
    """The records of one archive, as bytes, read frame by frame."""

    def __init__(self, file, read_bytes: int = 1 << 20):
        self.file, self.read_bytes, self.rest = file, read_bytes, b""
        self.rest = file.read(8)
        dictionary = None
        if len(self.rest) == 8 and struct.unpack("<I", self.rest[:4])[0] == DICTIONARY_FRAME:
            dictionary = zstandard.ZstdCompressionDict(file.read(struct.unpack("<I", self.rest[4:])[0]))
            self.rest = b""
        self.decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)

    def __iter__(self) -> Iterator[bytes]:
        data = self.rest or self.file.read(self.read_bytes)
        while data:
            frame, parts = self.decompressor.decompressobj(), []
            while not frame.eof:
                if not data:
                    raise ValueError("the archive ends within a record")
                parts.append(frame.decompress(data))
                data = frame.unused_data if frame.eof else self.file.read(self.read_bytes)
            yield b"".join(parts)
            data = data or self.file.read(self.read_bytes)


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write one archive per partition of ``records`` and return their paths and record counts.

    ``records`` has page_id, url, payload, payload_digest and refers_to. Each
    attempt of a task writes a file of its own, and only those of successful
    attempts are returned.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output = compressor = None
        files, root = filesystem(folder)
        path, n = f"{root}/{uuid.uuid4().hex}.warc.zst", 0
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns), strict=True)
            lines = (record(i, url, payload, digest, to) for i, url, payload, digest, to in rows)
            if output is None and batch.num_rows:
                files.create_dir(root, recursive=True)
                output, first = files.open_output_stream(path), list(islice(lines, SAMPLES))
                dictionary = train(first)
                if dictionary:
                    known = dictionary.as_bytes()
                    output.write(struct.pack("<II", DICTIONARY_FRAME, len(known)) + known)
                compressor = zstandard.ZstdCompressor(dict_data=dictionary)
                for x in first:
                    output.write(compressor.compress(x))
                n += len(first)
            for x in lines:
                output.write(compressor.compress(x))
                n += 1
        if output is not None:
            output.close()
            yield pa.RecordBatch.from_arrays([pa.array([path.rsplit("/", 1)[1]]), pa.array([n])], names=["file", "n_records"])

    columns = records.select("page_id", "url", "payload", "payload_digest", "refers_to")
    return stored(columns.mapInArrow(write, "file string, n_records long"), "archives")


def read_archives(files: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the archives named in ``files`` (file, n_records), checked while reading."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = filesystem(folder)
        kinds = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

        for wanted in batches:
            for name, expected in zip(*(c.to_pylist() for c in wanted.columns), strict=True):
                rows, size, n = [], 0, 0
                with store.open_input_stream(f"{root}/{name}") as file:
                    for data in ArchiveReader(file):
                        row = parse_record(data)
                        rows.append(row if payloads else (*row[:2], None, *row[3:]))
                        size, n = size + len(data), n + 1
                        if size > 8 << 20:
                            yield batch(rows)
                            rows, size = [], 0
                if rows:
                    yield batch(rows)
                if n != expected:
                    raise ValueError(f"{name} holds {n} records instead of {expected}")

    return files.select("file", "n_records").repartition(max(1, files.count())).mapInArrow(read, RECORD_SCHEMA)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) as a record, equal payloads only once.

    Of equal payloads of at least ``LEAST_SHARED_BYTES``, the one with the
    smallest page_id is stored and the others revisit it. A NULL page is an empty
    payload. Repeated rows are each written; rows with the smallest page_id are all
    stored. Returns the archives' files and record counts.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("payload_digest", F.sha2("payload", 256))
    first = (
        rows.where(F.octet_length("payload") >= LEAST_SHARED_BYTES)
        .groupBy(F.col("payload_digest").alias("digest")).agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1 AND first_id IS NOT NULL").drop("n")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    return write_archives(
        rows.join(first, F.col("payload_digest") == F.col("digest"), "left").withColumn("refers_to", refers_to), folder)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and return what each record says."""
    folder = scratch_path(spark, "warc")
    files = archive_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return read_archives(files, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
