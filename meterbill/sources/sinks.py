"""Writers of bill outputs: per-bill text files, archives and delivered objects."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbill.sources.files import filesystem as filesystem_of

BUNDLE_SCHEMA = "subscription_id string, bundle_name string, members array<string>, archive binary"
DELIVERY_SCHEMA = "kind string, subscription_id string, object_name string, size_bytes bigint"


def write_text_per_bill(lines: DataFrame, path: str) -> None:
    """Write one text file per bill from rows (subscription_id, line_no, line).

    All lines of a bill go to one task and are sorted there, so each bill folder
    ``bill=<id>`` holds exactly one file with its lines in order. The whole
    folder belongs to one run, so it is replaced as a whole (static overwrite).
    """
    (
        lines.repartition("subscription_id")
        .sortWithinPartitions("subscription_id", "line_no")
        .select(F.col("subscription_id").alias("bill"), "line")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("bill")
        .text(path)
    )


def write_single_text(lines: DataFrame, path: str) -> None:
    """Write rows (line_no, line) as one text file in line order. Overwrites."""
    lines.repartition(1).sortWithinPartitions("line_no").select("line").write.mode("overwrite").text(path)


def zip_members(members: list[tuple[str, str]], stamp: tuple[int, int, int]) -> bytes:
    """A zip archive of (name, text) members, written as :func:`bundle_bills` does."""
    archive = _Archive(stamp)
    for name, text in sorted(members):
        archive.start(name)
        archive.write(text.encode("utf-8"))
    return archive.finish()


class _Archive:
    """A zip archive built member by member in memory, with fixed timestamps and
    modes so the same content always gives the same bytes."""

    def __init__(self, stamp: tuple[int, int, int]):
        self.stamp = stamp
        self.buffer = io.BytesIO()
        self.zip = zipfile.ZipFile(self.buffer, "w", compression=zipfile.ZIP_DEFLATED)
        self.member = None
        self.names: list[str] = []

    def start(self, name: str) -> None:
        self.close_member()
        info = zipfile.ZipInfo(name, date_time=(*self.stamp, 0, 0, 0))
        info.compress_type = zipfile.ZIP_DEFLATED
        info.external_attr = 0o644 << 16
        self.member = self.zip.open(info, mode="w", force_zip64=True)
        self.names.append(name)

    def write(self, data: bytes) -> None:
        self.member.write(data)

    def close_member(self) -> None:
        if self.member is not None:
            self.member.close()
            self.member = None

    def finish(self) -> bytes:
        self.close_member()
        self.zip.close()
        return self.buffer.getvalue()


def bundle_bills(members: DataFrame, stamp: tuple[int, int, int], files_uri: str | None = None,
                 flush_bytes: int = 64 << 20) -> DataFrame:
    """Pack each bill's member files into one zip archive.

    ``members`` has rows (subscription_id, bundle_name, member, line_no, line);
    a member whose only line is NULL is an empty file. Rows are hash-partitioned
    by bill and sorted by bill, member and line inside each partition, then
    streamed batch by batch: every member is compressed as its lines arrive,
    so a task holds one bill's compressed archive, not its text. With
    ``files_uri`` the members are also written unpacked as
    ``<files_uri>/<subscription_id>/<file>`` while streaming (replacing earlier
    copies, so a retried task leaves the same files).
    """
    import numpy as np

    ordered = members.repartition("subscription_id").sortWithinPartitions("subscription_id", "member", "line_no")
    base = files_uri.rstrip("/") if files_uri is not None else None

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = filesystem_of(base) if base is not None else (None, None)
        done: list[tuple] = []
        done_bytes = 0
        bill = None  # [subscription_id, bundle_name, archive, open unpacked file]

        def close_file():
            if bill is not None and bill[3] is not None:
                bill[3].close()
                bill[3] = None

        for pdf in batches:
            subs = pdf["subscription_id"].to_numpy(dtype=object)
            names = pdf["member"].to_numpy(dtype=object)
            lines = pdf["line"].to_numpy(dtype=object)
            bundles = pdf["bundle_name"].to_numpy(dtype=object)
            if len(pdf) == 0:
                continue
            cut = np.flatnonzero((subs[1:] != subs[:-1]) | (names[1:] != names[:-1])) + 1
            for lo, hi in zip(np.concatenate([[0], cut]), np.concatenate([cut, [len(pdf)]])):
                sub, member = subs[lo], names[lo]
                if bill is None or bill[0] != sub:
                    if bill is not None:
                        close_file()
                        blob = bill[2].finish()
                        done.append((bill[0], bill[1], sorted(bill[2].names), blob))
                        done_bytes += len(blob)
                        if done_bytes >= flush_bytes:
                            yield pd.DataFrame(done, columns=["subscription_id", "bundle_name", "members", "archive"])
                            done, done_bytes = [], 0
                    bill = [sub, bundles[lo], _Archive(stamp), None]
                archive = bill[2]
                if not archive.names or archive.names[-1] != member:
                    archive.start(member)
                    if filesystem is not None:
                        close_file()
                        folder = f"{root}/{sub}"
                        filesystem.create_dir(folder, recursive=True)
                        bill[3] = filesystem.open_output_stream(f"{folder}/{member.rsplit('/', 1)[-1]}")
                data = "".join(t + "\n" for t in lines[lo:hi] if t is not None).encode("utf-8")
                if data:
                    archive.write(data)
                    if bill[3] is not None:
                        bill[3].write(data)
        if bill is not None:
            close_file()
            blob = bill[2].finish()
            done.append((bill[0], bill[1], sorted(bill[2].names), blob))
        if done:
            yield pd.DataFrame(done, columns=["subscription_id", "bundle_name", "members", "archive"])

    return ordered.select("subscription_id", "bundle_name", "member", "line_no", "line").mapInPandas(
        pack, BUNDLE_SCHEMA
    )


def write_bill_files(rows: DataFrame, target_uri: str) -> int:
    """Write rows (subscription_id, file, line_no, line) as one text file per bill
    and file name, ``<target>/<subscription_id>/<file>``, lines in order.

    Rows are hash-partitioned by bill and sorted inside each partition, then
    streamed to the files by executors (no file passes through the driver and a
    retried task rewrites the same files). Rows with a NULL line create the file
    without adding a line. Returns the number of files written.
    """
    import numpy as np

    base = target_uri.rstrip("/")
    ordered = rows.repartition("subscription_id").sortWithinPartitions("subscription_id", "file", "line_no")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = filesystem_of(base)
        current, out, written = None, None, 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            subs = pdf["subscription_id"].to_numpy(dtype=object)
            files = pdf["file"].to_numpy(dtype=object)
            lines = pdf["line"].to_numpy(dtype=object)
            cut = np.flatnonzero((subs[1:] != subs[:-1]) | (files[1:] != files[:-1])) + 1
            for lo, hi in zip(np.concatenate([[0], cut]), np.concatenate([cut, [len(pdf)]])):
                key = (subs[lo], files[lo])
                if key != current:
                    if out is not None:
                        out.close()
                    folder = f"{root}/{key[0]}"
                    filesystem.create_dir(folder, recursive=True)
                    out = filesystem.open_output_stream(f"{folder}/{key[1]}")
                    current, written = key, written + 1
                data = "".join(t + "\n" for t in lines[lo:hi] if t is not None).encode("utf-8")
                if data:
                    out.write(data)
        if out is not None:
            out.close()
        yield pd.DataFrame({"files": [written]})

    counts = ordered.select("subscription_id", "file", "line_no", "line").mapInPandas(write, "files long")
    return int(counts.agg(F.sum("files")).first()[0] or 0)


# Longest file-name component, in bytes, on local and HDFS file systems.
MAX_NAME_BYTES = 255


def object_file_name(name: str, suffix: str, filesystem_type: str) -> str:
    """``name + suffix``, shortened only where the file system cannot hold it.

    Object stores take the exact name. On local and HDFS file systems a name
    longer than one path component allows keeps its leading part and a hash of
    the whole name, so distinct names stay distinct.
    """
    full = name + suffix
    if filesystem_type not in ("local", "hdfs") or len(full.encode("utf-8")) <= MAX_NAME_BYTES:
        return full
    import hashlib

    tag = "~" + hashlib.sha1(full.encode("utf-8")).hexdigest()[:16]
    budget = MAX_NAME_BYTES - len(suffix.encode("utf-8")) - len(tag)
    head = name.encode("utf-8")[:budget].decode("utf-8", errors="ignore")
    return head + tag + suffix


def deliver_archives(bundles: DataFrame, target_uri: str) -> DataFrame:
    """Store every archive as ``<target>/<subscription_id>/<bundle_name>.zip``.

    Executors write the objects themselves (through ``pyarrow.fs``, which speaks
    to local, HDFS and object-store URIs), so no archive passes through the
    driver. Writing replaces an existing object, so a retried task or a second
    delivery leaves one copy.
    """
    base = target_uri.rstrip("/")

    def upload(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = filesystem_of(base)
        for pdf in batches:
            names, sizes = [], []
            for sub, name, blob in zip(pdf["subscription_id"], pdf["bundle_name"], pdf["archive"]):
                folder = f"{root}/{sub}"
                filesystem.create_dir(folder, recursive=True)
                file_name = object_file_name(name, ".zip", filesystem.type_name)
                path = f"{folder}/{file_name}"
                with filesystem.open_output_stream(path) as out:
                    out.write(bytes(blob))
                names.append(f"{base}/{sub}/{file_name}")
                sizes.append(filesystem.get_file_info(path).size)
            yield pd.DataFrame({
                "kind": "bundle", "subscription_id": pdf["subscription_id"],
                "object_name": names, "size_bytes": sizes,
            })

    return bundles.select("subscription_id", "bundle_name", "archive").mapInPandas(upload, DELIVERY_SCHEMA)


def deliver_single_text(lines: DataFrame, target_uri: str, object_name: str, run_tag: str) -> dict:
    """Write rows (line_no, line) as one object ``<target>/<object_name>``.

    Spark writes the single part file into a staging folder beside the target;
    the file is then renamed to its exact name (a metadata operation, so no
    content passes through the driver) and the staging folder, made by this
    call, is removed.
    """
    from pyarrow import fs

    base = target_uri.rstrip("/")
    staging = f"{base}/_staging-{run_tag}"
    write_single_text(lines, staging)
    filesystem, root = filesystem_of(base)
    stage_root = f"{root}/_staging-{run_tag}"
    parts = sorted(
        info.path for info in filesystem.get_file_info(fs.FileSelector(stage_root))
        if info.base_name.startswith("part-")
    )
    target = f"{root}/{object_name}"
    filesystem.move(parts[0], target)
    filesystem.delete_dir(stage_root)
    return {"object_name": f"{base}/{object_name}", "size_bytes": filesystem.get_file_info(target).size}
