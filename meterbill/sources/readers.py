"""Reading delivered files back, line by line, on the executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbill.sources.files import filesystem

LINE_SCHEMA = "object_name string, member string, line_no bigint, line string"
ROWS_AT_ONCE = 20_000


def records(text: Iterator[str]) -> Iterator[str]:
    """The records of a CSV text whose physical lines are given; a line break inside quotes doesn't end one."""
    parts: list[str] = []
    quotes = 0
    for line in text:
        parts.append(line)
        quotes += line.count('"')
        if quotes % 2 == 0:
            yield "".join(parts).removesuffix("\n")
            parts, quotes = [], 0
    if parts:
        raise ValueError("a quoted field is not closed")


def file_lines(name: str) -> Iterator[tuple[str | None, int, str]]:
    """Member, line number from 1 and line of a text file, or of every file in a zip archive.

    An archive that is damaged or missing fails here, which fails the whole job.
    """

    def numbered(member: str | None, stream, path: str) -> Iterator[tuple[str | None, int, str]]:
        lines = io.TextIOWrapper(stream, encoding="utf-8", newline="\n")
        whole = records(lines) if path.endswith(".csv") else (line.removesuffix("\n") for line in lines)
        yield from ((member, i, line) for i, line in enumerate(whole, 1))

    store, path = filesystem(name)
    with store.open_input_file(path) as file:
        if not path.endswith(".zip"):
            yield from numbered(None, file, path)
            return
        with zipfile.ZipFile(file) as archive:
            for member in archive.namelist():
                with archive.open(member) as stream:
                    yield from numbered(member, stream, member)


def read_lines(objects: DataFrame) -> DataFrame:
    """All lines of the files named in ``object_name``, as object_name, member, line_no and line.

    Files are streamed, so a task holds a few thousand lines, whatever their size.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for batch in batches:
            for name in batch["object_name"]:
                for line in file_lines(name):
                    rows.append((name, *line))
                    if len(rows) == ROWS_AT_ONCE:
                        yield pd.DataFrame(rows, columns=["object_name", "member", "line_no", "line"])
                        rows = []
        yield pd.DataFrame(rows, columns=["object_name", "member", "line_no", "line"])

    return objects.select("object_name").repartition("object_name").mapInPandas(read, LINE_SCHEMA)


def split_records(lines: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """The ';'-separated fields of the CSV records in ``line`` as text columns, beside the columns ``keep``."""
    import csv

    @F.udf("array<string>", useArrow=True)
    def fields(line: str) -> list[str]:
        csv.field_size_limit(1 << 30)
        return next(csv.reader(io.StringIO(line, newline=""), delimiter=";", strict=True))

    split = lines.select(*keep, fields("line").alias("fields"))
    return split.select(*keep, *(F.col("fields")[i].alias(name) for i, name in enumerate(columns)))
