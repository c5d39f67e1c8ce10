"""Stored tables that change from one complete version to the next.

Data files are never changed once written. A version is a small list of the folders
that belong to it, and it appears under its final name only after all its data is
complete. Readers take the newest list, so they see either the old or the new table,
also after a writer was stopped at any step. One writer at a time may change a table.
Folders of earlier versions stay for readers that are still at work, until the
storage's own retention rule removes them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterbill.sources.files import filesystem


class VersionedTable:
    """A table of named parts, each replaced as a whole."""

    def __init__(self, spark: SparkSession, path: str, ddl: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), StructType.fromDDL(ddl)

    def current(self) -> dict:
        """The newest version: its number, its parts' folders and row numbers, and the writers' marks."""
        from pyarrow import fs

        store, root = filesystem(f"{self.path}/versions")
        listed = store.get_file_info(fs.FileSelector(root, allow_not_found=True))
        versions = sorted(f.path for f in listed if f.base_name.endswith(".json"))
        if not versions:
            return {"number": 0, "parts": {}, "marks": {}}
        with store.open_input_stream(versions[-1]) as file:
            return json.loads(file.read())

    def commit(self, parts: dict, marks: dict, after: int) -> None:
        """Make a new version, the one after number ``after``, visible to readers."""
        store, root = filesystem(f"{self.path}/versions")
        store.create_dir(root, recursive=True)
        waiting = f"{root}/{uuid.uuid4().hex}.tmp"
        with store.open_output_stream(waiting) as file:
            file.write(json.dumps({"number": after + 1, "parts": parts, "marks": marks}).encode())
        store.move(waiting, f"{root}/{after + 1:012}.json")

    def write(self, rows: DataFrame) -> dict:
        """Store rows in a folder of their own, which no version has yet."""
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        rows.select(self.schema.names).write.option("compression", "zstd").parquet(folder)
        return {"path": folder, "rows": self.spark.read.schema(self.schema).parquet(folder).count()}

    def load(self, parts: list[dict]) -> DataFrame:
        folders = [p["path"] for p in parts if p["rows"]]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def read(self, part: str | None = None) -> DataFrame:
        """The whole table, or one part; a part that was never written is empty."""
        return self.load([value for name, value in self.current()["parts"].items() if part in (None, name)])

    def replace(self, part: str, rows: DataFrame) -> None:
        """Replace one part, also by nothing; the others stay as they are."""
        now = self.current()
        self.commit(now["parts"] | {part: self.write(rows)}, now["marks"], now["number"])


class LatestRows(VersionedTable):
    """A table that keeps the latest row of every key while batches arrive.

    A row is later than another if its ``order`` columns are greater; NULL is least. Each
    batch is stored as it came, as a run of level 0, and readers take the latest row of
    every key from all runs. ``RUNS`` runs of one level are merged into one of the next,
    so readers combine few runs and a row is rewritten only once for every ``RUNS``-fold
    growth of the table. Old and new rows of a key needn't agree in any other column.
    """

    RUNS = 16

    def __init__(self, spark: SparkSession, path: str, ddl: str, key: str, order: list[str]):
        super().__init__(spark, path, ddl)
        self.key, self.order = key, order

    def latest(self, rows: DataFrame) -> DataFrame:
        whole = F.struct(*self.order, *(c for c in self.schema.names if c not in self.order))
        # Dealt out by key first, rows are sorted once, after the shuffle.
        return rows.repartition(self.key).groupBy(self.key).agg(F.max(whole).alias("_row")).select("_row.*").select(self.schema.names)

    def read(self, part: str | None = None) -> DataFrame:
        return self.latest(self.load(list(self.current()["parts"].values())))

    def merge(self, rows: DataFrame, writer: str, batch: int | str) -> None:
        """Take in a batch. Batches of one ``writer`` come in rising order; one that was taken in before is skipped."""
        now = self.current()
        if writer in now["marks"] and now["marks"][writer] >= batch:
            return
        runs = [*now["parts"].values(), self.write(rows) | {"level": 0}]
        level = 0
        while len(same := [r for r in runs if r.get("level", 0) == level]) >= self.RUNS:
            level += 1
            runs = [r for r in runs if r not in same] + [self.write(self.latest(self.load(same))) | {"level": level}]
        self.commit({str(i): run for i, run in enumerate(runs)}, now["marks"] | {writer: batch}, now["number"])


def merge_in_order(table: LatestRows, rows: DataFrame, batch: Column, at_once: int, writer: str) -> None:
    """Take ``rows`` into ``table`` in batches named by the text column ``batch``, ``at_once`` of them in one step.

    Batches up to the last one that ``writer`` brought in before are left out.
    """
    names = sorted(r.name for r in rows.select(batch.alias("name")).distinct().collect() if r.name is not None)
    pending = [name for name in names if name > table.current()["marks"].get(writer, "")]
    for i in range(0, len(pending), at_once):
        step = pending[i : i + at_once]
        table.merge(rows.where(batch.between(step[0], step[-1])), writer, step[-1])
