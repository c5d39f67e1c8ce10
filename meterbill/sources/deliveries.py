"""Delivered months: which objects customers find, and how a new delivery replaces them.

A delivery first puts all its objects into a folder of its own. Only when the last one is
complete are they moved to their names, and then a list of the month's objects replaces
the previous list. If anything fails before that, customers keep what they had. Archives
that the new delivery no longer has are retired: those made by the same application are
deleted, others leave the list and stay until the storage's own retention rule removes
them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill.session import stored
from meterbill.sources.files import filesystem
from meterbill.sources.sinks import deliver_archives, deliver_single_text
from meterbill.sources.versions import VersionedTable

OBJECT_DDL = "kind string, subscription_id string, object_name string, size_bytes bigint"


def for_each_row(rows: DataFrame, work: Callable[[object, tuple], None]) -> None:
    """Do ``work`` on the executors with the file system and every row; it must bear being repeated."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                work(filesystem(row[0])[0], row)
            yield pd.DataFrame({"done": [len(batch)]})

    rows.mapInPandas(run, "done long").agg(F.sum("done")).collect()


def move(store, row: tuple) -> None:
    """Move a file to its final name, unless an earlier attempt has done so."""
    from pyarrow import fs

    source, target = (filesystem(name)[1] for name in row[:2])
    if store.get_file_info(source).type == fs.FileType.NotFound and store.get_file_info(target).type == fs.FileType.File:
        return
    store.create_dir(target.rpartition("/")[0], recursive=True)
    store.move(source, target)


def remove(store, row: tuple) -> None:
    from pyarrow import fs

    path = filesystem(row[0])[1]
    if store.get_file_info(path).type == fs.FileType.File:
        store.delete_file(path)


class Deliveries:
    """The months delivered to one output location."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output.rstrip("/")
        self.lists = VersionedTable(spark, f"{self.output}/_delivered", f"{OBJECT_DDL}, application string")

    def objects(self, month: str) -> DataFrame:
        """The objects of a month: kind, subscription_id, object_name and size_bytes."""
        return self.lists.read(month).drop("application")

    def deliver(self, month: str, bundles: DataFrame, summary: DataFrame | None = None, summary_name: str = "",
                files: Callable[[str], DataFrame] | None = None, whole: bool = True) -> DataFrame:
        """Deliver the archives in ``bundles`` and the lines of ``summary``; returns the month's objects.

        ``files`` may write more files under the folder that it is given, and returns their
        paths below it (file); they are moved along. Without ``whole`` the month's other
        objects stay as they are, and an archive keeps the name that its subscription's
        archive has already.
        """
        target = f"{self.output}/{month}"
        waiting = f"{target}/_incoming-{uuid.uuid4().hex}"
        store, waiting_path = filesystem(waiting)
        store.create_dir(waiting_path, recursive=True)
        try:
            extra = files(waiting) if files else None
            new = stored(deliver_archives(bundles, waiting), "incoming")
            if summary is not None:
                made = deliver_single_text(summary, waiting, summary_name, uuid.uuid4().hex)
                new = new.unionByName(self.spark.createDataFrame([("summary", None, made["object_name"], made["size_bytes"])], OBJECT_DDL))
            old = self.lists.read(month)
            final = F.concat(F.lit(target), F.substring("object_name", len(waiting) + 1, 1 << 30))
            placed = new.withColumn("target", final)
            if not whole:
                names = old.select("kind", "subscription_id", F.col("object_name").alias("present"))
                placed = placed.join(names, ["kind", "subscription_id"], "left").withColumn("target", F.coalesce("present", "target"))
            placed = stored(placed, "placed")
            for_each_row(placed.select("object_name", "target"), move)
            if extra is not None:
                for_each_row(extra.select(F.concat(F.lit(f"{waiting}/"), "file"), F.concat(F.lit(f"{target}/"), "file").alias("target")), move)
        finally:
            store.delete_dir(waiting_path)
        application = self.spark.sparkContext.applicationId
        listed = placed.select("kind", "subscription_id", F.col("target").alias("object_name"), "size_bytes", F.lit(application).alias("application"))
        gone = old.join(listed.select("object_name"), "object_name", "left_anti")
        if whole:
            self.lists.replace(month, listed)
            for_each_row(gone.where(F.col("application") == application).select("object_name"), remove)
        else:
            self.lists.replace(month, gone.unionByName(listed))
        return self.objects(month)
