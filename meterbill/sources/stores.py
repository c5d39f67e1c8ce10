"""Stored usage: the ingested table, the store with one row per record, and home locations."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterbill.functions.keys import fold
from meterbill.schemas import INGESTED_USAGE_COLUMNS, TABLE_DDL, USAGE_DDL, struct_of
from meterbill.sources.files import filesystem
from meterbill.sources.versions import LatestRows, merge_in_order

INGESTED_USAGE_DDL = USAGE_DDL + ", usage_date DATE"


def overwrite_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Replace only the partitions of ``columns`` present in ``df``.

    Spark writes the new files to a staging folder and swaps whole partition
    folders at commit, so other partitions stay as written. The rebalance hint
    lets adaptive execution gather each partition value's rows into few files
    while still splitting a value too large for one task.
    """
    (
        df.hint("rebalance", *columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return spark.read.schema(StructType.fromDDL(ddl)).parquet(path)


def same_columns(actual: StructType, declared: StructType) -> bool:
    """Same column names and types in the same order (nullability ignored)."""
    return [(f.name, f.dataType) for f in actual.fields] == [(f.name, f.dataType) for f in declared.fields]


def one_file_per_layout(spark: SparkSession, files: list[str]) -> list[str]:
    """One of the Parquet ``files`` for each distinct list of column names and types among them."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import parquet

        for batch in batches:
            layouts = []
            for uri in batch.column(0).to_pylist():
                store, path = filesystem(uri)
                with store.open_input_file(path) as file:
                    schema = parquet.ParquetFile(file).schema
                columns = (schema.column(i) for i in range(len(schema)))
                layouts.append(str([(c.path, c.physical_type, str(c.logical_type)) for c in columns]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(layouts, pa.string())], names=["file", "layout"])

    listed = spark.createDataFrame([(f,) for f in files], "file string")
    found = listed.mapInArrow(describe, "file string, layout string").groupBy("layout").agg(F.min("file").alias("file"))
    return [r.file for r in found.collect()]


def ingest_usage_files(spark: SparkSession, source: str, table_path: str,
                       home_store: str | None = None) -> None:
    """Load the raw usage files at ``source`` into a table partitioned by source and ``usage_date``.

    Every file's own schema must equal the declared one; otherwise the load fails
    instead of reading columns with other types or as NULL. Ids are folded. Loading
    the same source again replaces its days rather than appending, and late rows
    from another source are added to a day that is there already. With
    ``home_store`` the subscriptions' earliest rows are merged into that store.
    """
    declared = struct_of(TABLE_DDL["usage_records"])
    rows = spark.read.schema(declared).parquet(source)
    for file in one_file_per_layout(spark, rows.inputFiles()):
        actual = spark.read.parquet(file).schema
        if not same_columns(actual, declared):
            raise ValueError(f"usage file {file} does not match the declared schema: {actual.simpleString()}")
    normalised = rows.withColumns({
        "subscription_id": fold("subscription_id"),
        "meter_id": fold("meter_id"),
        "source": F.sha2(F.lit(source.rstrip("/")), 256),
        "usage_date": F.to_date("usage_start"),
    })
    overwrite_partitions(normalised, table_path, "source", "usage_date")
    if home_store is not None:
        HomeLocationStore(spark, home_store).update(rows)


def read_usage_table(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, INGESTED_USAGE_DDL).select(INGESTED_USAGE_COLUMNS)


def usage_store(spark: SparkSession, path: str) -> LatestRows:
    """Usage with one row per record id, the copy that was reported last."""
    return LatestRows(spark, path, USAGE_DDL, "usage_id", ["reported_at"])


def merge_daily_batches(store: LatestRows, usage: DataFrame, batches_per_merge: int = 92) -> None:
    """Split ``usage`` into daily batches by arrival date and merge those not yet applied, in date order."""
    merge_in_order(store, usage, F.date_format("reported_at", "yyyy-MM-dd"), batches_per_merge, "daily")


class HomeLocationStore:
    """Each subscription's earliest usage row, kept up to date as usage arrives.

    Every update writes a complete new version (the table has one row per
    subscription) and then appends its number and path to ``versions``. Nothing
    written before is touched, so readers see either the old or the new version,
    also after an update that was stopped, and billing runs need not scan the whole
    usage history to find home locations.
    """

    DDL = "subscription_id string, usage_start timestamp_ntz, usage_id bigint, location string"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.versions = f"{self.path}/versions"

    def _current(self) -> tuple[int, str | None]:
        """Number and path of the newest complete version; (0, None) before the first."""
        from pyarrow import fs

        store, root = filesystem(self.versions)
        if store.get_file_info(root).type == fs.FileType.NotFound:
            return 0, None
        newest = self.spark.read.schema("number int, path string").parquet(self.versions).agg(
            F.max(F.struct("number", "path")).alias("newest")).first().newest
        return tuple(newest) if newest else (0, None)

    def read(self) -> DataFrame:
        _, current = self._current()
        if current is None:
            return self.spark.createDataFrame([], StructType.fromDDL(self.DDL))
        return self.spark.read.schema(StructType.fromDDL(self.DDL)).parquet(current)

    def update(self, usage: DataFrame) -> None:
        from meterbill.operators.rating import earliest_rows, merge_earliest

        number, _ = self._current()
        version = f"{self.path}/v-{uuid.uuid4().hex[:12]}"
        merge_earliest(self.read(), earliest_rows(usage)).write.parquet(version)
        self.spark.createDataFrame([(number + 1, version)], "number int, path string").coalesce(1).write.mode("append").parquet(self.versions)
