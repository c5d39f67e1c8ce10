"""Streaming ingestion and de-duplication of the usage feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill.functions.keys import fold
from meterbill.schemas import TABLE_DDL, USAGE_DDL, struct_of
from meterbill.sources.stores import overwrite_partitions, read_usage_table
from meterbill.sources.versions import LatestRows
from meterbill.streaming.source import deduplicated, run, usage_stream


def ingest_usage_stream(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str,
                        max_files_per_trigger: int = 2, available_now: bool = True) -> DataFrame:
    """Append newly landed usage rows to the table that ``ingest_usage_files`` loads.

    Every micro-batch is a source of its own there. If one is repeated after a stop, it
    replaces what it had written, so rows are neither lost nor doubled, and usage that
    was loaded from files before stays readable.
    """

    def load(rows: DataFrame, batch: int) -> None:
        overwrite_partitions(rows.withColumn("source", F.sha2(F.lit(f"{checkpoint} {batch}"), 256)), table_path, "source", "usage_date")

    rows = usage_stream(spark, landing_dir, max_files_per_trigger).withColumns({
        "subscription_id": fold("subscription_id"),
        "meter_id": fold("meter_id"),
        "usage_date": F.to_date("usage_start"),
    })
    writer = rows.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        run(query)
    return read_usage_table(spark, table_path)


def current_usage_stream(spark: SparkSession, records_dir: str, corrections_dir: str, table_path: str, checkpoint: str,
                         max_files_per_trigger: int = 2) -> DataFrame:
    """Keep usage at its latest version while records and their corrections arrive.

    Returns one row per usage_id: its correction with the greatest correction_id, or the
    record itself, with a NULL correction_id, if it was never corrected. Either may come
    first, and a correction counts even if its record never arrives. Both feeds are one
    stream with one checkpoint, whose batches are merged into a table of latest rows; a
    batch that is repeated after a stop is skipped there.
    """
    records = usage_stream(spark, records_dir, max_files_per_trigger).withColumn("correction_id", F.lit(None).cast("long"))
    corrections = spark.readStream.schema(struct_of(f"correction_id BIGINT, {USAGE_DDL}")).option(
        "maxFilesPerTrigger", max_files_per_trigger).parquet(corrections_dir)
    table = LatestRows(spark, table_path, f"{USAGE_DDL}, correction_id BIGINT", "usage_id", ["correction_id"])
    query = (
        records.unionByName(corrections).writeStream.foreachBatch(lambda rows, batch: table.merge(rows, checkpoint, batch))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    run(query)
    return table.read()


def dedup_usage_stream(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str,
                       retention: str = "180 days", max_files_per_trigger: int = 2) -> DataFrame:
    """Pass each usage id on once, at its first arriving copy.

    The ids seen are kept in the state store until the arrival-time watermark
    has moved ``retention`` past them, which bounds the state while catching
    copies that come weeks later.
    """
    rows = usage_stream(spark, landing_dir, max_files_per_trigger)
    unique = deduplicated(rows, retention)
    query = (
        unique.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table_path)
    )
    run(query)
    return spark.read.schema(struct_of(TABLE_DDL["usage_records"])).parquet(table_path)
