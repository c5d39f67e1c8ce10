"""The usage stream and small helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterbill.schemas import TABLE_DDL, struct_of


def usage_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 2) -> DataFrame:
    """Usage files as they land, oldest first, with the declared schema."""
    return (
        spark.readStream.schema(struct_of(TABLE_DDL["usage_records"]))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )


def deduplicated(rows: DataFrame, retention: str) -> DataFrame:
    """Drop later copies of a usage id, keeping ids in state for ``retention`` of
    arrival time. Watermarks need a zoned timestamp, so the zone-free arrival
    time is cast into ``_arrival``; only its progress matters, not its zone."""
    return (
        rows.withColumn("_arrival", F.col("reported_at").cast("timestamp"))
        .withWatermark("_arrival", retention)
        .dropDuplicatesWithinWatermark(["usage_id"])
    )


def run(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
