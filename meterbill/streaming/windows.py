"""Event-time windows and alerts over the live usage feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill.functions.keys import fold
from meterbill.functions.periods import containing_periods, cutover_col
from meterbill.streaming.source import deduplicated, run, usage_stream


def hourly_meter_windows(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str,
                         retention: str = "180 days", max_files_per_trigger: int = 2) -> DataFrame:
    """Records and quantity per meter in one-hour windows of ``usage_start``.

    Copies are dropped first. No watermark closes a window, so late rows still
    update it; each micro-batch rewrites the windows it changed (update mode)
    into a table that is merged by window and meter.
    """
    rows = usage_stream(spark, landing_dir, max_files_per_trigger)
    unique = deduplicated(rows, retention)
    counts = unique.groupBy(
        F.window("usage_start", "1 hour").start.alias("window_start"),
        fold("meter_id").alias("meter_id"),
    ).agg(F.count(F.lit(1)).alias("records"), F.sum("quantity").alias("quantity_sum"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Each update carries the full current value of a window, so the newest
        # batch's value replaces older ones for the same key.
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{table_path}/batch_id={batch_id}"
        )

    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    run(query)
    updates = spark.read.parquet(table_path)
    latest = updates.groupBy("window_start", "meter_id").agg(
        F.max_by(F.struct("records", "quantity_sum"), "batch_id").alias("v")
    )
    return latest.select(
        F.col("window_start").cast("timestamp_ntz").alias("window_start"), "meter_id",
        F.col("v.records").alias("records"), F.col("v.quantity_sum").cast("decimal(30,10)").alias("quantity_sum"),
    )


def late_usage_alerts(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str,
                      cutover_day: int = 26, retention: str = "180 days",
                      max_files_per_trigger: int = 2) -> DataFrame:
    """Alert on rows reported after their billing month was run.

    A row's period is the earliest period wholly containing it; its month is run
    at 00:00 on the day after that period's closing cut-over. Each id alerts once.
    """
    rows = usage_stream(spark, landing_dir, max_files_per_trigger)
    first, last = containing_periods(F.col("usage_start"), F.col("usage_end"), cutover_day)
    with_period = rows.withColumns({"_k": first, "_last": last}).where(F.col("_k") <= F.col("_last"))
    run_at = cutover_col(F.col("_k"), cutover_day) + F.expr("INTERVAL 1 DAY")
    late = (
        with_period.withColumn("period_start", cutover_col(F.col("_k") - 1, cutover_day))
        .where(F.col("reported_at") > run_at)
    )
    late = (
        deduplicated(late, retention)
        .select("usage_id", fold("subscription_id").alias("subscription_id"), "period_start", "reported_at")
    )
    query = (
        late.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table_path)
    )
    run(query)
    return spark.read.schema(
        "usage_id bigint, subscription_id string, period_start timestamp_ntz, reported_at timestamp_ntz"
    ).parquet(table_path)
