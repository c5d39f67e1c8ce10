"""How much runs at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbill.functions.keys import fold
from meterbill.operators.ordering import running_sum


def peak_concurrency(usage: DataFrame) -> DataFrame:
    """The largest number of resources running at one moment, and the first such moment, per location, meter and month.

    A resource runs from ``usage_start`` until just before ``usage_end``. Its usage is cut
    at the ends of months and joined where it overlaps, so copies don't count. What is
    left becomes steps up and down, and a running sum over time, computed day by day with
    the sums of earlier days carried over, gives the number at each step.
    """
    keys = ["location", "meter_id", "month"]
    moment = F.expr("interval 1 microsecond")
    rows = usage.where("usage_start < usage_end").select(
        *(fold(c).alias(c) for c in ("location", "meter_id", "resource_id")), "usage_start", "usage_end").dropna().distinct()
    months = F.sequence(F.trunc("usage_start", "month"), F.trunc(F.col("usage_end") - moment, "month"), F.expr("interval 1 month"))
    cut = rows.withColumn("month", F.explode(months)).select(
        *keys, "resource_id", F.greatest("usage_start", F.col("month").cast("timestamp_ntz")).alias("start"),
        F.least("usage_end", F.add_months("month", 1).cast("timestamp_ntz")).alias("end"))

    earlier = Window.partitionBy(*keys, "resource_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    begun = cut.withColumn("reached", F.max("end").over(earlier)).where("reached IS NULL OR end > reached")
    steps = begun.select(*keys, F.inline(F.array(
        F.struct(F.greatest("start", "reached").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))))
    changes = steps.groupBy(*keys, "at").agg(F.sum("step").alias("step"))
    running = running_sum(changes, keys, ["at"], F.to_date("at"), "step", "running")
    peak = F.min(F.struct((-F.col("running")).alias("less"), "at")).alias("peak")
    return running.groupBy(*keys).agg(peak).select(
        *keys, (-F.col("peak.less")).cast("long").alias("peak_resources"), F.col("peak.at").alias("peak_at"))
