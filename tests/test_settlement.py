"""Settlement against one separate run per month, over the records known to each."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meterbill.plans.context import BillingJob
from meterbill.plans.settlement import settle


def known_usage(usage, corrections, moment):
    """The usage table as it stood at a moment, restated by the corrections known then."""
    usage, corrections = (df.where(F.col("reported_at") <= F.lit(moment)) for df in (usage, corrections))
    last = corrections.dropDuplicates(["correction_id"]).withColumn("place", F.row_number().over(
        Window.partitionBy("usage_id").orderBy(F.desc("correction_id")))).where("place = 1").drop("correction_id", "place")
    rows = usage.groupBy("usage_id").agg(F.count("*").alias("n"))
    restated = last.join(rows, "usage_id", "left").withColumn("copy", F.explode(F.expr("sequence(1, coalesce(int(n), 1))")))
    return usage.join(last, "usage_id", "left_anti").unionByName(restated.select(usage.columns))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_settlement_equals_separate_runs(spark, folder):
    tables = str(Path(os.environ["TEST_DATA_DIR"]) / folder)
    corrections = spark.read.parquet(f"{tables}/usage_corrections.parquet")
    job = BillingJob.open(spark, tables)
    usage = job.tables.usage
    if folder == "odd":
        # Twice the corrections, and months with fewer runs, to keep the test short.
        corrections = corrections.unionByName(corrections)
    runs = [dt.datetime(k // 12, k % 12 + 1, 27) for k in range(2023 * 12 + 6, 2024 * 12 + 12)][:: 6 if folder == "odd" else 1]
    now = known_usage(usage, corrections, dt.datetime(2100, 1, 1))
    expected = {}
    for run in runs:
        totals = defaultdict(lambda: [Decimal(0), Decimal(0)])
        for i, rows in enumerate((known_usage(usage, corrections, run), now)):
            separate = BillingJob(spark, job.tables.with_usage(rows), job.policy, run.date())
            for r in separate.lines().groupBy("subscription_id").agg(F.sum("final_cost").alias("total")).collect():
                totals[r.subscription_id][i] = r.total or Decimal(0)
        for subscription, (billed, due) in totals.items():
            if billed != due:
                expected[subscription, separate.period[0]] = (billed, due, due - billed)
    found = {(r.subscription_id, r.period_start): tuple(r)[2:] for r in settle(job, corrections).collect()}
    if folder == "odd":
        starts = {start for _, start in expected}
        found = {key: value for key, value in found.items() if key[1] in starts}
    assert found == expected and expected
