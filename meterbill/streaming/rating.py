"""Continuous rating of the usage feed with corrections for late rows.

A subscription's price book comes from its earliest row over all history, and
that row may arrive after later rows were rated. The tables under ``state_dir``
get one folder per micro-batch:

* ``rows``: billable-meter rows, once for every period that wholly contains them;
* ``lines``: the lines rated in the batch. These are its own rows and, for every
  subscription whose book has just changed, all its earlier rows too;
* ``totals`` and ``alerts``: the subscriptions and periods of those lines.

``home`` is a versioned table of each subscription's earliest row and of the
batch in which its book last changed (``since``). What was rated for it in
earlier batches is outdated, and readers leave it out. A new version of ``home``
completes a batch: until then readers see the tables as of the batch before. A
repeated batch starts from that version too and replaces its own folders, so no
line is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill.functions.keys import fold
from meterbill.functions.periods import containing_periods, cutover_col, month_number
from meterbill.operators.eligibility import billable_meter
from meterbill.operators.joins import broadcast_if_small
from meterbill.operators.ordering import running_sum
from meterbill.operators.rating import (
    book_of_location, earliest_rows, merge_earliest, meter_catalogue, price_books, rate, subscription_terms,
)
from meterbill.plans.context import DEFAULT_REBILL_RUNS
from meterbill.policy import DEFAULT_POLICY, BillingPolicy
from meterbill.schemas import BILL_LINE_COLUMNS, USAGE_DDL
from meterbill.sources.tables import BillingTables
from meterbill.sources.versions import VersionedTable
from meterbill.streaming.source import run, usage_stream

ROW_DDL = f"{USAGE_DDL}, period_start timestamp_ntz, batch_id bigint"
LINE_DDL = (
    "usage_id bigint, subscription_id string, account_code string, meter_id string, "
    "meter_name string, meter_desc string, category string, sku string, resource_id string, "
    "usage_start timestamp_ntz, usage_end timestamp_ntz, quantity decimal(20,10), "
    "list_price decimal(9,4), base_cost decimal(32,16), discount_label string, "
    "final_cost decimal(38,20), price_book string, period_start timestamp_ntz, "
    "reported_at timestamp_ntz, batch_id bigint"
)
TOTAL_DDL = ("subscription_id string, period_start timestamp_ntz, lines bigint, final_total decimal(38,20), "
             "charged decimal(38,20), batch_id bigint")
ALERT_DDL = "subscription_id string, period_start timestamp_ntz, usage_id bigint, running_total decimal(38,20), batch_id bigint"
HOME_DDL = "subscription_id string, usage_start timestamp_ntz, usage_id bigint, location string, since bigint"


class StreamingRater:
    """State and per-batch logic of the continuous rating job."""

    def __init__(self, spark: SparkSession, tables: BillingTables, state_dir: str,
                 policy: BillingPolicy = DEFAULT_POLICY,
                 first_run: str = DEFAULT_REBILL_RUNS[0], last_run: str = DEFAULT_REBILL_RUNS[1],
                 budget: str = "10000"):
        self.spark = spark
        self.tables = tables
        self.policy = policy
        self.k1, self.k2 = month_number(first_run), month_number(last_run)
        self.budget = budget
        self.base = state_dir.rstrip("/")
        self.home = VersionedTable(spark, f"{self.base}/home", HOME_DDL)

    # Storage helpers --------------------------------------------------------
    def _write(self, df: DataFrame, table: str, batch_id: int) -> None:
        df.write.mode("overwrite").option("compression", "zstd").parquet(f"{self.base}/{table}/batch_id={batch_id}")

    def _read(self, table: str, ddl: str) -> DataFrame:
        return self.spark.read.schema(ddl).parquet(f"{self.base}/{table}")

    def _valid(self, rated: DataFrame, home: DataFrame, batch_id: int) -> DataFrame:
        """Rows of ``rated`` up to a batch without those from before their subscription's book changed."""
        changed = home.where("since > 0").select(F.col("subscription_id").alias("_changed"), "since")
        outdated = (F.col("subscription_id") == F.col("_changed")) & (F.col("batch_id") < F.col("since"))
        return rated.where(F.col("batch_id") <= batch_id).join(self._small(changed), outdated, "left_anti")

    def _small(self, df: DataFrame) -> DataFrame:
        return broadcast_if_small(df, self.policy.broadcast_max_rows)

    # One micro-batch -------------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        version = self.home.current()
        before = max((int(b) for b in version["parts"] if int(b) < batch_id), default=None)
        kept = {} if before is None else {str(before): version["parts"][str(before)]}
        part = self.home.write(self._home_after(self.home.load([*kept.values()]), batch, batch_id))
        home = self.home.load([part])

        self._write(self._in_periods(batch), "rows", batch_id)
        stored = self._read("rows", ROW_DDL)
        rows = stored.where(F.col("batch_id") == batch_id)
        changed = home.where(F.col("since") == batch_id).select("subscription_id")
        if before is not None and not changed.isEmpty():
            rows = rows.unionByName(
                stored.where(F.col("batch_id") < batch_id).join(self._small(changed), "subscription_id", "left_semi"))

        lines = rate(rows, subscription_terms(self.tables, self.policy, self._books(home)),
                     price_books(self.tables.prices_gen1, self.tables.prices_gen2),
                     meter_catalogue(self.tables.meters, self.tables.meter_info), self.policy, ("period_start", "reported_at"))
        self._write(lines, "lines", batch_id)
        fresh = self._read("lines", LINE_DDL).where(F.col("batch_id") == batch_id)
        charged = F.sum(F.greatest("final_cost", F.lit(0).cast("decimal(38,20)"))).alias("charged")
        self._write(month_to_date(fresh, charged), "totals", batch_id)
        self._write(self._alerts_of(home, batch_id), "alerts", batch_id)
        self.home.commit(kept | {str(batch_id): part}, {}, version["number"])

    def _home_after(self, old: DataFrame, batch: DataFrame, batch_id: int) -> DataFrame:
        """Earliest rows after a batch, and since which batch each subscription has had its book."""
        merged = merge_earliest(old.drop("since"), earliest_rows(batch))
        known = old.select("subscription_id", F.col("location").alias("_location"), "since", F.lit(True).alias("_known"))
        moved = F.col("_known") & (book_of_location(F.col("_location"), self.policy) != book_of_location(F.col("location"), self.policy))
        return merged.join(known, "subscription_id", "left").withColumn(
            "since", F.when(moved, F.lit(batch_id)).otherwise(F.coalesce("since", F.lit(0))))

    def _books(self, home: DataFrame) -> DataFrame:
        return home.select("subscription_id", book_of_location(F.col("location"), self.policy).alias("price_book"))

    def _in_periods(self, batch: DataFrame) -> DataFrame:
        """Billable-meter rows, once for every period that wholly contains them."""
        day = self.policy.cutover_day
        folded = batch.withColumns({"subscription_id": fold("subscription_id"), "meter_id": fold("meter_id")})
        lo, hi = containing_periods(F.col("usage_start"), F.col("usage_end"), day)
        return (
            folded.where(billable_meter(self.policy))
            .withColumns({"_a": F.greatest(lo, F.lit(self.k1)), "_b": F.least(hi, F.lit(self.k2))})
            .where(F.col("_a") <= F.col("_b"))
            .withColumn("_period", F.explode(F.sequence(F.col("_a").cast("int"), F.col("_b").cast("int"))))
            .withColumn("period_start", cutover_col(F.col("_period") - 1, day))
            .drop("_a", "_b", "_period")
        )

    def _alerts_of(self, home: DataFrame, batch_id: int) -> DataFrame:
        """Alerts of the subscriptions and periods that got lines in a batch; usage_id is NULL where none is due.

        Lines are only added up one by one where the charges, without credits, reach the budget.
        """
        keys = ["subscription_id", "period_start"]
        totals = self._valid(self._read("totals", TOTAL_DDL), home, batch_id)
        touched = totals.groupBy(*keys).agg(F.max("batch_id").alias("_last"), F.sum("charged").alias("_charged")).where(
            F.col("_last") == batch_id)
        due = touched.where(F.col("_charged") >= F.lit(self.budget).cast("decimal(38,20)")).select(*keys)
        lines = self._valid(self._read("lines", LINE_DDL), home, batch_id).join(self._small(due), keys, "left_semi")
        return touched.select(*keys).join(budget_alerts(lines, self.budget), keys, "left")

    # Results ---------------------------------------------------------------
    def _result(self, table: str, ddl: str) -> DataFrame:
        parts = self.home.current()["parts"]
        last = max(map(int, parts))
        return self._valid(self._read(table, ddl), self.home.load([parts[str(last)]]), last)

    def lines(self) -> DataFrame:
        return self._result("lines", LINE_DDL).select(*BILL_LINE_COLUMNS, "period_start")

    def totals(self) -> DataFrame:
        return self._result("totals", TOTAL_DDL).groupBy("subscription_id", "period_start").agg(
            F.sum("lines").alias("lines"), F.sum("final_total").alias("final_total"))

    def alerts(self) -> DataFrame:
        newest = self._result("alerts", ALERT_DDL).groupBy("subscription_id", "period_start").agg(
            F.max_by(F.struct("usage_id", "running_total"), "batch_id").alias("a"))
        return newest.where("a.usage_id IS NOT NULL").select("subscription_id", "period_start", "a.usage_id", "a.running_total")


def month_to_date(lines: DataFrame, *more: Column) -> DataFrame:
    """Line count and discounted total per subscription and period, and ``more`` aggregates."""
    return lines.groupBy("subscription_id", "period_start").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("final_cost").alias("final_total"), *more
    )


def budget_alerts(lines: DataFrame, budget: str) -> DataFrame:
    """The step at which a subscription's running cost in a period reaches ``budget``.

    Steps are the line's arrival time then usage id; lines tied on both are one
    step. NULL costs add nothing.
    """
    steps = lines.groupBy("subscription_id", "period_start", "reported_at", "usage_id").agg(
        F.coalesce(F.sum("final_cost"), F.lit(0).cast("decimal(38,20)")).alias("step_cost")
    )
    # Running sums per (subscription, period) are built per arrival day with
    # carries from earlier days, so one large tenant-month is not one sort.
    running = running_sum(
        steps, ["subscription_id", "period_start"], ["reported_at", "usage_id"],
        F.to_date("reported_at"), "step_cost", "running_total",
    ).withColumn("running_total", F.col("running_total").cast("decimal(38,20)"))
    reached = running.where(F.col("running_total") >= F.lit(budget).cast("decimal(38,20)"))
    return reached.groupBy("subscription_id", "period_start").agg(
        F.min_by(F.struct("usage_id", "running_total"), F.struct("reported_at", "usage_id")).alias("a")
    ).select("subscription_id", "period_start", "a.usage_id", "a.running_total")


def rate_usage_stream(spark: SparkSession, landing_dir: str, tables: BillingTables, state_dir: str,
                      checkpoint: str, policy: BillingPolicy = DEFAULT_POLICY,
                      max_files_per_trigger: int = 6, available_now: bool = True,
                      first_run: str = DEFAULT_REBILL_RUNS[0], last_run: str = DEFAULT_REBILL_RUNS[1]) -> StreamingRater:
    """Run the continuous rating job; returns the rater to read its tables."""
    rater = StreamingRater(spark, tables, state_dir, policy, first_run=first_run, last_run=last_run)
    query = (
        usage_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(rater.process)
    )
    query = query.trigger(availableNow=True) if available_now else query
    started = query.start()
    if available_now:
        run(started)
    return rater


__all__ = ["StreamingRater", "rate_usage_stream", "month_to_date", "budget_alerts"]
