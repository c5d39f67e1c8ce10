"""Shared set-up of a billing job: tables, policy, period and the rating plan."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill.functions.keys import fold
from meterbill.functions.periods import (
    as_date, billing_period, containing_periods, cutover, cutover_col, month_label, month_number,
)
from meterbill.operators.eligibility import billable_meter, in_period, with_folded_ids
from meterbill.operators.joins import broadcast_all_if_small
from meterbill.operators.rating import (
    home_locations, line_columns, meter_catalogue, price_books, rate, subscription_terms,
)
from meterbill.policy import DEFAULT_POLICY, BillingPolicy
from meterbill.session import configure, shared_dir, stored
from meterbill.sources.tables import BillingTables, load_tables

# Run date used when a job is called without one: the March 2024 monthly run.
DEFAULT_RUN_DATE = "2024-03-27"
# First and last run date of a full re-billing of the usage history.
DEFAULT_REBILL_RUNS = ("2023-07-27", "2024-12-27")


@dataclass
class BillingJob:
    """One billing run over a set of tables."""

    spark: SparkSession
    tables: BillingTables
    policy: BillingPolicy = DEFAULT_POLICY
    run_date: dt.date = as_date(DEFAULT_RUN_DATE)
    _terms: dict = field(default_factory=dict, repr=False)

    @classmethod
    def open(cls, spark: SparkSession, tables_dir: str, run_date=None,
             policy: BillingPolicy | None = None, home_store: str | None = None,
             usage_table: str | None = None) -> "BillingJob":
        """A job over the tables of ``tables_dir``.

        ``usage_table`` names an ingested usage table partitioned by
        ``usage_date`` to read instead of the raw usage file, so that period
        filters skip earlier date partitions. ``home_store`` names a
        :class:`HomeLocationStore` kept up to date at ingestion; when given,
        home locations are read from it instead of being derived from the
        whole usage history.
        """
        configure(spark)
        tables = load_tables(spark, tables_dir)
        if usage_table is not None:
            from meterbill.sources.stores import read_usage_table

            tables = tables.with_usage(read_usage_table(spark, usage_table))
        job = cls(
            spark=spark,
            tables=tables,
            policy=policy or DEFAULT_POLICY,
            run_date=as_date(run_date or DEFAULT_RUN_DATE),
        )
        if home_store is not None:
            from meterbill.operators.rating import home_from_earliest
            from meterbill.sources.stores import HomeLocationStore

            job.home = home_from_earliest(HomeLocationStore(spark, home_store).read(), job.policy)
        return job

    # Period and labels ----------------------------------------------------
    @property
    def period(self) -> tuple[dt.datetime, dt.datetime]:
        return billing_period(self.run_date, self.policy.cutover_day)

    @property
    def month(self) -> str:
        return month_label(self.run_date)

    @property
    def bundle_suffix(self) -> str:
        return f"{self.month}-{self.run_date.year}"

    @property
    def run_moment(self) -> dt.datetime:
        return dt.datetime(self.run_date.year, self.run_date.month, self.run_date.day)

    # Rating plan ----------------------------------------------------------
    @cached_property
    def home(self) -> DataFrame:
        return home_locations(self.tables.usage, self.policy)

    def dimensions(self, tables: BillingTables | None = None, home: DataFrame | None = None):
        """Per-subscription terms, price books and meter catalogue of the run,
        each already marked for broadcast or not after its size check.

        The terms come from an aggregate over the whole usage history (home
        locations); they are stored in the shared folder once, so the size
        check and the join read the small stored result instead of re-running
        that aggregate. The checked triple is kept for the job's later plans.
        """
        t = tables or self.tables
        h = home if home is not None else self.home
        key = (id(t), id(h))
        if key not in self._terms:
            shared_dir(self.spark)
            cap = self.policy.broadcast_max_rows
            self._terms[key] = tuple(broadcast_all_if_small([
                stored(subscription_terms(t, self.policy, h), "subscription-terms"),
                price_books(t.prices_gen1, t.prices_gen2),
                meter_catalogue(t.meters, t.meter_info),
            ], cap))
        return self._terms[key]

    def lines(self, keep: tuple[str, ...] = (), tables: BillingTables | None = None,
              home: DataFrame | None = None) -> DataFrame:
        """Rated bill lines of the run's period (plus ``keep`` usage columns)."""
        t = tables or self.tables
        start, end = self.period
        rows = with_folded_ids(in_period(t.usage, start, end).where(billable_meter(self.policy)))
        terms, books, catalogue = self.dimensions(t, home)
        return rate(rows, terms, books, catalogue, self.policy, keep, checked=True)

    def published_lines(self) -> DataFrame:
        return line_columns(self.lines())

    def period_rows(self, usage: DataFrame, first_run, last_run) -> DataFrame:
        """Usage rows exploded into every period from ``first_run`` to ``last_run``
        that wholly contains them, with ``period_start``."""
        day = self.policy.cutover_day
        k1, k2 = month_number(first_run), month_number(last_run)
        lo, hi = cutover(k1 - 1, day), cutover(k2, day)
        first, last = containing_periods(F.col("usage_start"), F.col("usage_end"), day)
        rows = (
            in_period(usage, lo, hi)
            .withColumns({"_first": F.greatest(first, F.lit(k1)), "_last": F.least(last, F.lit(k2))})
            .where(F.col("_first") <= F.col("_last"))
            .withColumn("_k", F.explode(F.sequence("_first", "_last")))
            .withColumn("period_start", cutover_col(F.col("_k") - 1, day))
            .drop("_first", "_last", "_k")
        )
        return rows

    def lines_by_period(self, first_run=None, last_run=None, keep: tuple[str, ...] = ()) -> DataFrame:
        """Rated lines of every monthly period in the range, with ``period_start``."""
        first_run = first_run or DEFAULT_REBILL_RUNS[0]
        last_run = last_run or DEFAULT_REBILL_RUNS[1]
        rows = self.period_rows(self.tables.usage.where(billable_meter(self.policy)), first_run, last_run)
        rows = with_folded_ids(rows)
        terms, books, catalogue = self.dimensions()
        return rate(rows, terms, books, catalogue, self.policy, ("period_start", *keep), checked=True)

    def folded_subscriptions(self) -> DataFrame:
        return self.tables.subscriptions.select(fold("subscription_id").alias("subscription_id"), "display_name")
