"""Data-quality, usage-profile and estimation jobs over the whole usage feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill.functions.keys import fold
from meterbill.operators import capacity, groups, intervals, quality
from meterbill.operators.eligibility import billable_meter, billable_subscriptions
from meterbill.operators.joins import broadcast_if_small
from meterbill.operators.rating import price_books
from meterbill.plans.context import BillingJob
from meterbill.session import shared_dir


def duplicate_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage records delivered more than once."""
    return quality.duplicate_usage(BillingJob.open(spark, tables_dir).tables.usage)


def usage_quality_summary(spark: SparkSession, tables_dir: str, policy=None) -> DataFrame:
    """Counts of each defect in the usage feed."""
    job = BillingJob.open(spark, tables_dir, policy=policy)
    return quality.usage_quality_summary(job.tables, job.policy)


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys referenced by one billing table and missing from the table they point to."""
    return quality.orphan_references(BillingJob.open(spark, tables_dir).tables)


def meter_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported meter names that differ from the catalogue name of their meter id."""
    t = BillingJob.open(spark, tables_dir).tables
    return quality.meter_name_conflicts(t.usage, t.meters)


def price_book_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two regional price books compared pair by pair."""
    t = BillingJob.open(spark, tables_dir).tables
    return quality.price_book_differences(t.prices_gen1, t.prices_gen2)


def price_coverage_gaps(spark: SparkSession, tables_dir: str, policy=None) -> DataFrame:
    """Meter and SKU pairs in use that the subscription's own book cannot price."""
    job = BillingJob.open(spark, tables_dir, policy=policy)
    cap = job.policy.broadcast_max_rows
    books = price_books(job.tables.prices_gen1, job.tables.prices_gen2).select(
        "price_book", "meter_key", "sku_key"
    ).distinct()
    rows = (
        job.tables.usage.where(billable_meter(job.policy))
        .select(fold("subscription_id").alias("subscription_id"),
                fold("meter_name").alias("meter_key"), fold("sku").alias("sku_key"), "quantity")
        .join(broadcast_if_small(job.home.select("subscription_id", "price_book"), cap), "subscription_id")
        .join(broadcast_if_small(books, cap), ["price_book", "meter_key", "sku_key"], "left_anti")
    )
    return rows.groupBy("price_book", F.col("meter_key").alias("meter_name"), F.col("sku_key").alias("sku")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("quantity").alias("quantity_sum")
    )


def subscription_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last usage, records and active days of every subscription in the feed."""
    t = BillingJob.open(spark, tables_dir).tables
    return quality.subscription_activity_span(t.usage, t.subscriptions)


def daily_usage_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage rolled up to subscription, meter and day."""
    return quality.daily_usage_rollup(BillingJob.open(spark, tables_dir).tables.usage)


def hourly_load_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage of one-hour records by reported meter name and hour of day."""
    return quality.hourly_load_profile(BillingJob.open(spark, tables_dir).tables.usage)


def straddling_usage(spark: SparkSession, tables_dir: str, policy=None) -> DataFrame:
    """Usage intervals crossing a monthly cut-over, one row per cut-over crossed."""
    job = BillingJob.open(spark, tables_dir, policy=policy)
    return quality.straddling_usage(job.tables.usage, job.policy.cutover_day)


def resource_activity_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous runs of activity per resource and meter."""
    return intervals.activity_runs(BillingJob.open(spark, tables_dir).tables.usage)


def overlapping_usage_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of records of one resource, meter and SKU whose intervals overlap."""
    return intervals.overlapping_pairs(BillingJob.open(spark, tables_dir).tables.usage)


def customer_groups(spark: SparkSession, tables_dir: str, policy=None) -> DataFrame:
    """Billable subscriptions grouped into customers through shared accounts or names."""
    job = BillingJob.open(spark, tables_dir, policy=policy)
    shared_dir(spark)
    billable = billable_subscriptions(job.tables.subscriptions, job.policy)
    return groups.customer_groups(billable, job.tables.accounts)


# Sketches of 2 ** 14 registers: about 0.8 % standard error, nearly exact for small counts.
HLL_BITS = 14


def approx_distinct_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct resources per subscription."""
    usage = BillingJob.open(spark, tables_dir).tables.usage
    return usage.groupBy(fold("subscription_id").alias("subscription_id")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("resource_id", HLL_BITS)).cast("double").alias("resources")
    )


def approx_daily_active_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of subscriptions with usage starting on each day."""
    usage = BillingJob.open(spark, tables_dir).tables.usage
    return usage.groupBy(F.to_date("usage_start").alias("usage_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(fold("subscription_id"), HLL_BITS)).cast("double").alias("active")
    )


def approx_heavy_resources(spark: SparkSession, tables_dir: str, share: float = 0.0015) -> DataFrame:
    """Resources producing more than ``share`` of all usage records.

    Counts are combined per task before the shuffle, so memory per task is
    bounded by the resources it sees; the result holds exact counts.
    """
    usage = BillingJob.open(spark, tables_dir).tables.usage
    # The row count of a Parquet table comes from file metadata.
    total = usage.count()
    counts = usage.where(F.col("resource_id").isNotNull()).groupBy("resource_id").agg(
        F.count(F.lit(1)).alias("row_estimate")
    )
    return counts.where(F.col("row_estimate") > F.lit(total * share)).select("resource_id", "row_estimate")


__all__ = [
    "duplicate_usage", "usage_quality_summary", "orphan_references", "meter_name_conflicts",
    "price_book_differences", "price_coverage_gaps", "subscription_activity_span", "daily_usage_rollup",
    "hourly_load_profile", "straddling_usage", "resource_activity_runs", "overlapping_usage_intervals",
    "customer_groups", "approx_distinct_resources", "approx_daily_active_subscriptions", "approx_heavy_resources",
]


def peak_concurrent_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most resources running at once per location, meter and calendar month."""
    return capacity.peak_concurrency(BillingJob.open(spark, tables_dir).tables.usage)
