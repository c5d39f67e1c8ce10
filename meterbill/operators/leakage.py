"""Revenue leakage: usage of billable subscriptions that lands on no bill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbill.functions.keys import fold
from meterbill.operators.eligibility import billable_meter, billable_subscriptions, inside
from meterbill.operators.joins import broadcast_all_if_small, broadcast_if_small
from meterbill.operators.rating import price_books


def _with_reasons(job, rows: DataFrame) -> DataFrame:
    """Add ``reason``: the first check a row fails on its way to a bill line, or
    NULL when it is billed.

    ``rows`` carries folded ``subscription_id`` and ``meter_id``, ``meter_key``,
    ``sku_key``, and the flags ``_inside`` (wholly inside the period) and
    ``_billable_meter``. Each dimension is reduced to the distinct keys it
    offers and left-joined as an existence flag behind a size check.
    """
    t, policy = job.tables, job.policy
    cap = policy.broadcast_max_rows
    books = (
        price_books(t.prices_gen1, t.prices_gen2)
        .select("price_book", "meter_key", "sku_key").distinct()
        .withColumn("_priced", F.lit(True))
    )
    accounts = (
        t.accounts.select(fold("subscription_id").alias("subscription_id"), fold("account_code").alias("account_key"))
        .groupBy("subscription_id").agg(F.min("account_key").alias("account_key"))
        .withColumn("_client", F.lit(True))
    )
    discounts = t.discounts.select(fold("account_code").alias("account_key")).distinct().withColumn("_discount", F.lit(True))
    meters = (
        t.meters.select(fold("meter_id").alias("meter_id"), fold("meter_name").alias("catalog_key"))
        .groupBy("meter_id").agg(F.min("catalog_key").alias("catalog_key"))
        .withColumn("_meter", F.lit(True))
    )
    infos = t.meter_info.select(fold("meter_name").alias("catalog_key")).distinct().withColumn("_info", F.lit(True))
    home = job.home.select("subscription_id", "price_book")
    home, books, accounts, discounts, meters, infos = broadcast_all_if_small(
        [home, books, accounts, discounts, meters, infos], cap
    )
    joined = (
        rows.join(home, "subscription_id", "left")
        .join(books, ["price_book", "meter_key", "sku_key"], "left")
        .join(accounts, "subscription_id", "left")
        .join(discounts, "account_key", "left")
        .join(meters, "meter_id", "left")
        .join(infos, "catalog_key", "left")
    )
    reason = (
        F.when(~F.col("_inside"), "crosses_cutover")
        .when(~F.col("_billable_meter"), "excluded_meter")
        .when(F.col("_priced").isNull(), "no_price")
        .when(F.col("_client").isNull(), "no_client")
        .when(F.col("_meter").isNull(), "no_meter")
        .when(F.col("_info").isNull(), "no_meter_info")
        .when(F.col("_discount").isNull(), "no_discount")
    )
    return joined.withColumn("reason", reason)


def _billable_rows(job, usage: DataFrame, *extra) -> DataFrame:
    billable = billable_subscriptions(job.tables.subscriptions, job.policy).select(
        fold("subscription_id").alias("subscription_id")
    ).distinct()
    return usage.select(
        "usage_id",
        fold("subscription_id").alias("subscription_id"),
        fold("meter_id").alias("meter_id"),
        fold("meter_name").alias("meter_key"),
        fold("sku").alias("sku_key"),
        billable_meter(job.policy).alias("_billable_meter"),
        "quantity",
        *extra,
    ).join(broadcast_if_small(billable, job.policy.broadcast_max_rows), "subscription_id", "left_semi")


def unbilled_rows(job) -> DataFrame:
    """Rows of billable subscriptions touching the period that leave no bill line,
    with the first reason that applies."""
    start, end = job.period
    touching = (
        (F.col("usage_start") < F.lit(end)) & (F.col("usage_end") > F.lit(start))
    ) | inside(start, end)
    usage = job.tables.usage.where(touching).withColumn("_inside", inside(start, end))
    rows = _with_reasons(job, _billable_rows(job, usage, "_inside"))
    return rows.select("usage_id", "subscription_id", "reason", "quantity").where(F.col("reason").isNotNull())


def unbilled_by_period(job, first_run, last_run) -> DataFrame:
    """Per period of the range and reason: rows of billable subscriptions touching
    the period that land on no bill of that period, and their quantity.

    A row touches the periods its interval overlaps, plus those that wholly
    contain it (a zero-length row on a cut-over); it is billed only in the
    latter. Periods come from month arithmetic, so the history is read once.
    """
    from meterbill.functions.periods import (
        containing_periods, cutover_col, first_cutover_at_or_after, last_cutover_at_or_before, month_number,
    )

    day = job.policy.cutover_day
    k1, k2 = month_number(first_run), month_number(last_run)
    first_in, last_in = containing_periods(F.col("usage_start"), F.col("usage_end"), day)
    first_touch = last_cutover_at_or_before(F.col("usage_start"), day) + 1
    last_touch = first_cutover_at_or_after(F.col("usage_end"), day)
    usage = (
        job.tables.usage.where(
            (F.col("usage_end") > F.lit(cutover_col(F.lit(k1 - 1), day)))
            | (F.col("usage_start") >= F.lit(cutover_col(F.lit(k1 - 1), day)))
        )
        .withColumns({
            "_in_a": first_in, "_in_b": last_in,
            "_lo": F.greatest(F.least(first_touch, first_in), F.lit(k1)),
            "_hi": F.least(F.greatest(last_touch, last_in), F.lit(k2)),
        })
        .where(F.col("_lo") <= F.col("_hi"))
        .withColumn("_k", F.explode(F.sequence(F.col("_lo").cast("int"), F.col("_hi").cast("int"))))
        .withColumn("_inside", (F.col("_k") >= F.col("_in_a")) & (F.col("_k") <= F.col("_in_b")))
        .withColumn("period_start", cutover_col(F.col("_k") - 1, day))
    )
    rows = _with_reasons(job, _billable_rows(job, usage, "_inside", "period_start"))
    return (
        rows.where(F.col("reason").isNotNull())
        .groupBy("period_start", "reason")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("quantity").alias("quantity_sum"))
    )
