"""Aggregates over rated bill lines and the provider-wide total."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbill.functions.keys import fold
from meterbill.operators.eligibility import billable_meter, in_period, total_subscriptions
from meterbill.operators.joins import broadcast_if_small
from meterbill.operators.rating import price_books, row_book
from meterbill.policy import BillingPolicy
from meterbill.sources.tables import BillingTables


def minus(a: Column, b: Column, scale: int) -> Column:
    """Exact ``a - b`` of two sums, kept at ``scale`` decimals.

    Narrowing both sides to 37 digits first keeps Spark from dropping a decimal
    place to fit the result into 38 digits.
    """
    t = f"decimal(37,{scale})"
    return (a.cast(t) - b.cast(t)).cast(f"decimal(38,{scale})")


def plus(a: Column, b: Column, scale: int) -> Column:
    t = f"decimal(37,{scale})"
    return (a.cast(t) + b.cast(t)).cast(f"decimal(38,{scale})")


def meter_partials(lines: DataFrame) -> DataFrame:
    """Per bill and meter id: counts, sums and bounds, the one aggregate over the
    lines from which both bill totals and meter subtotals are rolled up."""
    return lines.groupBy("subscription_id", "meter_id").agg(
        F.min("meter_name").alias("meter_name"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("base_cost").alias("base_total"),
        F.sum("final_cost").alias("final_total"),
        F.min("usage_start").alias("first_start"),
        F.max("usage_end").alias("last_end"),
        F.min("account_code").alias("account_code"),
        F.max("account_code").alias("_other_account"),
    )


def bill_totals(lines: DataFrame, subscriptions: DataFrame, partials: DataFrame | None = None) -> DataFrame:
    """One summary row per subscription with lines, rolled up from meter partials.

    Sums of the per-meter sums are exact, NULL-skipping sums of the lines, and
    the number of partial rows is the number of distinct meters.
    """
    parts = partials if partials is not None else meter_partials(lines)
    names = subscriptions.select(fold("subscription_id").alias("subscription_id"), "display_name")
    totals = parts.groupBy("subscription_id").agg(
        F.min("account_code").alias("account_code"),
        F.max("_other_account").alias("_other_account"),
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("meters"),
        F.min("first_start").alias("first_start"),
        F.max("last_end").alias("last_end"),
        F.sum("base_total").cast("decimal(38,16)").alias("base_total"),
        F.sum("final_total").cast("decimal(38,20)").alias("final_total"),
    )
    # A bill belongs to exactly one account; two codes on one bill is a data error.
    account = F.when(
        F.col("account_code") != F.col("_other_account"),
        F.raise_error(F.concat(F.lit("several accounts on the bill of "), F.col("subscription_id"))),
    ).otherwise(F.col("account_code"))
    return totals.join(names, "subscription_id", "left").select(
        "subscription_id", "display_name", account.cast("string").alias("account_code"),
        F.col("lines").cast("bigint").alias("lines"), "meters",
        "first_start", "last_end", "base_total", "final_total",
    )


def meter_subtotals(lines: DataFrame, partials: DataFrame | None = None) -> DataFrame:
    """Discounted cost per subscription and meter id, labelled with its catalogue name."""
    parts = partials if partials is not None else meter_partials(lines)
    return parts.select(
        "subscription_id", "meter_id", "meter_name", "lines", F.col("final_total").alias("final_subtotal")
    )


def account_totals(lines: DataFrame) -> DataFrame:
    """Bills rolled up to billing accounts, with the savings the discounts give."""
    saved = F.when(
        F.col("final_cost").isNotNull(),
        minus(F.col("base_cost"), F.col("final_cost"), 20),
    )
    return (
        lines.withColumn("account_code", fold("account_code"))
        .groupBy("account_code")
        .agg(
            F.count_distinct("subscription_id").alias("subscriptions"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("base_cost").alias("base_total"),
            F.sum("final_cost").alias("final_total"),
            F.sum(saved).alias("savings"),
        )
    )


def grouped_costs(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Line count, list and discounted totals per ``keys``."""
    return lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("base_cost").alias("base_total"),
        F.sum("final_cost").alias("final_total"),
    )


def provider_rows(tables: BillingTables, policy: BillingPolicy) -> DataFrame:
    """Usage rows that count toward the provider total, before the period filter.

    The subscription must be billable, not disabled and have an account row; each
    row's own location picks its book, and rows outside both books drop out.
    """
    cap = policy.broadcast_max_rows
    eligible = (
        total_subscriptions(tables.subscriptions, policy)
        .select(fold("subscription_id").alias("subscription_id"))
        .join(tables.accounts.select(fold("subscription_id").alias("subscription_id")), "subscription_id", "left_semi")
    )
    rows = (
        tables.usage.where(billable_meter(policy))
        .withColumns({
            "subscription_id": fold("subscription_id"),
            "price_book": row_book(fold("location"), policy),
            "meter_key": fold("meter_name"),
            "sku_key": fold("sku"),
        })
        .where(F.col("price_book").isNotNull())
        .join(broadcast_if_small(eligible, cap), "subscription_id", "left_semi")
    )
    books = price_books(tables.prices_gen1, tables.prices_gen2)
    return rows.join(broadcast_if_small(books, cap), ["price_book", "meter_key", "sku_key"])


def book_sums(priced: DataFrame, keys: list[str]) -> DataFrame:
    """Undiscounted totals per ``keys``, one column per book, 0 when empty."""
    base = (F.col("quantity") * F.col("unit_price")).cast("decimal(32,16)")
    sums = priced.groupBy(*keys).agg(
        F.sum(F.when(F.col("price_book") == "gen1", base)).alias("gen1_total"),
        F.sum(F.when(F.col("price_book") == "gen2", base)).alias("gen2_total"),
    )
    return sums.select(
        *keys,
        F.coalesce("gen1_total", F.lit(0).cast("decimal(38,16)")).alias("gen1_total"),
        F.coalesce("gen2_total", F.lit(0).cast("decimal(38,16)")).alias("gen2_total"),
    ).withColumn("provider_total", plus(F.col("gen1_total"), F.col("gen2_total"), 16))


def provider_totals(tables: BillingTables, policy: BillingPolicy,
                    start: dt.datetime, end: dt.datetime) -> DataFrame:
    """One row: gen1, gen2 and provider-wide undiscounted totals of a period."""
    priced = provider_rows(tables.with_usage(in_period(tables.usage, start, end)), policy)
    return book_sums(priced, [])
