"""Who gets a bill, and which usage rows a period bills."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbill.functions.keys import contains_any, first_matching_word, fold, fold_values
from meterbill.policy import BillingPolicy


def billable_condition(policy: BillingPolicy, extra_words: tuple[str, ...] = ()) -> Column:
    """Predicate over a subscriptions row that qualifies it for a bill.

    A NULL display name or system flag fails the predicate, as does any listed
    word occurring anywhere in the name (so 'Latest' is excluded by 'test').
    """
    name = F.col("display_name")
    words = tuple(policy.excluded_name_words) + tuple(extra_words)
    return (
        name.isNotNull()
        & ~contains_any(name, words)
        & F.col("is_system").isNotNull()
        & (F.col("is_system") != 1)
        & ~fold("subscription_id").isin(fold_values(policy.excluded_subscription_ids))
    )


def billable_subscriptions(subscriptions: DataFrame, policy: BillingPolicy) -> DataFrame:
    """Subscriptions that receive a bill, ids and names as stored."""
    return subscriptions.where(billable_condition(policy)).select("subscription_id", "display_name")


def total_subscriptions(subscriptions: DataFrame, policy: BillingPolicy) -> DataFrame:
    """Subscriptions counted in the provider-wide total: billable and not disabled."""
    cond = billable_condition(policy, tuple(policy.total_excluded_name_words))
    return subscriptions.where(cond).select("subscription_id", "display_name")


def excluded_subscriptions(subscriptions: DataFrame, policy: BillingPolicy) -> DataFrame:
    """Every subscription without a bill, with the first reason that applies."""
    name = F.col("display_name")
    reason = (
        F.when(fold("subscription_id").isin(fold_values(policy.excluded_subscription_ids)), "excluded_id")
        .when(name.isNull(), "no_name")
        .when(contains_any(name, policy.excluded_name_words), "excluded_name")
        .when(F.col("is_system") == 1, "system")
        .when(F.col("is_system").isNull(), "no_flag")
    )
    return (
        subscriptions.select(
            "subscription_id",
            reason.alias("reason"),
            first_matching_word(name, policy.excluded_name_words).alias("matched_word"),
        )
        .where(F.col("reason").isNotNull())
    )


def billable_meter(policy: BillingPolicy) -> Column:
    """Usage of a known, billable meter: NULL and excluded meter ids fail."""
    return F.col("meter_id").isNotNull() & ~fold("meter_id").isin(fold_values(policy.excluded_meter_ids))


def inside(start: dt.datetime, end: dt.datetime) -> Column:
    """Interval wholly inside ``[start, end]``, both ends inclusive."""
    return (F.col("usage_start") >= F.lit(start)) & (F.col("usage_end") <= F.lit(end))


def in_period(usage: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows wholly inside ``[start, end]``.

    On a usage table partitioned by ``usage_date`` the start bound is repeated
    on that column so earlier date partitions are never read. There is no upper
    bound on the date: a row that ends before it starts can lie in the period
    while starting after its end.
    """
    rows = usage.where(inside(start, end))
    if "usage_date" in usage.columns:
        rows = rows.where(F.col("usage_date") >= F.lit(start.date()))
    return rows


def with_folded_ids(usage: DataFrame) -> DataFrame:
    """Usage with subscription and meter ids folded in place."""
    return usage.withColumns({
        "subscription_id": fold("subscription_id"),
        "meter_id": fold("meter_id"),
    })


def period_usage(usage: DataFrame, subscriptions: DataFrame, policy: BillingPolicy,
                 start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Usage rows a period bills: billable subscription and meter, wholly inside.

    Copies of a record are kept; the period and meter filters run on raw
    columns so they reach the Parquet scan.
    """
    billable = billable_subscriptions(subscriptions, policy).select(
        fold("subscription_id").alias("subscription_id")
    )
    rows = in_period(usage, start, end).where(billable_meter(policy))
    rows = with_folded_ids(rows)
    return rows.join(
        _checked(billable, policy), "subscription_id", "left_semi"
    ).select(usage.columns)


def _checked(df: DataFrame, policy: BillingPolicy) -> DataFrame:
    from meterbill.operators.joins import broadcast_if_small

    return broadcast_if_small(df, policy.broadcast_max_rows)
