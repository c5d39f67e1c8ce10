"""Checks of the billing tables: duplicate keys, broken references, feed defects."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbill.functions.keys import fold, fold_values
from meterbill.policy import BillingPolicy
from meterbill.sources.tables import BillingTables


def duplicated_dimension_keys(tables: BillingTables) -> DataFrame:
    """Folded dimension keys held by more than one row; empty when all are unique.

    Price books are keyed by meter name and SKU, shown as 'name|sku'. Rows with
    a NULL key part are ignored.
    """
    specs = [
        ("subscriptions", tables.subscriptions, fold("subscription_id")),
        ("subscription_accounts", tables.accounts, fold("subscription_id")),
        ("meters", tables.meters, fold("meter_id")),
        ("meter_info", tables.meter_info, fold("meter_name")),
        ("discounts", tables.discounts, fold("account_code")),
        ("prices_gen1", tables.prices_gen1, F.concat(fold("meter_name"), F.lit("|"), fold("sku"))),
        ("prices_gen2", tables.prices_gen2, F.concat(fold("meter_name"), F.lit("|"), fold("sku"))),
    ]
    parts = [
        df.select(F.lit(name).alias("table_name"), key.alias("key_value"))
        .where(F.col("key_value").isNotNull())
        .groupBy("table_name", "key_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        for name, df, key in specs
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_usage(usage: DataFrame) -> DataFrame:
    """Usage ids delivered more than once, with arrival range and distinct versions."""
    # Grouping on every column (NULLs equal) counts distinct versions exactly.
    versions = usage.groupBy(*usage.columns).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("reported_at").alias("_first"),
        F.max("reported_at").alias("_last"),
    )
    return (
        versions.groupBy("usage_id")
        .agg(
            F.sum("_n").alias("copies"),
            F.min("_first").alias("first_reported"),
            F.max("_last").alias("last_reported"),
            F.count(F.lit(1)).alias("distinct_versions"),
        )
        .where(F.col("copies") > 1)
    )


def first_copies(usage: DataFrame) -> DataFrame:
    """One row per usage id (copies of a record are identical)."""
    return usage.dropDuplicates(["usage_id"])


def usage_quality_summary(tables: BillingTables, policy: BillingPolicy) -> DataFrame:
    """Counts of each defect in the usage feed, all checks listed."""
    u = tables.usage
    cap = policy.broadcast_max_rows
    from meterbill.operators.joins import broadcast_if_small

    subs = tables.subscriptions.select(fold("subscription_id").alias("_sub")).distinct().withColumn("_known_sub", F.lit(True))
    meters = tables.meters.select(fold("meter_id").alias("_meter")).distinct().withColumn("_known_meter", F.lit(True))
    rows = (
        u.withColumns({"_sub": fold("subscription_id"), "_meter": fold("meter_id"), "_loc": fold("location")})
        .join(broadcast_if_small(subs, cap), "_sub", "left")
        .join(broadcast_if_small(meters, cap), "_meter", "left")
    )
    known_locations = fold_values(policy.known_locations)

    def n(cond):
        return F.count_if(cond)

    checks = {
        "null_meter_id": n(F.col("meter_id").isNull()),
        "null_sku": n(F.col("sku").isNull()),
        "null_resource_id": n(F.col("resource_id").isNull()),
        "null_location": n(F.col("location").isNull()),
        "null_quantity": n(F.col("quantity").isNull()),
        "negative_quantity": n(F.col("quantity") < 0),
        "zero_quantity": n(F.col("quantity") == 0),
        "zero_length": n(F.col("usage_end") == F.col("usage_start")),
        "end_before_start": n(F.col("usage_end") < F.col("usage_start")),
        "unknown_location": n(F.col("_loc").isNotNull() & ~F.col("_loc").isin(known_locations)),
        "unknown_subscription": n(F.col("_known_sub").isNull()),
        "unknown_meter": n(F.col("meter_id").isNotNull() & F.col("_known_meter").isNull()),
        "late_arrival": n(F.col("reported_at") > F.col("usage_end") + F.expr("INTERVAL 24 HOURS")),
    }
    counted = rows.agg(
        *[c.alias(k) for k, c in checks.items()],
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("usage_id").alias("_ids"),
    )
    both = counted.withColumn("repeated_copies", F.col("_rows") - F.col("_ids"))
    names = list(checks) + ["repeated_copies"]
    order = [
        "null_meter_id", "null_sku", "null_resource_id", "null_location", "null_quantity",
        "negative_quantity", "zero_quantity", "zero_length", "end_before_start", "unknown_location",
        "repeated_copies", "unknown_subscription", "unknown_meter", "late_arrival",
    ]
    assert set(order) == set(names)
    stacked = F.array(*[F.struct(F.lit(k).alias("check_name"), F.col(k).cast("bigint").alias("row_count")) for k in order])
    return both.select(F.inline(stacked))


def orphan_references(tables: BillingTables) -> DataFrame:
    """Broken references between usage, subscriptions, accounts, discounts and meters."""

    def missing(check: str, referring: DataFrame, key, target: DataFrame, target_key) -> DataFrame:
        refs = referring.select(key.alias("missing_key")).where(F.col("missing_key").isNotNull())
        known = target.select(target_key.alias("missing_key")).where(F.col("missing_key").isNotNull()).distinct()
        return (
            refs.groupBy("missing_key").agg(F.count(F.lit(1)).alias("referring_rows"))
            .join(known, "missing_key", "left_anti")
            .select(F.lit(check).alias("check_name"), "missing_key", "referring_rows")
        )

    # Both usage checks come from one scan: each row yields its two keys.
    usage_keys = tables.usage.select(F.inline(F.array(
        F.struct(F.lit("usage_subscription").alias("check_name"), fold("subscription_id").alias("missing_key")),
        F.struct(F.lit("usage_meter").alias("check_name"), fold("meter_id").alias("missing_key")),
    ))).where(F.col("missing_key").isNotNull())
    counted = usage_keys.groupBy("check_name", "missing_key").agg(F.count(F.lit(1)).alias("referring_rows"))
    known = (
        tables.subscriptions.select(F.lit("usage_subscription").alias("check_name"), fold("subscription_id").alias("missing_key"))
        .unionByName(tables.meters.select(F.lit("usage_meter").alias("check_name"), fold("meter_id").alias("missing_key")))
        .where(F.col("missing_key").isNotNull())
        .distinct()
    )
    parts = [
        counted.join(known, ["check_name", "missing_key"], "left_anti").select("check_name", "missing_key", "referring_rows"),
        missing("subscription_account", tables.subscriptions, fold("subscription_id"), tables.accounts, fold("subscription_id")),
        missing("account_discount", tables.accounts, fold("account_code"), tables.discounts, fold("account_code")),
        missing("meter_info", tables.meters, fold("meter_name"), tables.meter_info, fold("meter_name")),
    ]
    return reduce(DataFrame.unionByName, parts)


def meter_name_conflicts(usage: DataFrame, meters: DataFrame) -> DataFrame:
    """Usage rows whose reported meter name differs from the catalogue name."""
    catalogue = meters.select(fold("meter_id").alias("meter_id"), F.rtrim("meter_name").alias("catalog_name"))
    reported = (
        usage.where(F.col("meter_id").isNotNull())
        .groupBy(fold("meter_id").alias("meter_id"), fold("meter_name").alias("reported_name"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return (
        reported.join(catalogue, "meter_id")
        .where(F.col("reported_name") != F.lower(F.col("catalog_name")))
        .select("meter_id", "reported_name", "catalog_name", "row_count")
    )


def price_book_differences(prices_gen1: DataFrame, prices_gen2: DataFrame) -> DataFrame:
    """Pair-by-pair comparison of the two books (full outer join on folded keys)."""
    g1 = prices_gen1.select(
        fold("meter_name").alias("meter_name"), fold("sku").alias("sku"),
        F.col("unit_price").alias("gen1_price"), F.col("category").alias("gen1_category"),
    )
    g2 = prices_gen2.select(
        fold("meter_name").alias("meter_name"), fold("sku").alias("sku"),
        F.col("unit_price").alias("gen2_price"), F.col("category").alias("gen2_category"),
    )
    both = g1.join(g2, ["meter_name", "sku"], "full_outer")
    has1 = F.col("gen1_price").isNotNull()
    has2 = F.col("gen2_price").isNotNull()
    status = (
        F.when(has1 & has2 & (F.col("gen1_price") == F.col("gen2_price")), "same")
        .when(has1 & has2, "differs")
        .when(has1, "gen1_only")
        .otherwise("gen2_only")
    )
    ratio = F.when(has1 & has2 & (F.col("gen1_price") != 0),
                   F.col("gen2_price").cast("double") / F.col("gen1_price").cast("double"))
    return both.select(
        "meter_name", "sku", "gen1_price", "gen2_price", "gen1_category", "gen2_category",
        status.alias("status"), ratio.alias("ratio"),
    )


def subscription_activity_span(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """First and last usage, record count and active days of each subscription."""
    known = subscriptions.select(fold("subscription_id").alias("subscription_id")).distinct().withColumn("known", F.lit(True))
    spans = (
        first_copies(usage)
        .withColumn("subscription_id", fold("subscription_id"))
        .groupBy("subscription_id")
        .agg(
            F.min("usage_start").alias("first_start"),
            F.max("usage_end").alias("last_end"),
            F.count(F.lit(1)).alias("records"),
            F.count_distinct(F.to_date("usage_start")).alias("active_days"),
        )
    )
    return spans.join(known, "subscription_id", "left").select(
        "subscription_id", "first_start", "last_end", "records", "active_days",
        F.coalesce("known", F.lit(False)).alias("known"),
    )


def daily_usage_rollup(usage: DataFrame) -> DataFrame:
    """Records, quantity and distinct resources per subscription, meter and day."""
    return (
        first_copies(usage)
        .select(
            fold("subscription_id").alias("subscription_id"),
            fold("meter_id").alias("meter_id"),
            F.to_date("usage_start").alias("usage_date"),
            "quantity", "resource_id",
        )
        .groupBy("subscription_id", "meter_id", "usage_date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("quantity").alias("quantity_sum"),
            F.count_distinct("resource_id").alias("resources"),
        )
    )


def hourly_load_profile(usage: DataFrame) -> DataFrame:
    """Load shape per reported meter name and hour of day, over one-hour records."""
    hourly = first_copies(usage).where(
        F.col("usage_end") == F.col("usage_start") + F.expr("INTERVAL 1 HOUR")
    )
    return (
        hourly.groupBy(fold("meter_name").alias("meter_name"), F.hour("usage_start").alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("quantity").alias("quantity_sum"),
            F.count("quantity").alias("_n"),
        )
        .select(
            "meter_name", F.col("hour_of_day").cast("int"), "records", "quantity_sum",
            (F.col("quantity_sum").cast("double") / F.col("_n")).alias("avg_quantity"),
        )
    )


def straddling_usage(usage: DataFrame, day: int = 26) -> DataFrame:
    """One row per usage row and each cut-over strictly inside its interval."""
    from meterbill.functions.periods import cutover_col, first_cutover_at_or_after, last_cutover_at_or_before

    first = last_cutover_at_or_before(F.col("usage_start"), day) + 1
    last = first_cutover_at_or_after(F.col("usage_end"), day) - 1
    return (
        usage.where(F.col("usage_end") > F.col("usage_start"))
        .withColumns({"_a": first, "_b": last})
        .where(F.col("_a") <= F.col("_b"))
        .withColumn("_k", F.explode(F.sequence("_a", "_b")))
        .withColumn("cutover", cutover_col(F.col("_k"), day))
        .where((F.col("cutover") > F.col("usage_start")) & (F.col("cutover") < F.col("usage_end")))
        .select("usage_id", fold("subscription_id").alias("subscription_id"), "usage_start", "usage_end",
                "cutover", "quantity")
    )
