"""Rating: price every billable usage row and apply the account's discount.

The plan is one star join. The usage rows meet three small dimensions:

* ``subscription_terms``: one row per billable subscription holding its
  account, discount multipliers and price book (derived from its home row);
* ``price_books``: both books stacked and keyed by book, meter name and SKU;
* ``meter_catalogue``: catalogue meter names with their descriptions.

Each dimension is broadcast behind a row-count check; otherwise it is a shuffle
join in which adaptive execution splits a hot subscription's partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbill.functions.formatting import discount_label
from meterbill.functions.keys import fold, fold_values
from meterbill.operators.eligibility import billable_subscriptions
from meterbill.operators.joins import broadcast_if_small
from meterbill.policy import BillingPolicy
from meterbill.schemas import BILL_LINE_COLUMNS
from meterbill.sources.tables import BillingTables


def book_of_location(location: Column, policy: BillingPolicy) -> Column:
    """Book of a folded location: gen2 regions, else gen1 (also NULL and unknown)."""
    return F.when(location.isin(fold_values(policy.gen2_locations)), "gen2").otherwise("gen1")


def row_book(location: Column, policy: BillingPolicy) -> Column:
    """Book of a single row's own folded location; NULL outside both books."""
    return (
        F.when(location.isin(fold_values(policy.gen1_locations)), "gen1")
        .when(location.isin(fold_values(policy.gen2_locations)), "gen2")
    )


def home_locations(usage: DataFrame, policy: BillingPolicy) -> DataFrame:
    """Each subscription's location and price book from its earliest row.

    The earliest row is by ``usage_start`` then ``usage_id`` over all history;
    the aggregate combines partially before the shuffle, so a hot subscription
    costs no more than any other.
    """
    rows = usage.select(
        fold("subscription_id").alias("subscription_id"),
        fold("location").alias("location"),
        F.struct("usage_start", "usage_id").alias("order_key"),
    )
    home = rows.groupBy("subscription_id").agg(
        F.min_by("location", "order_key").alias("home_location")
    )
    return home.withColumn("price_book", book_of_location(F.col("home_location"), policy))


def earliest_rows(usage: DataFrame) -> DataFrame:
    """Each subscription's earliest row (by start, then id): its start, id and folded
    location. Two such tables merge by taking the earlier row per subscription,
    so the home table can be kept up to date batch by batch."""
    rows = usage.select(
        fold("subscription_id").alias("subscription_id"),
        F.struct("usage_start", "usage_id", fold("location").alias("location")).alias("r"),
    )
    return rows.groupBy("subscription_id").agg(F.min("r").alias("r")).select("subscription_id", "r.*")


def merge_earliest(old: DataFrame, new: DataFrame) -> DataFrame:
    """The earlier of two earliest-row tables, per subscription."""
    both = old.unionByName(new).select(
        "subscription_id", F.struct("usage_start", "usage_id", "location").alias("r")
    )
    return both.groupBy("subscription_id").agg(F.min("r").alias("r")).select("subscription_id", "r.*")


def home_from_earliest(earliest: DataFrame, policy: BillingPolicy) -> DataFrame:
    """Home location and price book from an earliest-row table."""
    return earliest.select(
        "subscription_id", F.col("location").alias("home_location"),
        book_of_location(F.col("location"), policy).alias("price_book"),
    )


def price_books(prices_gen1: DataFrame, prices_gen2: DataFrame) -> DataFrame:
    """Both price books stacked, keyed by book and folded meter name and SKU."""

    def tagged(df: DataFrame, book: str) -> DataFrame:
        return df.select(
            F.lit(book).alias("price_book"),
            fold("meter_name").alias("meter_key"),
            fold("sku").alias("sku_key"),
            "category",
            "unit_price",
        )

    return tagged(prices_gen1, "gen1").unionByName(tagged(prices_gen2, "gen2"))


def meter_catalogue(meters: DataFrame, meter_info: DataFrame) -> DataFrame:
    """Catalogue meter id -> printed name and unit description (both required)."""
    m = meters.select(
        fold("meter_id").alias("meter_id"),
        F.rtrim("meter_name").alias("catalog_name"),
        fold("meter_name").alias("catalog_key"),
    )
    i = meter_info.select(fold("meter_name").alias("catalog_key"), F.rtrim("meter_desc").alias("meter_desc"))
    return m.join(i, "catalog_key").select("meter_id", "catalog_name", "meter_desc")


def subscription_terms(tables: BillingTables, policy: BillingPolicy, home: DataFrame) -> DataFrame:
    """One row per billable subscription with an account, a discount row and a book."""
    billable = billable_subscriptions(tables.subscriptions, policy).select(
        fold("subscription_id").alias("subscription_id"), "display_name"
    )
    accounts = tables.accounts.select(
        fold("subscription_id").alias("subscription_id"),
        "account_code",
        fold("account_code").alias("account_key"),
    )
    factor_cols = [col for _, col in policy.category_columns]
    discounts = tables.discounts.select(fold("account_code").alias("account_key"), *factor_cols)
    return (
        billable.join(accounts, "subscription_id")
        .join(discounts, "account_key")
        .join(home.select("subscription_id", "price_book"), "subscription_id")
        .drop("account_key")
    )


def discount_factor(category: Column, policy: BillingPolicy) -> Column:
    """The account's multiplier for a line's category; NULL for other categories."""
    folded = fold(category)
    expr = None
    for name, col in policy.category_columns:
        cond = folded == name.lower()
        expr = F.when(cond, F.col(col)) if expr is None else expr.when(cond, F.col(col))
    return expr


def rate(rows: DataFrame, terms: DataFrame, books: DataFrame, catalogue: DataFrame,
         policy: BillingPolicy, keep: tuple[str, ...] = (), checked: bool = False) -> DataFrame:
    """Join folded usage rows to the three dimensions and compute the line values.

    ``rows`` must carry folded ``subscription_id`` and ``meter_id``. Unmatched rows
    leave no line; several matching price rows repeat the line. Costs are exact
    decimals: quantity(20,10) x price(11,6) x factor(5,4) fits decimal(38,20).
    With ``checked`` the dimensions have already been through the size check.
    """
    if not checked:
        cap = policy.broadcast_max_rows
        terms, books, catalogue = (broadcast_if_small(d, cap) for d in (terms, books, catalogue))
    priced = (
        rows.join(terms, "subscription_id")
        .withColumns({"meter_key": fold("meter_name"), "sku_key": fold("sku")})
        .join(books, ["price_book", "meter_key", "sku_key"])
        .join(catalogue, "meter_id")
    )
    priced = priced.withColumn("factor", discount_factor(F.col("category"), policy))
    base = F.col("quantity") * F.col("unit_price")
    factor = F.col("factor")
    lines = priced.select(
        "usage_id",
        "subscription_id",
        "account_code",
        "meter_id",
        F.col("catalog_name").alias("meter_name"),
        "meter_desc",
        "category",
        "sku",
        "resource_id",
        "usage_start",
        "usage_end",
        "quantity",
        F.round("unit_price", 4).cast("decimal(9,4)").alias("list_price"),
        base.cast("decimal(32,16)").alias("base_cost"),
        discount_label(factor).alias("discount_label"),
        (base * factor).cast("decimal(38,20)").alias("final_cost"),
        "price_book",
        *keep,
    )
    return lines


def line_columns(lines: DataFrame, *extra: str) -> DataFrame:
    """Bill lines in their published column order, plus ``extra`` columns."""
    return lines.select(*BILL_LINE_COLUMNS, *extra)
