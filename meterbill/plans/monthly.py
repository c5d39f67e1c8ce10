"""Jobs of one monthly billing run.

Every job takes ``(spark, tables_dir)`` plus an optional run date and policy,
and returns a lazily planned DataFrame.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbill.functions.keys import fold, fold_values
from meterbill.operators import eligibility, reports, totals
from meterbill.operators.rating import line_columns
from meterbill.plans.context import BillingJob


def billable_subscriptions(spark: SparkSession, tables_dir: str, policy=None) -> DataFrame:
    """Subscriptions that receive a bill (ids and names as stored)."""
    job = BillingJob.open(spark, tables_dir, policy=policy)
    return eligibility.billable_subscriptions(job.tables.subscriptions, job.policy)


def excluded_subscriptions(spark: SparkSession, tables_dir: str, policy=None) -> DataFrame:
    """Subscriptions without a bill and the first reason why."""
    job = BillingJob.open(spark, tables_dir, policy=policy)
    return eligibility.excluded_subscriptions(job.tables.subscriptions, job.policy)


def period_usage(spark: SparkSession, tables_dir: str, run_date=None, policy=None) -> DataFrame:
    """The month's billable usage rows, ids folded, copies kept."""
    job = BillingJob.open(spark, tables_dir, run_date, policy)
    start, end = job.period
    return eligibility.period_usage(job.tables.usage, job.tables.subscriptions, job.policy, start, end)


def home_locations(spark: SparkSession, tables_dir: str, policy=None) -> DataFrame:
    """Home location and price book of every subscription seen in usage."""
    job = BillingJob.open(spark, tables_dir, policy=policy)
    return job.home.select("subscription_id", "home_location", "price_book")


def rate_usage(spark: SparkSession, tables_dir: str, run_date=None, policy=None) -> DataFrame:
    """Bill lines of the month for every billable subscription."""
    return BillingJob.open(spark, tables_dir, run_date, policy).published_lines()


def single_subscription_bill(spark: SparkSession, tables_dir: str,
                             subscription_id: str = "3F2A9C1E-7B4D-4E8A-9C61-5D0E2B7F4A13 ",
                             run_date=None, policy=None) -> DataFrame:
    """One subscription's bill lines, rated exactly as in the full run.

    The filter on the folded id is applied to usage before the joins; the price
    book still comes from the subscription's earliest row over all history.
    """
    job = BillingJob.open(spark, tables_dir, run_date, policy)
    key = fold_values([subscription_id])[0]
    one = job.tables.with_usage(job.tables.usage.where(fold("subscription_id") == key))
    return line_columns(job.lines(tables=one, home=job.home.where(F.col("subscription_id") == key)))


def bill_as_of_run(spark: SparkSession, tables_dir: str, run_date=None, policy=None) -> DataFrame:
    """The month's lines as the original run saw them: usage reported by 00:00 of
    the run date, home locations included."""
    job = BillingJob.open(spark, tables_dir, run_date, policy)
    seen = job.tables.usage.where(F.col("reported_at") <= F.lit(job.run_moment))
    view = job.tables.with_usage(seen)
    from meterbill.operators.rating import home_locations as homes

    return line_columns(job.lines(tables=view, home=homes(seen, job.policy)))


def bill_totals(spark: SparkSession, tables_dir: str, run_date=None, policy=None) -> DataFrame:
    """Per-bill summary: name, account, observed period, counts and totals."""
    job = BillingJob.open(spark, tables_dir, run_date, policy)
    return totals.bill_totals(job.lines(), job.tables.subscriptions)


def meter_subtotals(spark: SparkSession, tables_dir: str, run_date=None, policy=None) -> DataFrame:
    """Discounted subtotal of each bill per meter id."""
    job = BillingJob.open(spark, tables_dir, run_date, policy)
    return totals.meter_subtotals(job.lines())


def account_totals(spark: SparkSession, tables_dir: str, run_date=None, policy=None) -> DataFrame:
    """Bills rolled up to folded billing accounts."""
    job = BillingJob.open(spark, tables_dir, run_date, policy)
    return totals.account_totals(job.lines())


def category_totals(spark: SparkSession, tables_dir: str, run_date=None, policy=None) -> DataFrame:
    """Each account's month by price category, before and after discount."""
    job = BillingJob.open(spark, tables_dir, run_date, policy)
    lines = job.lines().withColumns({"account_code": fold("account_code"), "category": fold("category")})
    return totals.grouped_costs(lines, ["account_code", "category"])


def provider_total_report(spark: SparkSession, tables_dir: str, run_date=None, policy=None) -> DataFrame:
    """Provider-wide undiscounted total of the month per book, with its sentence."""
    job = BillingJob.open(spark, tables_dir, run_date, policy)
    start, end = job.period
    sums = totals.provider_totals(job.tables, job.policy, start, end)
    return sums.select(
        "gen1_total", "gen2_total", "provider_total",
        reports.provider_sentence(job.month, job.policy).alias("summary_line"),
    )


def _run_folder(job: BillingJob) -> str:
    from meterbill.plans.delivery import output_uri

    return f"{output_uri(job.spark)}/{job.run_date.isoformat()}"


def bill_statements(spark: SparkSession, tables_dir: str, run_date=None, policy=None) -> DataFrame:
    """Text statement lines of every bill with lines.

    Also writes each bill's statement as one text file,
    ``<output>/<run date>/statements/<subscription_id>/UsageBillInfo<date>.txt``.
    """
    from meterbill.session import stored
    from meterbill.sources.sinks import write_bill_files

    job = BillingJob.open(spark, tables_dir, run_date, policy)
    statements = stored(reports.bill_statements(job.lines(), job.tables.subscriptions, job.policy), "statements")
    name = f"{job.policy.statement_file_stem}{job.run_date.isoformat()}.txt"
    write_bill_files(statements.withColumn("file", F.lit(name)), f"{_run_folder(job)}/statements")
    return statements


def bill_detail_export(spark: SparkSession, tables_dir: str, run_date=None, policy=None) -> DataFrame:
    """Itemised detail rows of every bill, formatted as written to the CSV files.

    Also writes one ';'-separated CSV with a header per billable subscription
    (header only for a bill without lines),
    ``<output>/<run date>/detail/<subscription_id>/BillingDetails<date>.csv``.
    """
    from meterbill.session import stored
    from meterbill.sources.sinks import write_bill_files

    job = BillingJob.open(spark, tables_dir, run_date, policy)
    detail = stored(reports.detail_rows(job.lines(), job.policy), "detail-rows")
    billable = eligibility.billable_subscriptions(job.tables.subscriptions, job.policy)
    name = f"{job.policy.detail_file_stem}{job.run_date.isoformat()}.csv"
    csv = reports.detail_csv_lines(detail, billable).withColumn("file", F.lit(name))
    write_bill_files(csv, f"{_run_folder(job)}/detail")
    return detail


def billing_summary_file(spark: SparkSession, tables_dir: str, run_date=None, policy=None) -> DataFrame:
    """The month's summary: provider sentence, then every bill's total line.

    Also writes it as one text file, ``<output>/<run date>/TotalCost-<Month>.txt``.
    """
    import uuid

    from meterbill.session import stored
    from meterbill.sources.sinks import deliver_single_text

    job = BillingJob.open(spark, tables_dir, run_date, policy)
    start, end = job.period
    provider = totals.provider_totals(job.tables, job.policy, start, end).select(
        reports.provider_sentence(job.month, job.policy).alias("summary_line")
    )
    statements = reports.bill_statements(job.lines(), job.tables.subscriptions, job.policy)
    billable = eligibility.billable_subscriptions(job.tables.subscriptions, job.policy)
    summary = stored(reports.summary_lines(provider, statements, billable), "summary")
    deliver_single_text(summary, _run_folder(job), f"{job.policy.summary_file_stem}{job.month}.txt",
                        uuid.uuid4().hex[:12])
    return summary


def bundle_names(spark: SparkSession, tables_dir: str, run_date=None, policy=None) -> DataFrame:
    """Output folder name of every billable bill and how many bills share it."""
    job = BillingJob.open(spark, tables_dir, run_date, policy)
    billable = eligibility.billable_subscriptions(job.tables.subscriptions, job.policy)
    return reports.bundle_names(billable, job.tables.accounts, job.bundle_suffix)


def discount_schedule(spark: SparkSession, tables_dir: str, policy=None) -> DataFrame:
    """Each account's multiplier and discount label per category."""
    job = BillingJob.open(spark, tables_dir, policy=policy)
    return reports.discount_schedule(job.tables.discounts, job.policy)


def bill_reconciliation(spark: SparkSession, tables_dir: str, run_date=None, policy=None) -> DataFrame:
    """Provider total against the sum of the bills, per price book."""
    job = BillingJob.open(spark, tables_dir, run_date, policy)
    start, end = job.period
    provider = totals.provider_totals(job.tables, job.policy, start, end)
    provider = provider.select(F.inline(F.array(
        F.struct(F.lit("gen1").alias("price_book"), F.col("gen1_total").alias("provider_base")),
        F.struct(F.lit("gen2").alias("price_book"), F.col("gen2_total").alias("provider_base")),
    )))
    bills = job.lines().groupBy("price_book").agg(
        F.sum("base_cost").alias("bills_base"), F.sum("final_cost").alias("bills_final")
    )
    zero16 = F.lit(0).cast("decimal(38,16)")
    return provider.join(bills, "price_book", "left").select(
        "price_book",
        "provider_base",
        F.coalesce("bills_base", zero16).alias("bills_base"),
        F.coalesce("bills_final", F.lit(0).cast("decimal(38,20)")).alias("bills_final"),
        totals.minus(F.col("provider_base"), F.coalesce("bills_base", zero16), 16).alias("gap"),
    )


def late_usage_adjustments(spark: SparkSession, tables_dir: str, run_date=None, policy=None) -> DataFrame:
    """Per subscription, the month's lines reported after the run and their cost."""
    job = BillingJob.open(spark, tables_dir, run_date, policy)
    late = job.lines(keep=("reported_at",)).where(F.col("reported_at") > F.lit(job.run_moment))
    return late.groupBy("subscription_id").agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.sum("base_cost").alias("late_base_cost"),
        F.sum("final_cost").alias("late_final_cost"),
    )


def unbilled_usage_report(spark: SparkSession, tables_dir: str, run_date=None, policy=None) -> DataFrame:
    """Every usage row of a billable subscription touching the month that is on no
    bill, with the first reason that applies."""
    from meterbill.operators.leakage import unbilled_rows

    job = BillingJob.open(spark, tables_dir, run_date, policy)
    return unbilled_rows(job)


def meter_cost_share(spark: SparkSession, tables_dir: str, run_date=None, policy=None) -> DataFrame:
    """The month's list-price revenue per catalogue meter name and its share."""
    job = BillingJob.open(spark, tables_dir, run_date, policy)
    per_name = job.lines().groupBy("meter_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("base_cost").alias("base_total")
    )
    # One row per catalogue name, so the grand total is a window over a tiny table.
    per_name = per_name.withColumn("_all", F.sum("base_total").over(Window.partitionBy()))
    return per_name.select(
        "meter_name", "lines", "base_total",
        F.when(F.col("_all") != 0, F.col("base_total").cast("double") / F.col("_all").cast("double"))
        .alias("share"),
    )


def resource_cost_ranking(spark: SparkSession, tables_dir: str, run_date=None, policy=None) -> DataFrame:
    """Each subscription's five most expensive resources of the month."""
    job = BillingJob.open(spark, tables_dir, run_date, policy)
    per_resource = (
        job.lines().where(F.col("resource_id").isNotNull())
        .groupBy("subscription_id", "resource_id").agg(F.sum("final_cost").alias("resource_total"))
        .where(F.col("resource_total").isNotNull())
    )
    w = Window.partitionBy("subscription_id").orderBy(F.desc("resource_total"), "resource_id")
    return (
        per_resource.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 5)
        .select("subscription_id", F.col("rank").cast("int"), "resource_id", "resource_total")
    )


def book_mismatch_usage(spark: SparkSession, tables_dir: str, run_date=None, policy=None) -> DataFrame:
    """Subscriptions with lines priced from another book than their row's region implies."""
    from meterbill.operators.rating import row_book

    job = BillingJob.open(spark, tables_dir, run_date, policy)
    lines = job.lines(keep=("location",))
    own = row_book(fold("location"), job.policy)
    return (
        lines.where(own.isNotNull() & (own != F.col("price_book")))
        .groupBy("subscription_id")
        .agg(
            F.min("price_book").alias("price_book"),
            F.count(F.lit(1)).alias("mismatched_lines"),
            F.sum("base_cost").alias("mismatched_base"),
        )
    )


def regional_revenue(spark: SparkSession, tables_dir: str, run_date=None, policy=None) -> DataFrame:
    """The month's billed revenue by usage region and price category."""
    job = BillingJob.open(spark, tables_dir, run_date, policy)
    lines = job.lines(keep=("location",)).withColumns(
        {"location": fold("location"), "category": fold("category")}
    )
    return totals.grouped_costs(lines, ["location", "category"])


def rerate_with_price_change(spark: SparkSession, tables_dir: str, run_date=None, policy=None,
                             category: str = "Compute", multiplier: str = "1.12") -> DataFrame:
    """What-if: every subscription's total with one category's prices multiplied.

    Lines, books and discounts stay as in the run; only the unit price of rows of
    ``category`` changes, exactly and unrounded. ``multiplier`` is below 10 and has
    four decimals at most.
    """
    if round(Decimal(multiplier), 4) != Decimal(multiplier):
        raise ValueError(f"multiplier {multiplier} has more than four decimals")
    job = BillingJob.open(spark, tables_dir, run_date, policy)
    lines = job.lines(keep=("unit_price", "factor"))
    price = F.col("unit_price").cast("decimal(13,8)")
    raised = F.when(
        fold("category") == category.lower(),
        (F.col("unit_price") * F.lit(multiplier).cast("decimal(5,4)")).cast("decimal(13,8)"),
    ).otherwise(price)
    new_final = ((F.col("quantity") * raised).cast("decimal(32,18)") * F.col("factor")).cast("decimal(38,22)")
    agg = lines.groupBy("subscription_id").agg(
        F.sum("final_cost").alias("current_total"), F.sum(new_final).alias("new_total")
    )
    return agg.select(
        "subscription_id", "current_total", "new_total",
        totals.minus(F.col("new_total"), F.col("current_total"), 22).alias("delta"),
    )


def resource_group_costs(spark: SparkSession, tables_dir: str, run_date=None, policy=None) -> DataFrame:
    """The month's bills charged back to resource groups parsed from resource paths."""
    job = BillingJob.open(spark, tables_dir, run_date, policy)
    group = F.lower(F.regexp_extract(F.col("resource_id"), r"(?i)/resourceGroups/([^/]+)", 1))
    lines = job.lines().withColumn("resource_group", F.when(group != "", group))
    return totals.grouped_costs(lines, ["subscription_id", "resource_group"])


def approx_cost_quantiles(spark: SparkSession, tables_dir: str, run_date=None, policy=None,
                          accuracy: int = 10_000) -> DataFrame:
    """Median and upper percentiles of line cost per category, from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per category and task, so a
    category of any size costs constant memory; its rank error is 1/accuracy.
    """
    job = BillingJob.open(spark, tables_dir, run_date, policy)
    lines = job.lines().where(F.col("final_cost").isNotNull() & F.col("category").isNotNull())
    cost = F.col("final_cost").cast("double")
    q = F.percentile_approx(cost, [0.5, 0.9, 0.99], accuracy)
    return (
        lines.withColumn("category", fold("category"))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select("category", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))
    )


def bill_line_sample(spark: SparkSession, tables_dir: str, run_date=None, policy=None,
                     per_bill: int = 5, seed: int = 17) -> DataFrame:
    """A random audit sample of up to ``per_bill`` lines from every bill.

    Each line gets a pseudo-random key; the ``per_bill`` smallest keys per bill win. A
    per-bill top-k keeps only k rows per group in memory, so a huge bill costs no
    more than a small one.
    """
    job = BillingJob.open(spark, tables_dir, run_date, policy)
    lines = line_columns(job.lines())
    # A hash of the seed and the whole line is a random key that a retried task
    # reproduces exactly; copies tie and are drawn as separate lines.
    lines = lines.withColumn("_r", F.xxhash64(F.lit(seed), *lines.columns))
    w = Window.partitionBy("subscription_id").orderBy("_r")
    return lines.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= per_bill).drop("_r", "_k")


def billing_periods(spark: SparkSession, tables_dir: str, policy=None) -> DataFrame:
    """Period bounds and run labels for every date on which usage starts, taken as a run date."""
    from meterbill.functions.periods import period_bounds_of_date

    job = BillingJob.open(spark, tables_dir, policy=policy)
    dates = job.tables.usage.select(F.to_date("usage_start").alias("run_date")).distinct()
    start, end = period_bounds_of_date(F.col("run_date"), job.policy.cutover_day)
    month = F.date_format("run_date", "MMMM")
    return dates.select(
        "run_date",
        start.alias("period_start"),
        end.alias("period_end"),
        month.alias("month_label"),
        F.concat(month, F.lit("-"), F.date_format("run_date", "yyyy")).alias("bundle_suffix"),
        F.date_format("run_date", "yyyy-MM-dd").alias("iso_date"),
    )


def check_dimension_keys(spark: SparkSession, tables_dir: str, policy=None) -> DataFrame:
    """Dimension keys held by more than one row after folding."""
    from meterbill.operators.quality import duplicated_dimension_keys

    job = BillingJob.open(spark, tables_dir, policy=policy)
    return duplicated_dimension_keys(job.tables)


__all__ = [
    "billable_subscriptions", "excluded_subscriptions", "period_usage", "home_locations", "rate_usage",
    "single_subscription_bill", "bill_as_of_run", "bill_totals", "meter_subtotals", "account_totals",
    "category_totals", "provider_total_report", "bill_statements", "bill_detail_export",
    "billing_summary_file", "bundle_names", "discount_schedule", "bill_reconciliation",
    "late_usage_adjustments", "unbilled_usage_report", "meter_cost_share", "resource_cost_ranking",
    "book_mismatch_usage", "regional_revenue", "rerate_with_price_change", "resource_group_costs",
    "approx_cost_quantiles", "bill_line_sample", "billing_periods", "check_dimension_keys",
]
