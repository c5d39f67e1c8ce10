"""Settlement of months that were billed before all their usage was known.

A record has versions: as first reported, and as each correction restates it. A version
holds from the moment it is reported until a later one is. Two questions are asked of
every billed month: what did its run know, and what is known now? Both are answered in
one pass. Moments are counted in monthly runs, with one more number for now, so each
version has a first run that knew it and a first run that no longer used it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbill.functions.keys import fold
from meterbill.functions.periods import as_date, first_cutover_at_or_after, month_index, month_number
from meterbill.operators.eligibility import billable_meter, with_folded_ids
from meterbill.operators.joins import broadcast_if_small
from meterbill.operators.rating import book_of_location, rate
from meterbill.operators.totals import minus
from meterbill.plans.context import DEFAULT_REBILL_RUNS, BillingJob
from meterbill.schemas import USAGE_DDL, struct_of
from meterbill.session import stored
from meterbill.sources.tables import table_path


def usage_versions(usage: DataFrame, corrections: DataFrame, run_from: Column, run_until: Column, max_broadcast_rows: int) -> DataFrame:
    """Every version of every usage record, with the runs in which it counts.

    ``run_from`` and ``run_until`` turn the columns ``reported_at`` and ``until`` into run
    numbers, the latter into the number after now where ``until`` is NULL. A version
    counts in run ``k`` if ``known <= k < replaced``. ``copies`` is NULL for records as
    first reported, which are rows of their own. For a correction, which stands for all
    copies of its record, it lists the runs from which each copy was known.
    """
    issued = corrections.dropDuplicates(["correction_id"])
    newer = Window.partitionBy("usage_id").orderBy(F.desc("correction_id")).rowsBetween(Window.unboundedPreceding, -1)
    restated = stored(issued.withColumn("until", F.min("reported_at").over(newer)), "corrections")
    first = broadcast_if_small(restated.groupBy("usage_id").agg(F.min("reported_at").alias("until")), max_broadcast_rows)
    copies = usage.join(first.select("usage_id"), "usage_id").groupBy("usage_id").agg(F.collect_list(run_from).alias("copies"))
    columns = [c for c in usage.columns if c != "reported_at"]
    reported = usage.join(first, "usage_id", "left").withColumn("copies", F.lit(None).cast("array<int>"))
    corrected = restated.join(copies, "usage_id", "left").withColumn("copies", F.coalesce("copies", F.array().cast("array<int>")))
    versions = reported.unionByName(corrected.drop("correction_id"))
    return versions.select(*columns, "copies", run_from.alias("known"), run_until.alias("replaced")).where("known < replaced")


def homes_by_run(versions: DataFrame) -> DataFrame:
    """Each subscription's home location by what each run knew: subscription_id, run, location."""
    earliest = F.min(F.struct("usage_start", "usage_id", fold("location").alias("location"))).alias("home")
    spans = versions.groupBy(fold("subscription_id").alias("subscription_id"), "known", "replaced").agg(earliest)
    runs = spans.withColumn("run", F.explode(F.expr("sequence(known, replaced - 1)")))
    return runs.groupBy("subscription_id", "run").agg(F.min("home").alias("home")).select("subscription_id", "run", "home.location")


def settle(job: BillingJob, corrections: DataFrame, first_run=None, last_run=None) -> DataFrame:
    """What every subscription was billed for each month, what was due, and the difference where there is one.

    Months run from ``first_run`` to ``last_run``, each on the same day of the month at
    00:00. Corrections that are delivered again change nothing.
    """
    first_run, last_run = as_date(first_run or DEFAULT_REBILL_RUNS[0]), last_run or DEFAULT_REBILL_RUNS[1]
    now = month_number(last_run) + 1

    def run_number(moment: str) -> Column:
        number = F.greatest(first_cutover_at_or_after(F.col(moment), first_run.day), F.lit(month_number(first_run)))
        return F.least(number, F.lit(now)).cast("int")

    policy = job.policy
    versions = usage_versions(
        job.tables.usage, corrections, run_number("reported_at"),
        F.when(F.col("until").isNull(), F.lit(now + 1)).otherwise(run_number("until")), policy.broadcast_max_rows)
    homes = stored(homes_by_run(versions).withColumn("book", book_of_location(F.col("location"), policy)), "homes-by-run")

    def counted(run: Column) -> Column:
        """How many rows a version stands for in a run."""
        copies = F.size(F.filter("copies", lambda known: known <= run))
        return F.when((F.col("known") <= run) & (run < F.col("replaced")), F.when(F.col("copies").isNull(), 1).otherwise(F.greatest(copies, F.lit(1)))).otherwise(0)

    rows = with_folded_ids(job.period_rows(versions.where(billable_meter(policy)), first_run, last_run))
    run = (month_index(F.col("period_start")) + 1).cast("int")
    seen = rows.withColumn("run", run).withColumns({"billed": counted(F.col("run")), "due": counted(F.lit(now))})
    then = broadcast_if_small(homes.select("subscription_id", "run", F.col("book").alias("book_then")), policy.broadcast_max_rows)
    today = broadcast_if_small(homes.where(F.col("run") == now).select("subscription_id", F.col("book").alias("book_now")), policy.broadcast_max_rows)
    both = seen.join(then, ["subscription_id", "run"], "left").join(today, "subscription_id", "left")
    # One rating serves both questions unless the subscription's price book has changed.
    nothing = F.lit(0)
    ratings = F.when(F.col("book_then") == F.col("book_now"), F.array(
        F.struct(F.col("book_then").alias("price_book"), F.col("billed").alias("n_billed"), F.col("due").alias("n_due")))).otherwise(F.array(
            F.struct(F.col("book_then").alias("price_book"), F.col("billed").alias("n_billed"), nothing.alias("n_due")),
            F.struct(F.col("book_now").alias("price_book"), nothing.alias("n_billed"), F.col("due").alias("n_due"))))
    priced = both.select("*", F.inline(ratings)).drop("book_then", "book_now", "billed", "due").where("n_billed + n_due > 0")
    repeated = priced.withColumn("copy", F.explode(F.expr("sequence(1, greatest(n_billed, n_due))")))

    known = homes.select("subscription_id", F.col("book").alias("price_book")).dropDuplicates(["subscription_id"])
    terms, books, catalogue = job.dimensions(home=known)
    lines = rate(repeated, terms.drop("price_book"), books, catalogue, policy,
                 ("period_start", "copy", "n_billed", "n_due"), checked=True)

    def total(copies: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("copy") <= F.col(copies), F.col("final_cost"))), F.lit(0)).cast("decimal(38,20)")

    return lines.groupBy("subscription_id", "period_start").agg(
        total("n_billed").alias("billed_total"), total("n_due").alias("due_total")).where("billed_total <> due_total").withColumn(
        "adjustment", minus(F.col("due_total"), F.col("billed_total"), 20))


def settle_billed_months(spark: SparkSession, tables_dir: str, first_run=None, last_run=None, policy=None) -> DataFrame:
    """Credits and charges for months already billed, after late and corrected usage."""
    job = BillingJob.open(spark, tables_dir, last_run, policy)
    corrections = spark.read.schema(struct_of(f"correction_id BIGINT, {USAGE_DDL}")).parquet(table_path(tables_dir, "usage_corrections"))
    return settle(job, corrections, first_run, last_run)
