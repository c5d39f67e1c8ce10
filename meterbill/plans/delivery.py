"""Jobs that write and deliver bill outputs, and that maintain stored tables."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill.functions.keys import fold
from meterbill.operators import eligibility, reports, totals
from meterbill.operators.quality import duplicated_dimension_keys
from meterbill.operators.rating import line_columns
from meterbill.plans.context import BillingJob
from meterbill.session import scratch_path, shared_dir, stored
from meterbill.sources import sinks, stores
from meterbill.sources.deliveries import Deliveries
from meterbill.sources.readers import read_lines, split_records
from meterbill.sources.versions import VersionedTable

OUTPUT_URI_CONF = "spark.meterbill.outputUri"


def output_uri(spark: SparkSession) -> str:
    """Where bills are delivered: ``spark.meterbill.outputUri`` or the shared folder."""
    return spark.conf.get(OUTPUT_URI_CONF, None) or f"{shared_dir(spark)}/deliveries"


class MonthlyOutputs:
    """All outputs of one monthly run, built from one stored copy of the bill lines.

    Parts are planned on first use; the one-row provider total and the summary
    lines are checkpointed so every later use reads them instead of usage.
    """

    def __init__(self, job: BillingJob, lines: DataFrame):
        self.job = job
        self.lines = lines
        self.billable = eligibility.billable_subscriptions(job.tables.subscriptions, job.policy)

    @cached_property
    def provider(self) -> DataFrame:
        shared_dir(self.job.spark)
        start, end = self.job.period
        return stored(totals.provider_totals(self.job.tables, self.job.policy, start, end), "provider-total")

    @cached_property
    def statements(self) -> DataFrame:
        return reports.bill_statements(self.lines, self.job.tables.subscriptions, self.job.policy)

    @cached_property
    def detail(self) -> DataFrame:
        return reports.detail_rows(self.lines, self.job.policy)

    @cached_property
    def summary(self) -> DataFrame:
        shared_dir(self.job.spark)
        lines = reports.summary_lines(
            self.provider.select(reports.provider_sentence(self.job.month, self.job.policy).alias("summary_line")),
            self.statements,
            self.billable,
        )
        return stored(lines, "summary-lines")

    @cached_property
    def names(self) -> DataFrame:
        return reports.bundle_names(self.billable, self.job.tables.accounts, self.job.bundle_suffix)

    @property
    def iso_date(self) -> str:
        return self.job.run_date.isoformat()

    def member_rows(self) -> DataFrame:
        """Rows (subscription_id, bundle_name, member, line_no, line) of every archive."""
        names = self.names.select(fold("subscription_id").alias("subscription_id"), "bundle_name")
        p = self.job.policy
        csv = reports.detail_csv_lines(self.detail, self.billable).withColumn(
            "_file", F.lit(f"{p.detail_file_stem}{self.iso_date}.csv")
        )
        text = self.statements.withColumn("_file", F.lit(f"{p.statement_file_stem}{self.iso_date}.txt"))
        # An empty statement still becomes a member: one NULL line per billable bill.
        empty_text = names.select(
            "subscription_id", F.lit(None).cast("int").alias("line_no"), F.lit(None).cast("string").alias("line"),
            F.lit(f"{p.statement_file_stem}{self.iso_date}.txt").alias("_file"),
        )
        rows = csv.unionByName(text).unionByName(empty_text)
        return rows.join(names, "subscription_id").select(
            "subscription_id", "bundle_name",
            F.concat(F.col("bundle_name"), F.lit("/"), F.col("_file")).alias("member"),
            "line_no", "line",
        )

    def bundles(self, members: DataFrame | None = None) -> DataFrame:
        d = self.job.run_date
        rows = members if members is not None else self.member_rows()
        return sinks.bundle_bills(rows, (d.year, d.month, d.day))

    def stored_members(self) -> DataFrame:
        """Member rows computed once and kept as a written table in the shared folder."""
        path = scratch_path(self.job.spark, "bill-members")
        self.member_rows().write.mode("overwrite").parquet(path)
        return self.job.spark.read.parquet(path)


def bill_bundles(spark: SparkSession, tables_dir: str, run_date=None, policy=None) -> DataFrame:
    """One zip archive per billable bill holding its detail CSV and statement."""
    job = BillingJob.open(spark, tables_dir, run_date, policy)
    return MonthlyOutputs(job, job.lines()).bundles()


def _stop_on_duplicate_keys(job: BillingJob) -> None:
    dup = duplicated_dimension_keys(job.tables).limit(5).collect()
    if dup:
        raise ValueError(f"duplicate dimension keys, billing stopped before rating: {dup}")


def _stored_lines(job: BillingJob) -> DataFrame:
    """Rate once and keep the lines as a written table in the shared folder, so that
    every report reads them back instead of re-running the joins."""
    path = scratch_path(job.spark, "bill-lines")
    job.lines().write.mode("overwrite").parquet(path)
    return job.spark.read.parquet(path)


def deliver_month(job: BillingJob, outputs: MonthlyOutputs | None = None, members: DataFrame | None = None) -> DataFrame:
    """Deliver every archive and the summary of a run's month, in place of what was delivered before.

    With the stored rows of ``members``, each bill's detail and statement files are
    delivered unpacked as well, under ``files/``.
    """
    outputs = outputs or MonthlyOutputs(job, _stored_lines(job))
    bundles = stored(outputs.bundles(members), "bundles")

    def unpacked(folder: str) -> DataFrame:
        rows = members.withColumn("file", F.element_at(F.split("member", "/"), -1))
        sinks.write_bill_files(rows, f"{folder}/files")
        return rows.select(F.concat_ws("/", F.lit("files"), "subscription_id", "file").alias("file")).distinct()

    return Deliveries(job.spark, output_uri(job.spark)).deliver(
        outputs.iso_date, bundles, outputs.summary, f"{job.policy.summary_file_stem}{job.month}.txt", unpacked if members is not None else None)


def publish_bills(spark: SparkSession, tables_dir: str, run_date=None, policy=None) -> DataFrame:
    """Deliver every bill archive and the month's summary; returns what was delivered."""
    return deliver_month(BillingJob.open(spark, tables_dir, run_date, policy))


def reissue(job: BillingJob, subscription_id: str) -> DataFrame:
    """Make one subscription's archive anew and put it in place of the delivered one.

    Only its own usage is rated. Returns the delivered object, or nothing if the
    subscription gets no bill; all other objects stay as they are.
    """
    chosen = F.rtrim(F.lower(F.lit(subscription_id)))
    one = fold("subscription_id") == chosen
    tables = replace(job.tables, subscriptions=job.tables.subscriptions.where(one), usage=job.tables.usage.where(one))
    single = BillingJob(job.spark, tables, job.policy, job.run_date)
    bundles = stored(MonthlyOutputs(single, _stored_lines(single)).bundles(), "reissued")
    month = job.run_date.isoformat()
    deliveries = Deliveries(job.spark, output_uri(job.spark))
    if not bundles.isEmpty():
        deliveries.deliver(month, bundles, whole=False)
    return deliveries.objects(month).join(bundles.select("subscription_id"), "subscription_id", "left_semi")


def reissue_bill(spark: SparkSession, tables_dir: str, subscription_id: str = "3F2A9C1E-7B4D-4E8A-9C61-5D0E2B7F4A13 ",
                 run_date=None, policy=None) -> DataFrame:
    """Deliver a month, then reissue one of its bills; returns the lines of its new archive as delivered."""
    job = BillingJob.open(spark, tables_dir, run_date, policy)
    deliver_month(job)
    return read_lines(reissue(job, subscription_id)).select("member", "line_no", "line")


def bill_lines_of(objects: DataFrame) -> DataFrame:
    """The bill lines in delivered archives, with times and numbers as values.

    ``NULL`` is a missing value; an empty field is empty text. An archive that can't be
    read fails the job.
    """
    csv = read_lines(objects.where("kind = 'bundle'")).where("member LIKE '%.csv' AND line_no > 1")
    rows = split_records(csv, reports.DETAIL_HEADER, ["object_name"])
    types = {"usage_start": "", "usage_end": "", "quantity": "decimal(38,16)", "list_price": "decimal(12,7)",
             "base_cost": "decimal(38,16)", "final_cost": "decimal(38,16)"}

    def value(name: str):
        text = F.when(F.col(name) != "NULL", F.col(name))
        if name not in types:
            return text.alias(name)
        parsed = F.translate(text, ",.", ".").cast(types[name]) if types[name] else F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd HH:mm:ss.SSS"))
        return parsed.alias(name)

    return rows.select("object_name", *(value(name) for name in reports.DETAIL_HEADER))


def load_delivered_bills(spark: SparkSession, tables_dir: str, run_date=None, policy=None) -> DataFrame:
    """Deliver a month and read its bill lines back from the delivered archives."""
    return bill_lines_of(publish_bills(spark, tables_dir, run_date, policy))


def bill_detail_files(spark: SparkSession, tables_dir: str, run_date=None, policy=None) -> DataFrame:
    """Write each bill's detail file and return all files' lines as read back."""
    job = BillingJob.open(spark, tables_dir, run_date, policy)
    outputs = MonthlyOutputs(job, _stored_lines(job))
    name = f"{job.policy.detail_file_stem}{outputs.iso_date}.csv"
    folder = f"{output_uri(spark)}/{outputs.iso_date}/detail"
    sinks.write_bill_files(reports.detail_csv_lines(outputs.detail, outputs.billable).withColumn("file", F.lit(name)), folder)
    subscription = fold("subscription_id").alias("subscription_id")
    files = outputs.billable.select(subscription, F.concat(F.lit(f"{folder}/"), subscription, F.lit(f"/{name}")).alias("object_name")).distinct()
    return read_lines(files).join(files, "object_name").select(
        "subscription_id", F.col("object_name").alias("path"), "line_no", "line")


def monthly_billing_run(spark: SparkSession, tables_dir: str, run_date=None, policy=None,
                        usage_table: str | None = None, home_store: str | None = None) -> DataFrame:
    """Bill one month end to end and return the manifest of delivered objects.

    Steps: check dimension keys (stop before rating on duplicates), rate once into a
    stored table, render every bill's detail CSV and statement lines once into a stored
    table, build all files and archives, then deliver them together in place of the
    month's earlier delivery.
    """
    job = BillingJob.open(spark, tables_dir, run_date, policy, home_store=home_store, usage_table=usage_table)
    _stop_on_duplicate_keys(job)
    lines = _stored_lines(job)
    outputs = MonthlyOutputs(job, lines)
    members = outputs.stored_members()
    delivered = deliver_month(job, outputs, members)

    per_bill = lines.groupBy("subscription_id").agg(F.sum("final_cost").alias("bill_total"))
    statement_file = f"{job.policy.statement_file_stem}{outputs.iso_date}.txt"
    counts = members.where(F.col("line").isNotNull()).groupBy("subscription_id").agg(
        F.count_if(F.col("member").endswith(statement_file)).alias("statement_lines"),
        F.count_if(~F.col("member").endswith(statement_file) & (F.col("line_no") > 0)).alias("detail_rows"),
    )
    bundles = (
        delivered.where(F.col("kind") == "bundle")
        .join(counts, "subscription_id", "left")
        .join(per_bill, "subscription_id", "left")
        .select(
            "kind", "subscription_id", "object_name",
            F.coalesce("detail_rows", F.lit(0)).cast("bigint").alias("detail_rows"),
            F.coalesce("statement_lines", F.lit(0)).cast("bigint").alias("statement_lines"),
            F.col("bill_total").cast("decimal(38,20)").alias("bill_total"),
        )
    )
    # The summary row is built from three single values of stored one-row tables.
    provider_total = outputs.provider.first()["provider_total"]
    summary = delivered.where(F.col("kind") == "summary").select(
        "kind", F.lit(None).cast("string").alias("subscription_id"), "object_name",
        F.lit(None).cast("bigint").alias("detail_rows"),
        F.lit(outputs.summary.count()).cast("bigint").alias("statement_lines"),
        F.lit(provider_total).cast("decimal(38,20)").alias("bill_total"),
    )
    return bundles.unionByName(summary)


def store_bill_lines(spark: SparkSession, tables_dir: str, policy=None,
                     runs: tuple[str, ...] = ("2024-02-27", "2024-03-27", "2024-03-27"),
                     table_path: str | None = None) -> DataFrame:
    """Store the bill lines of each run in a table with one part per billing period.

    A run replaces its own period, also when it has no lines any more, and readers
    see the old or the new lines of a period, never some of both.
    """
    table = VersionedTable(spark, table_path or scratch_path(spark, "bill-lines-store"), line_columns_schema())
    for run in runs:
        job = BillingJob.open(spark, tables_dir, run, policy)
        start, _ = job.period
        table.replace(f"period_start={start}", line_columns(job.lines()).withColumn("period_start", F.lit(start).cast("timestamp_ntz")))
    return table.read()


def line_columns_schema() -> str:
    return (
        "usage_id bigint, subscription_id string, account_code string, meter_id string, "
        "meter_name string, meter_desc string, category string, sku string, resource_id string, "
        "usage_start timestamp_ntz, usage_end timestamp_ntz, quantity decimal(20,10), "
        "list_price decimal(9,4), base_cost decimal(32,16), discount_label string, "
        "final_cost decimal(38,20), price_book string, period_start timestamp_ntz"
    )


def ingest_usage(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Load raw usage files into the usage table partitioned by ``usage_date``."""
    from meterbill.sources.tables import table_path as source_path

    path = table_path or scratch_path(spark, "usage-table")
    stores.ingest_usage_files(spark, source_path(tables_dir, "usage_records"), path)
    return stores.read_usage_table(spark, path)


def merge_usage_batches(spark: SparkSession, tables_dir: str, store_path: str | None = None,
                        batches_per_merge: int = 92) -> DataFrame:
    """Upsert the usage feed, split into daily arrival batches, into a store keyed by id."""
    from meterbill.sources.tables import read_table

    usage = read_table(spark, tables_dir, "usage_records")
    path = store_path or scratch_path(spark, "usage-store")
    store = stores.usage_store(spark, path)
    stores.merge_daily_batches(store, usage, batches_per_merge)
    return store.read()


__all__ = [
    "bill_bundles", "bill_detail_files", "publish_bills", "reissue_bill", "load_delivered_bills", "monthly_billing_run",
    "store_bill_lines", "ingest_usage", "merge_usage_batches",
]
