"""Round trips of the written outputs and checks of the physical plans."""

import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from meterbill.functions.periods import as_date
from meterbill.operators import eligibility
from meterbill.plans import delivery, monthly
from meterbill.plans.context import BillingJob
from meterbill.sources import sinks, stores
from tests import fixtures


@pytest.fixture(scope="module")
def outputs(spark):
    job = BillingJob(spark, fixtures.tables(spark), fixtures.POLICY, as_date(fixtures.RUN_DATE))
    return delivery.MonthlyOutputs(job, job.lines().cache())


def test_bundles_are_byte_identical_on_retry(outputs):
    first = {r.subscription_id: bytes(r.archive) for r in outputs.bundles().collect()}
    second = {r.subscription_id: bytes(r.archive) for r in outputs.bundles().collect()}
    assert first == second


def test_delivery_overwrites_and_keeps_colliding_names_apart(spark, outputs):
    target = tempfile.mkdtemp(prefix="deliver-")
    staged = outputs.bundles()
    first = {r.subscription_id: r for r in sinks.deliver_archives(staged, target).collect()}
    again = {r.subscription_id: r for r in sinks.deliver_archives(staged, target).collect()}
    assert first == again
    assert first["s2"].object_name != first["s7"].object_name
    files = [os.path.join(d, f) for d, _, fs in os.walk(target) for f in fs]
    assert len(files) == 5
    for r in first.values():
        assert os.path.getsize(r.object_name.replace("file:", "")) == r.size_bytes


def test_text_per_bill_writes_one_ordered_file_per_bill(spark, outputs):
    target = tempfile.mkdtemp(prefix="statements-")
    sinks.write_text_per_bill(outputs.statements, target)
    folder = os.path.join(target, "bill=s1")
    parts = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0])) as fh:
        assert fh.read().splitlines()[0] == "Bill Period from: Dec 26 2023  till: Jan 26 2024"


def test_partition_overwrite_replaces_only_its_period(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="store-"), "lines")
    got = delivery.store_bill_lines(spark, sf001, table_path=path)
    feb = monthly.rate_usage(spark, sf001, run_date="2024-02-27").count()
    mar = monthly.rate_usage(spark, sf001, run_date="2024-03-27").count()
    counts = {r.period_start.month: r["count"] for r in got.groupBy("period_start").count().collect()}
    assert counts == {1: feb, 2: mar}


def test_ingest_rejects_other_schema(spark):
    folder = tempfile.mkdtemp(prefix="bad-usage-")
    spark.createDataFrame([(1, "x")], "usage_id string, subscription_id string").write.mode("overwrite").parquet(folder)
    with pytest.raises(ValueError):
        stores.ingest_usage_files(spark, folder, os.path.join(folder, "out"))


def test_ingest_checks_every_file_and_adds_late_rows(spark, sf001):
    from meterbill.sources.tables import read_table

    folder = tempfile.mkdtemp(prefix="usage-feeds-")
    usage = read_table(spark, sf001, "usage_records")
    late = F.pmod("usage_id", F.lit(10)) == 0
    usage.where(~late).write.parquet(f"{folder}/first")
    usage.where(late).write.parquet(f"{folder}/late")
    table = f"{folder}/table"
    for feed in ("first", "late", "late"):
        stores.ingest_usage_files(spark, f"{folder}/{feed}", table)
    stored = stores.read_usage_table(spark, table)
    assert stored.count() == usage.where(late | ~late).count()
    assert stored.select("usage_id").exceptAll(usage.select("usage_id")).isEmpty()

    usage.drop("quantity").write.mode("append").parquet(f"{folder}/late")
    with pytest.raises(ValueError):
        stores.ingest_usage_files(spark, f"{folder}/late", table)


def test_stopped_home_location_update_keeps_the_last_version(spark, sf001, monkeypatch):
    from meterbill.sources.tables import read_table

    usage = read_table(spark, sf001, "usage_records")
    store = stores.HomeLocationStore(spark, os.path.join(tempfile.mkdtemp(prefix="home-"), "home"))
    store.update(usage.where("usage_start >= '2024-01-01'"))
    before = sorted(map(tuple, store.read().collect()))
    with monkeypatch.context() as patch:
        patch.setattr(spark, "createDataFrame", None)
        with pytest.raises(TypeError):
            store.update(usage)
    assert before and sorted(map(tuple, store.read().collect())) == before


def test_merge_is_idempotent_and_keeps_latest(spark, sf001):
    from meterbill.sources.tables import read_table

    usage = read_table(spark, sf001, "usage_records")
    path = tempfile.mkdtemp(prefix="merge-")
    store = stores.usage_store(spark, path)
    early = usage.where(F.col("reported_at") < "2024-01-01")
    stores.merge_daily_batches(store, early, 400)
    first = store.read().count()
    stores.merge_daily_batches(store, early, 400)
    assert store.read().count() == first
    stores.merge_daily_batches(store, usage, 400)
    result = store.read()
    assert result.count() == usage.select("usage_id").distinct().count()
    assert result.groupBy("usage_id").count().where(F.col("count") > 1).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rating_plan_has_no_cartesian_product_or_python(spark, sf001):
    plan = _plan(monthly.rate_usage(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters" in plan and "usage_start" in plan


def test_provider_total_scans_usage_once(spark, sf001):
    plan = _plan(monthly.provider_total_report(spark, sf001))
    assert plan.count("usage_records.parquet") == 1


def test_billable_excludes_near_misses_only_by_substring(spark):
    subs = fixtures.tables(spark).subscriptions
    # Made-up names: a Cyrillic word for test is not an excluded word.
    extra = spark.createDataFrame([("s20", "Тест Portal", 0), ("s21", "Contest Hub", 0)], subs.schema)
    got = {r.subscription_id for r in eligibility.billable_subscriptions(subs.unionByName(extra), fixtures.POLICY).collect()}
    assert "s20" in got and "s21" not in got


def test_home_store_updated_in_batches_equals_full_history(spark, sf001):
    from meterbill.operators.rating import home_from_earliest, home_locations
    from meterbill.sources.tables import read_table

    usage = read_table(spark, sf001, "usage_records")
    store = stores.HomeLocationStore(spark, os.path.join(tempfile.mkdtemp(prefix="home-"), "home"))
    for lo, hi in (("2000-01-01", "2023-09-01"), ("2023-09-01", "2024-06-01"), ("2024-06-01", "2100-01-01")):
        store.update(usage.where((F.col("reported_at") >= lo) & (F.col("reported_at") < hi)))
    incremental = home_from_earliest(store.read(), fixtures.POLICY.__class__())
    full = home_locations(usage, fixtures.POLICY.__class__())
    assert sorted(map(tuple, incremental.collect())) == sorted(map(tuple, full.collect()))
    job = BillingJob.open(spark, sf001, home_store=store.path)
    assert sorted(map(tuple, line_columns_of(job))) == sorted(map(tuple, monthly.rate_usage(spark, sf001).collect()))


def line_columns_of(job):
    from meterbill.operators.rating import line_columns

    return line_columns(job.lines()).collect()


def test_ingested_table_prunes_earlier_dates_and_rates_the_same(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="ingested-"), "usage")
    stores.ingest_usage_files(spark, f"{sf001}/usage_records.parquet", path)
    job = BillingJob.open(spark, sf001, usage_table=path)
    lines = line_columns_of(job)
    assert sorted(map(tuple, lines)) == sorted(map(tuple, monthly.rate_usage(spark, sf001).collect()))
    plan = _plan(job.lines())
    assert "PartitionFilters" in plan and "usage_date" in plan


def _write_tables(spark, t, folder):
    for name, df in {
        "usage_records": t.usage, "subscriptions": t.subscriptions, "subscription_accounts": t.accounts,
        "meters": t.meters, "meter_info": t.meter_info, "prices_gen1": t.prices_gen1,
        "prices_gen2": t.prices_gen2, "discounts": t.discounts,
    }.items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def test_monthly_run_on_the_fixture_and_stop_on_duplicate_keys(spark):
    folder = tempfile.mkdtemp(prefix="fixture-tables-")
    t = fixtures.tables(spark)
    _write_tables(spark, t, folder)
    manifest = delivery.monthly_billing_run(spark, folder, run_date=fixtures.RUN_DATE, policy=fixtures.POLICY)
    rows = {(r.kind, r.subscription_id): r for r in manifest.collect()}
    assert set(rows) == {("bundle", s) for s in ["s1", "s2", "s3", "s7", "s8"]} | {("summary", None)}
    assert rows[("bundle", "s7")].detail_rows == 0 and rows[("bundle", "s7")].statement_lines == 0
    assert rows[("bundle", "s2")].object_name != rows[("bundle", "s7")].object_name
    assert rows[("bundle", "s1")].statement_lines == 6 and rows[("bundle", "s1")].detail_rows == 5
    assert str(rows[("summary", None)].bill_total).rstrip("0") == "1318.06"

    # Made-up duplicate: the same meter id twice in the catalogue, in another case.
    dup_folder = tempfile.mkdtemp(prefix="fixture-dup-")
    extra = spark.createDataFrame([("M1 ", "VM")], t.meters.schema)
    _write_tables(spark, t.__class__(**{**t.__dict__, "meters": t.meters.unionByName(extra)}), dup_folder)
    with pytest.raises(ValueError, match="duplicate dimension keys"):
        delivery.monthly_billing_run(spark, dup_folder, run_date=fixtures.RUN_DATE, policy=fixtures.POLICY)


def test_monthly_rerun_replaces_its_outputs(spark):
    folder = tempfile.mkdtemp(prefix="fixture-rerun-")
    _write_tables(spark, fixtures.tables(spark), folder)
    out = tempfile.mkdtemp(prefix="deliveries-")
    spark.conf.set("spark.meterbill.outputUri", out)
    try:
        first = delivery.monthly_billing_run(spark, folder, run_date=fixtures.RUN_DATE, policy=fixtures.POLICY).collect()
        second = delivery.monthly_billing_run(spark, folder, run_date=fixtures.RUN_DATE, policy=fixtures.POLICY).collect()
    finally:
        spark.conf.unset("spark.meterbill.outputUri")
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    month = os.path.join(out, "2024-01-27")
    objects = [os.path.join(d, f) for d, _, fs in os.walk(month) for f in fs]
    assert sorted(o for o in objects if "/files/" not in o) == sorted(r.object_name for r in second)
    assert len([o for o in objects if "/files/" in o]) == 10


def test_command_line_monthly_run_with_policy_file(spark, capsys):
    import dataclasses
    import json

    from meterbill.__main__ import main
    from meterbill.policy import BillingPolicy

    folder = tempfile.mkdtemp(prefix="fixture-cli-")
    _write_tables(spark, fixtures.tables(spark), folder)
    policy_path = os.path.join(folder, "policy.json")
    values = dataclasses.asdict(fixtures.POLICY)
    with open(policy_path, "w", encoding="utf-8") as fh:
        json.dump(values, fh)
    assert BillingPolicy.from_json(policy_path) == fixtures.POLICY
    out = tempfile.mkdtemp(prefix="cli-out-")
    try:
        assert main(["monthly-run", "--tables", folder, "--run-date", fixtures.RUN_DATE,
                     "--output", out, "--policy", policy_path]) == 0
    finally:
        spark.conf.unset("spark.meterbill.outputUri")
    printed = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert printed["bundles"] == 5 and printed["summary_files"] == 1
    assert printed["manifest"].startswith(out)


def test_per_bill_top_k_is_limited_before_the_shuffle(spark, sf001):
    for job in (monthly.bill_line_sample, monthly.resource_cost_ranking):
        assert _plan(job(spark, sf001)).count("WindowGroupLimit") == 2
