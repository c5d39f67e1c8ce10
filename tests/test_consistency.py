"""Laws that tie jobs together, checked on the sf0.01 tables."""

from pyspark.sql import functions as F

from meterbill.plans import monthly


def _bag(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())


def test_meter_subtotals_add_up_to_bill_totals(spark, sf001):
    subs = monthly.meter_subtotals(spark, sf001).groupBy("subscription_id").agg(F.sum("final_subtotal").alias("s"))
    bills = monthly.bill_totals(spark, sf001).select("subscription_id", "final_total")
    diff = bills.join(subs, "subscription_id", "full_outer").where(
        ~F.col("final_total").eqNullSafe(F.col("s"))
    )
    assert diff.count() == 0


def test_single_subscription_bill_is_its_slice_of_the_run(spark, sf001):
    one = monthly.single_subscription_bill(spark, sf001)
    full = monthly.rate_usage(spark, sf001).where(F.col("subscription_id") == "3f2a9c1e-7b4d-4e8a-9c61-5d0e2b7f4a13")
    assert one.count() > 0
    assert _bag(one) == _bag(full)


def test_statement_lines_are_numbered_without_gaps(spark, sf001):
    st = monthly.bill_statements(spark, sf001)
    check = st.groupBy("subscription_id").agg(F.count(F.lit(1)).alias("n"), F.max("line_no").alias("m"))
    assert check.where(F.col("n") != F.col("m")).count() == 0


def test_detail_rows_are_numbered_without_gaps(spark, sf001):
    d = monthly.bill_detail_export(spark, sf001)
    check = d.groupBy("subscription_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("row_no").alias("m"), F.count_distinct("row_no").alias("k")
    )
    assert check.where((F.col("n") != F.col("m")) | (F.col("n") != F.col("k"))).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = _bag(monthly.bill_totals(spark, sf001))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = _bag(monthly.bill_totals(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_bill_sample_is_drawn_from_the_bill(spark, sf001):
    lines = monthly.rate_usage(spark, sf001)
    sample = monthly.bill_line_sample(spark, sf001)
    counts = lines.groupBy("subscription_id").count()
    per = sample.groupBy("subscription_id").count().withColumnRenamed("count", "k")
    assert counts.join(per, "subscription_id", "left").where(
        F.least(F.col("count"), F.lit(5)) != F.coalesce(F.col("k"), F.lit(0))
    ).count() == 0
    assert not (_bag(sample) - _bag(lines))


def test_monthly_manifest_matches_the_reports(spark, sf001):
    from meterbill.plans import delivery

    manifest = delivery.monthly_billing_run(spark, sf001)
    bundles = {r.subscription_id: r for r in manifest.where(F.col("kind") == "bundle").collect()}
    billable = {r.subscription_id for r in monthly.billable_subscriptions(spark, sf001).collect()}
    assert set(bundles) == billable
    lines = {r.subscription_id: r["count"] for r in monthly.rate_usage(spark, sf001).groupBy("subscription_id").count().collect()}
    stmt = {r.subscription_id: r["count"] for r in monthly.bill_statements(spark, sf001).groupBy("subscription_id").count().collect()}
    totals = {r.subscription_id: r.final_total for r in monthly.bill_totals(spark, sf001).collect()}
    for sub, row in bundles.items():
        assert row.detail_rows == lines.get(sub, 0)
        assert row.statement_lines == stmt.get(sub, 0)
        assert row.bill_total == totals.get(sub)
    summary = manifest.where(F.col("kind") == "summary").collect()
    assert len(summary) == 1
    assert summary[0].statement_lines == monthly.billing_summary_file(spark, sf001).count()
    assert summary[0].bill_total == monthly.provider_total_report(spark, sf001).collect()[0].provider_total
    assert summary[0].object_name.endswith("TotalCost-March.txt")
