from pyspark.sql import functions as F

from meterbill.functions.keys import fold
from meterbill.operators.groups import connected_groups
from meterbill.plans.audit import approx_distinct_resources


def test_long_chain_is_one_group(spark):
    members = [(i,) for i in range(300)]
    links = [(i, link) for i in range(300) for link in (i, i + 1)]
    found = connected_groups(spark.createDataFrame(members, "member long"), spark.createDataFrame(links, "member long, link long"))
    assert [tuple(r) for r in found.groupBy("label").count().collect()] == [(0, 300)]


def test_distinct_estimates_are_close(spark, sf001):
    usage = spark.read.parquet(f"{sf001}/usage_records.parquet")
    exact = usage.groupBy(fold("subscription_id").alias("subscription_id")).agg(F.countDistinct("resource_id").alias("n"))
    found = approx_distinct_resources(spark, sf001).join(exact, "subscription_id")
    assert found.count() == exact.count()
    assert found.where(F.abs(F.col("resources") - F.col("n")) > 0.05 * F.col("n")).isEmpty()
