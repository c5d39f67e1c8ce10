"""Size-checked broadcasting."""

from pyspark.sql import functions as F

from meterbill.operators.joins import broadcast_all_if_small, broadcast_if_small


def test_sides_are_broadcast_only_within_the_bound(spark):
    small = spark.range(3).withColumnRenamed("id", "k")
    large = spark.range(50).withColumnRenamed("id", "k")
    empty = spark.range(0).withColumnRenamed("id", "k")
    a, b, c = broadcast_all_if_small([small, large, empty], 10)
    fact = spark.range(100).withColumnRenamed("id", "k")
    plans = [fact.join(x, "k")._jdf.queryExecution().optimizedPlan().toString() for x in (a, b, c)]
    assert "broadcast" in plans[0].lower() and "broadcast" in plans[2].lower()
    assert "broadcast" not in plans[1].lower()
    single = fact.join(broadcast_if_small(large, 10), "k")._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" not in single.lower()
