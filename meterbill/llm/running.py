"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_SLICE = 2000


def running_total(rows: DataFrame, group: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add the column ``name``: the sum of ``value`` over the rows before this one in its group.

    The order within a group is random but always the same for the same rows. Each
    group is cut into slices by a hash of the ``order`` columns, so that a group
    with most of the rows isn't sorted in one task; only the slices' sums are
    added up per group. ``rows`` is read three times: store it if it is costly.
    """
    slices = min(10_000, max(1, -(-rows.count() // ROWS_PER_SLICE)))
    rows = rows.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int")).withColumn("_value", value)
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(group, "_slice").agg(F.sum("_value").alias("_sum")).select(
        F.col(group).alias("_group"), F.col("_slice").alias("_of"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    inner = Window.partitionBy(group, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_before", F.coalesce(F.sum("_value").over(inner), F.lit(0)))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_of"))
    return placed.join(sums, same).withColumn(name, F.col("_base") + F.col("_before")).drop(
        "_slice", "_value", "_group", "_of", "_base", "_before")
