"""Consecutive numbering of rows inside groups that may be very large.

A plain ``row_number()`` over a whole group sorts that group in one task, so a
tenant holding a third of all rows would stall the stage. Instead rows are
numbered inside (group, bucket) pieces, where the bucket is monotone in the
sort order (for example the hour of ``usage_start``), and each piece is shifted
by the row count of the earlier buckets of its group, which comes from a small
aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbill.operators.joins import broadcast_if_small


def number_rows(df: DataFrame, partition: list[str], order: list[Column | str],
                bucket: Column, out: str = "row_no", start: int = 1,
                max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Add ``out`` = 1-based position of each row in its ``partition`` by ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a partition.
    """
    pieces = df.withColumn("_bucket", bucket)
    counts = pieces.groupBy(*partition, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*partition).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *partition, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy(*partition, "_bucket").orderBy(*order)
    numbered = pieces.withColumn("_pos", F.row_number().over(within))
    joined = numbered.join(broadcast_if_small(offsets, max_broadcast_rows), [*partition, "_bucket"])
    return joined.withColumn(out, (F.col("_pos") + F.col("_offset") + (start - 1)).cast("int")).drop(
        "_bucket", "_pos", "_offset"
    )


def running_max_before(df: DataFrame, partition: list[str], order: list[Column | str], bucket: Column,
                       value: str, out: str, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Add ``out`` = largest ``value`` among the rows of the same partition that come
    before this row in ``order`` (NULL for the first row).

    Computed inside (partition, bucket) pieces and completed with the maximum of
    all earlier buckets, taken from a per-bucket aggregate, so no task ever
    sorts a whole partition. ``bucket`` must be non-decreasing along ``order``.
    """
    pieces = df.withColumn("_bucket", bucket)
    local = Window.partitionBy(*partition, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_local", F.max(value).over(local))
    maxima = pieces.groupBy(*partition, "_bucket").agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(*partition).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = maxima.select(*partition, "_bucket", F.max("_bmax").over(earlier).alias("_carry"))
    joined = pieces.join(broadcast_if_small(carry, max_broadcast_rows), [*partition, "_bucket"])
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop("_bucket", "_local", "_carry")


def running_sum(df: DataFrame, partition: list[str], order: list[Column | str], bucket: Column,
                value: str, out: str, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the rows of the same partition up to and
    including this row in ``order`` (NULL values add nothing).

    Same piecewise scheme as :func:`running_max_before`: a cumulative sum inside
    (partition, bucket) plus the total of all earlier buckets.
    """
    pieces = df.withColumn("_bucket", bucket)
    local = Window.partitionBy(*partition, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    pieces = pieces.withColumn("_local", F.sum(value).over(local))
    sums = pieces.groupBy(*partition, "_bucket").agg(F.sum(value).alias("_bsum"))
    earlier = Window.partitionBy(*partition).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = sums.select(*partition, "_bucket", F.sum("_bsum").over(earlier).alias("_carry"))
    joined = pieces.join(broadcast_if_small(carry, max_broadcast_rows), [*partition, "_bucket"])
    total = F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
    return joined.withColumn(out, total).drop("_bucket", "_local", "_carry")
