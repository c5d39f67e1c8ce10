"""Interval operators on usage: activity runs and overlapping records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbill.functions.keys import fold
from meterbill.operators.ordering import running_max_before, running_sum


# Largest number of rows of one key that a single task sorts; keys above it
# are processed in day pieces.
MAX_KEY_ROWS = 5_000_000


def _islands(rows: DataFrame, keys: list[str], strict: bool, max_key_rows: int = MAX_KEY_ROWS) -> DataFrame:
    """Number the islands of each key's intervals, sorted by start.

    A row opens a new island when it starts after (``strict``: at or after) the
    latest end of all earlier rows of its key. One aggregate measures the
    largest key first. If every key fits in one task, a single window per key
    does the work; otherwise the running maximum and the island count are
    computed per (key, day) piece with carries from earlier days, so a key
    holding a large share of all rows is still spread over many tasks.
    """
    order = ["usage_start", "usage_id"]
    flag = (lambda reach: F.col("usage_start") >= reach) if strict else (lambda reach: F.col("usage_start") > reach)
    largest = rows.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    if largest <= max_key_rows:
        w = Window.partitionBy(*keys).orderBy(*order)
        reach = F.max("usage_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
        flagged = rows.withColumn("_reach", reach).withColumn(
            "_new", F.when(F.col("_reach").isNull() | flag(F.col("_reach")), 1).otherwise(0)
        )
        return flagged.withColumn(
            "island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
        ).drop("_reach", "_new")

    from meterbill.session import shared_dir, stored

    # Each step reads its input twice (piecewise window and per-day carry), so the
    # inputs are checkpointed to the shared folder instead of being recomputed.
    shared_dir(rows.sparkSession)
    day = F.to_date("usage_start")
    reached = running_max_before(stored(rows, "interval-rows"), keys, order, day, "usage_end", "_reach")
    flagged = reached.withColumn("_new", F.when(F.col("_reach").isNull() | flag(F.col("_reach")), 1).otherwise(0))
    return running_sum(stored(flagged, "interval-reach"), keys, order, day, "_new", "island").drop("_reach", "_new")


def activity_runs(usage: DataFrame, max_key_rows: int = MAX_KEY_ROWS) -> DataFrame:
    """Continuous runs of activity per resource and meter.

    Rows sorted by start join the current run while they start at or before the
    latest end seen so far (gaps and islands with a running maximum).
    """
    rows = (
        usage.dropDuplicates(["usage_id"])
        .where(F.col("resource_id").isNotNull() & F.col("meter_id").isNotNull()
               & (F.col("usage_end") > F.col("usage_start")))
        .select("resource_id", fold("meter_id").alias("meter_id"), "usage_id", "usage_start", "usage_end", "quantity")
    )
    runs = _islands(rows, ["resource_id", "meter_id"], strict=False, max_key_rows=max_key_rows)
    return runs.groupBy("resource_id", "meter_id", "island").agg(
        F.min("usage_start").alias("run_start"),
        F.max("usage_end").alias("run_end"),
        F.count(F.lit(1)).alias("records"),
        F.sum("quantity").alias("quantity_sum"),
    ).drop("island")


def overlapping_pairs(usage: DataFrame, max_key_rows: int = MAX_KEY_ROWS) -> DataFrame:
    """Pairs of distinct records of one subscription, meter, SKU and resource whose
    intervals intersect with positive length.

    Records are first grouped into components of positive overlap (islands
    where a record starts before the latest end so far); every overlapping pair
    lies inside one component, so records are paired only with the members of
    their own component, never with all records of a busy resource.
    """
    keys = ["_sub", "_meter", "_sku", "resource_id"]
    rows = (
        usage.dropDuplicates(["usage_id"])
        .select(
            "usage_id", "usage_start", "usage_end", "resource_id",
            fold("subscription_id").alias("_sub"), fold("meter_id").alias("_meter"), fold("sku").alias("_sku"),
        )
        .where(F.col("usage_end") > F.col("usage_start"))
        .dropna(subset=keys)
    )
    from meterbill.session import shared_dir, stored

    parts = _islands(rows, keys, strict=True, max_key_rows=max_key_rows)
    sized = parts.withColumn("_size", F.count(F.lit(1)).over(Window.partitionBy(*keys, "island")))
    # Only records sharing a component can pair; they are few, and both sides of
    # the self-join read them from one stored copy.
    shared_dir(usage.sparkSession)
    shared = stored(sized.where(F.col("_size") > 1).drop("_size"), "overlap-components")
    a = shared.select(*keys, "island", F.col("usage_id").alias("id_a"), F.col("usage_start").alias("start_a"),
                      F.col("usage_end").alias("end_a"))
    b = shared.select(*keys, "island", F.col("usage_id").alias("id_b"), F.col("usage_start").alias("start_b"),
                      F.col("usage_end").alias("end_b"))
    lo = F.greatest("start_a", "start_b")
    hi = F.least("end_a", "end_b")
    pairs = a.join(b, [*keys, "island"]).where((F.col("id_a") < F.col("id_b")) & (hi > lo))
    return pairs.select(
        F.col("id_a").alias("usage_id_a"),
        F.col("id_b").alias("usage_id_b"),
        F.timestamp_diff("SECOND", lo, hi).cast("bigint").alias("overlap_seconds"),
    )
