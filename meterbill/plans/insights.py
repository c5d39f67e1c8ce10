"""Behavioural analytics over the usage history: anomaly scores and customer segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill.functions.keys import fold, fold_values
from meterbill.operators.joins import broadcast_if_small
from meterbill.plans.context import BillingJob


def daily_features(usage: DataFrame) -> DataFrame:
    """Per subscription-day: records, distinct meters, quantity, and their log scales."""
    days = (
        usage.dropDuplicates(["usage_id"])
        .select(fold("subscription_id").alias("subscription_id"), F.to_date("usage_start").alias("usage_date"),
                fold("meter_id").alias("meter_id"), "quantity")
        .groupBy("subscription_id", "usage_date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("meter_id").alias("meters"),
            F.sum("quantity").alias("quantity_sum"),
        )
    )
    return days.withColumns({
        "f_records": F.log1p(F.col("records").cast("double")),
        "f_meters": F.log1p(F.col("meters").cast("double")),
        "f_quantity": F.log1p(F.greatest(F.coalesce(F.col("quantity_sum").cast("double"), F.lit(0.0)), F.lit(0.0))),
    })


FEATURES = ("f_records", "f_meters", "f_quantity")


def robust_scores(days: DataFrame, threshold: float = 3.5, min_days: int = 7,
                  max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Robust z-scores of each day against its subscription's own days.

    The normal pattern of a feature is its median and median absolute deviation
    (MAD) over the subscription's active days, both from mergeable quantile
    sketches, so a few extreme days do not distort what counts as normal.
    ``score`` is the largest 0.6745 x |x - median| / MAD over the features;
    where the MAD is 0 the mean absolute deviation (times 1.2533) stands in,
    and a subscription whose days are all equal scores 0. Subscriptions with
    fewer than ``min_days`` active days get no score.
    """
    cap = max_broadcast_rows
    medians = days.groupBy("subscription_id").agg(
        F.count(F.lit(1)).alias("active_days"),
        *[F.percentile_approx(k, 0.5, 10_000).alias(f"med_{k}") for k in FEATURES],
    )
    centred = days.join(broadcast_if_small(medians, cap), "subscription_id")
    mads = centred.groupBy("subscription_id").agg(
        *[F.percentile_approx(F.abs(F.col(k) - F.col(f"med_{k}")), 0.5, 10_000).alias(f"mad_{k}") for k in FEATURES],
        *[F.avg(F.abs(F.col(k) - F.col(f"med_{k}"))).alias(f"meanad_{k}") for k in FEATURES],
    )
    scored = centred.join(broadcast_if_small(mads, cap), "subscription_id")
    zs = []
    for k in FEATURES:
        dev = F.abs(F.col(k) - F.col(f"med_{k}"))
        zs.append(
            F.when(F.col(f"mad_{k}") > 0, F.lit(0.6745) * dev / F.col(f"mad_{k}"))
            .when(F.col(f"meanad_{k}") > 0, dev / (F.lit(1.253314) * F.col(f"meanad_{k}")))
            .otherwise(F.lit(0.0))
        )
    score = F.when(F.col("active_days") >= min_days, F.greatest(*zs))
    return scored.select(
        "subscription_id", "usage_date", "records", "meters", "quantity_sum",
        score.alias("score"), F.coalesce(score > threshold, F.lit(False)).alias("is_anomaly"),
    )


def usage_anomaly_scores(spark: SparkSession, tables_dir: str, threshold: float = 3.5,
                         min_days: int = 7) -> DataFrame:
    """Score each subscription-day of usage against that subscription's normal days.

    Features per day are the log record count, distinct meters and quantity
    (copies dropped); see :func:`robust_scores` for the score.
    """
    from meterbill.session import shared_dir, stored

    job = BillingJob.open(spark, tables_dir)
    shared_dir(spark)
    # One row per subscription-day, read three times by the scoring.
    days = stored(daily_features(job.tables.usage), "daily-features")
    return robust_scores(days, threshold, min_days, job.policy.broadcast_max_rows)


def subscription_segments(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster billable subscriptions by their mix of cost across price categories
    and of usage across regions (k-means on share vectors, Spark ML).

    Features come from the rated lines of every period: the share of list-price
    cost per discount category (plus 'other') and the share of lines per known
    region (plus 'other').
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    job = BillingJob.open(spark, tables_dir)
    lines = job.lines_by_period(keep=("location",)).select(
        "subscription_id", fold("category").alias("category"), fold("location").alias("location"),
        F.col("base_cost").cast("double").alias("cost"),
    )
    categories = [name.lower() for name, _ in job.policy.category_columns]
    regions = fold_values(job.policy.known_locations)
    def slug(text: str) -> str:
        return "".join(ch if ch.isalnum() else "_" for ch in text)

    cost_cols = {
        f"cost_{slug(c)}": F.sum(F.when(F.col("category") == c, F.col("cost")).otherwise(0.0))
        for c in categories
    }
    cost_cols["cost_other"] = F.sum(F.when(~F.col("category").isin(categories) | F.col("category").isNull(), F.col("cost")).otherwise(0.0))
    region_cols = {f"region_{slug(r)}": F.count_if(F.col("location") == r) for r in regions}
    region_cols["region_other"] = F.count_if(~F.col("location").isin(regions) | F.col("location").isNull())
    per_sub = lines.groupBy("subscription_id").agg(
        *[v.alias(k) for k, v in cost_cols.items()],
        *[v.alias(k) for k, v in region_cols.items()],
        F.sum("cost").alias("total_cost"),
        F.count(F.lit(1)).alias("lines"),
    )
    shares = per_sub.select(
        "subscription_id", "lines", "total_cost",
        *[F.when(F.col("total_cost") != 0, F.col(c) / F.col("total_cost")).otherwise(0.0).alias(f"share_{c}") for c in cost_cols],
        *[(F.col(c) / F.col("lines")).alias(f"share_{c}") for c in region_cols],
    )
    feature_cols = [c for c in shares.columns if c.startswith("share_")]
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(shares)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(vectors)
    return model.transform(vectors).select(
        "subscription_id", F.col("segment").cast("int"), "lines", "total_cost", *feature_cols
    )


__all__ = ["usage_anomaly_scores", "subscription_segments"]
