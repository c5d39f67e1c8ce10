"""Customer groups: connected components of subscriptions sharing accounts or names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbill.functions.keys import fold


def connected_groups(members: DataFrame, links: DataFrame) -> DataFrame:
    """Label each member with the smallest member id reachable through shared links.

    ``members`` has ``member``; ``links`` has ``member`` and ``link`` (a shared
    attribute). Labels spread by alternating min-aggregations over links and
    members until no label changes, and each member then takes over its label's
    own label, so that long chains need few rounds. Every round's labels are stored
    in the shared folder, which keeps the lineage one round deep.
    """
    from meterbill.session import stored

    labels = stored(members.select("member", F.col("member").alias("label")), "group-labels")
    while True:
        per_link = links.join(labels, "member").groupBy("link").agg(F.min("label").alias("link_label"))
        reached = links.join(per_link, "link").groupBy("member").agg(F.min("link_label").alias("reached"))
        near = stored(
            labels.join(reached, "member", "left")
            .select("member", F.least("label", F.coalesce("reached", "label")).alias("near")),
            "group-labels",
        )
        onward = near.select(F.col("member").alias("near"), F.col("near").alias("label"))
        updated = stored(near.join(onward, "near").select("member", "label"), "group-labels")
        changed = updated.join(labels.withColumnRenamed("label", "_old"), "member").where(
            F.col("label") != F.col("_old")
        ).limit(1).count()
        labels = updated
        if changed == 0:
            return labels


def customer_groups(billable: DataFrame, accounts: DataFrame) -> DataFrame:
    """Billable subscriptions grouped by shared account codes or client descriptions."""
    subs = billable.select(F.col("subscription_id").alias("member"), fold("subscription_id").alias("_key"))
    acc = accounts.select(fold("subscription_id").alias("_key"), "account_code", "description")
    attrs = subs.join(acc, "_key")
    links = (
        attrs.where(F.col("account_code").isNotNull())
        .select("member", F.concat(F.lit("a:"), fold("account_code")).alias("link"))
        .unionByName(
            attrs.where(F.col("description").isNotNull())
            .select("member", F.concat(F.lit("d:"), F.col("description")).alias("link"))
        )
        .distinct()
    )
    labels = connected_groups(subs.select("member"), links)
    sized = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sized, "label").select(
        F.col("member").alias("subscription_id"), F.col("label").alias("group_id"), "group_size"
    )
