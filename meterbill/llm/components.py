"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbill.session import stored


def components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (a, b) by component: columns node, component.

    The component's name is its smallest node. Loops and repeated edges are
    allowed; edges with a NULL end are ignored.

    Each round draws a random order of the nodes, lets every node point at the
    least node within two steps of it, and contracts the edges accordingly. In a
    random order a constant share of the nodes is expected to vanish per round, and
    all of a star at once, so the number of rounds grows with the logarithm of the
    graph and there is no limit on it. Rounds only use partial aggregates and joins
    that adaptive execution splits, so a hub with most of the edges is no burden on
    one task.
    """
    links = edges.select("a", "b").where("a <> b").distinct()
    links, rounds = stored(links, "links"), []
    while not links.isEmpty():
        seed = F.lit(len(rounds))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        own = F.struct(F.xxhash64("a", seed).alias("rank"), F.col("a").alias("node"))
        other = F.struct(F.xxhash64("b", seed).alias("rank"), F.col("b").alias("node"))
        near = both.groupBy("a").agg(F.min(other).alias("next")).select(F.col("a").alias("b"), F.least("next", own).alias("near"))
        to = stored(both.join(near, "b").groupBy("a").agg(F.min("near").alias("least")).select(
            F.col("a").alias("node"), F.col("least.node").alias("target")), "pointers")
        rounds.append(to)
        links = stored(
            links.join(to.toDF("a", "x"), "a").join(to.toDF("b", "y"), "b").where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))

    def follow(later: DataFrame, earlier: DataFrame) -> DataFrame:
        """Where ``earlier`` leads in the end; targets that no later round moved stay."""
        return earlier.join(later.toDF("target", "root"), "target", "left").select(
            "node", F.coalesce("root", "target").alias("target"))

    roots = stored(reduce(follow, reversed(rounds)), "roots")
    names = roots.groupBy("target").agg(F.min("node").alias("component"))
    return roots.join(names, "target").select("node", "component")
