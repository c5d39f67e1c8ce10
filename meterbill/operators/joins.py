"""Size-checked broadcasting of dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap whatever
    the table's size. A larger side is left to a shuffle join, where adaptive
    execution splits partitions of skewed keys.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def broadcast_all_if_small(dfs: list[DataFrame], max_rows: int) -> list[DataFrame]:
    """:func:`broadcast_if_small` for several dimensions with one Spark action.

    Each side contributes at most ``max_rows + 1`` tagged rows to one union, and
    one aggregate counts them per side.
    """
    if not dfs:
        return []
    tagged = [df.select(F.lit(i).alias("_side")).limit(max_rows + 1) for i, df in enumerate(dfs)]
    union = tagged[0]
    for part in tagged[1:]:
        union = union.unionByName(part)
    counts = {r["_side"]: r["n"] for r in union.groupBy("_side").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [F.broadcast(df) if counts.get(i, 0) <= max_rows else df for i, df in enumerate(dfs)]
