"""Allow and block rules for URLs, carried over to aliases of the judged pages.

A rule names a host and the start of a path. It fits the host and all its
subdomains, and the longest fitting rule wins. A page without a fitting rule
takes the decision of its aliases: pages joined to it by redirects or canonical
links, directly or through others. An allowed alias takes precedence over a
blocked one, and a page without judged aliases is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill.llm.components import components
from meterbill.session import stored

# (host, path, verdict)
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or end; A-Z lower-cased."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def page_links(pages: DataFrame) -> DataFrame:
    """Redirect and canonical links (from_url, to_url) that the pages' HTML declares.

    Links starting with ``/`` are completed with the page's scheme and host; other
    relative links are left out.
    """
    site = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    found = F.filter(F.array(*(F.regexp_extract("html", p, 1) for p in (_CANONICAL, _REFRESH))), lambda x: x != "")
    declares = F.col("html").contains("canonical") | F.lower("html").rlike("canonical|refresh")
    to = F.when(F.col("to").rlike("^/[^/]|^/$"), F.concat("site", "to")).otherwise(F.col("to"))
    return (
        pages.where(declares).select("url", site.alias("site"), F.explode(found).alias("to"))
        .select(F.col("url").alias("from_url"), to.alias("to_url")).where(F.col("to_url").contains("://"))
    )


def _rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    table = spark.createDataFrame([tuple(r) for r in rules], "rule_host string, rule_path string, decision string")
    return table.dropDuplicates(["rule_host", "rule_path"])


def match_rules(urls: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Give each row of ``urls`` (url) its host, path, rule and the rule's decision.

    Hosts are looked up once each, whatever the number of their pages. Of two
    fitting rules of equal length, the one with the longer host wins.
    """
    spark = urls.sparkSession
    parts = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."))
    best_first = F.struct((F.length("rule_host") + F.length("rule_path")).alias("size"),
                          F.length("rule_host").alias("host_size"), "rule_path", "decision",
                          F.concat("rule_host", "rule_path").alias("rule"))
    # Written first, so that the join with the pages of a large host can be split.
    by_host = stored(
        parts.select("host").distinct().withColumn("rule_host", F.explode(suffixes))
        .join(_rule_table(spark, rules), "rule_host")
        .groupBy("host").agg(F.sort_array(F.collect_set(best_first), asc=False).alias("rules")),
        "host-rules")
    fitting = F.filter("rules", lambda r: F.col("path").startswith(r["rule_path"]))
    return (
        parts.join(by_host.withColumnRenamed("host", "of_host"), F.col("host") == F.col("of_host"), "left")
        .withColumn("best", F.get(fitting, F.lit(0)))
        .withColumns({"rule": F.col("best.rule"), "decision": F.col("best.decision")})
        .drop("best", "rules", "of_host")
    )


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url); ``links`` has from_url and to_url.

    Returns page_id, url, host, path, rule, verdict and component (the alias
    group's name, NULL for a URL without links). URLs that only occur in links
    are judged too and pass their decision on. A NULL URL, or one without
    ``://``, fits no rule and is allowed. Repeated rows are each judged.
    """
    groups = stored(components(links.select(F.col("from_url").alias("a"), F.col("to_url").alias("b"))), "aliases")
    judged = match_rules(groups.select(F.col("node").alias("url"), "component"), rules)
    inherited = judged.groupBy("component").agg(
        F.max(F.col("decision") == "allow").alias("allowed"), F.max(F.col("decision") == "block").alias("blocked"))
    aliases = groups.join(inherited, "component").select(F.col("node").alias("alias"), "component", "allowed", "blocked")
    from_aliases = F.when(F.col("blocked") & ~F.coalesce("allowed", F.lit(False)), "block").otherwise("allow")
    return (
        match_rules(pages.select("page_id", "url"), rules)
        .join(aliases, F.col("url") == F.col("alias"), "left")
        .select("page_id", "url", "host", "path", "rule",
                F.coalesce("decision", from_aliases).alias("verdict"), "component")
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of every page, with the links that the pages declare themselves."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return judge_urls(pages, page_links(pages)).select(
        "page_id", "host", "path", "rule", "verdict", "component")
