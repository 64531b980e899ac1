"""URL filters: prefix rules on hosts and paths, matched by a sorted sweep.

A rule fits its host with all subdomains and every path that starts with the
rule's path.  Hosts are compared from the right: a URL is looked up under its
host and each parent domain, written back to front, so that a rule becomes an
interval of keys: from its path to the last string that begins with it.
Rules and URLs are merged in key order, and a sweep keeps the stack of open
rules: the number of open rules is a running sum, and the rule on top is the last
one that was opened at that depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sideline.llm.tables import ascii_lower, broadcast_if_small, stored

#: URLs of one domain that are swept together.  Each part of a domain sees all its rules, so a
#: domain with more rules than this has parts of as many URLs as it has rules.
PART_URLS = 2_000


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    """Labels from the top-level domain down: ``a.example.org`` becomes ``org.example.a``."""
    return F.array_join(F.reverse(F.split(host, "[.]")), ".")


def rule_table(rules: DataFrame) -> DataFrame:
    """One row per (host, path) of ``rules`` (host, path, verdict): reversed host, depth, path, rule, verdict.

    Of equal rules with different verdicts, ``block`` wins.  Rules without a host are left out.
    """
    host = ascii_lower(F.col("host"))
    return (rules.filter("host <> ''")
            .groupBy(host.alias("host"), F.coalesce("path", F.lit("")).alias("path"))
            .agg(F.max("verdict").alias("verdict"))
            .select(reversed_host(F.col("host")).alias("domain"),
                    F.size(F.split("host", "[.]")).alias("labels"), "path",
                    F.concat("host", "path").alias("rule"), "verdict"))


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``rule`` and ``verdict`` of every distinct (host, path) in ``urls``.

    The rule with the most host labels wins, then the longest path.  A URL that no
    rule fits has rule NULL and verdict ``default``.
    """
    rules = stored(rule_table(rules), "url-rules")
    deepest = rules.agg(F.max("labels")).first()[0] or 0
    pages = urls.select("host", "path").distinct()

    # The host and its parent domains, as deep as any rule goes.
    labels = F.reverse(F.split("host", "[.]"))
    parents = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(deepest, 1)))),
                          lambda n: F.array_join(F.slice(labels, 1, n), "."))
    lookups = pages.select("host", "path", F.posexplode(parents).alias("level", "domain"))
    known = stored(rules.groupBy("domain").agg(F.count(F.lit(1)).alias("rules")), "url-domains")
    lookups = stored(lookups.join(broadcast_if_small(known), "domain"), "url-lookups")
    parts = F.ceil(F.count(F.lit(1)) / F.greatest(F.max("rules"), F.lit(PART_URLS))).cast("int")
    parts = broadcast_if_small(stored(lookups.groupBy("domain").agg(parts.alias("parts")), "url-parts"))

    lookups = lookups.join(parts, "domain").withColumn("part", F.pmod(F.xxhash64("host", "path"), "parts").cast("int"))
    key = F.col("path").cast("binary")
    spread_rules = rules.join(parts, "domain").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    found = F.struct("labels", F.length("path").alias("length"), "rule", "verdict")
    # No UTF-8 text holds the byte FF, so path + FF follows every path that starts with path.
    # At one key, rules open first and the shorter path is always the smaller key.
    opens = spread_rules.select("domain", "part", key.alias("key"), F.lit(1).alias("step"),
                                found.alias("found"), F.lit(None).cast("string").alias("host"),
                                F.lit(None).cast("string").alias("path"))
    closes = opens.withColumn("key", F.concat("key", F.lit(b"\xff"))).withColumn("step", F.lit(-1))
    points = lookups.select("domain", "part", key.alias("key"), F.lit(0).alias("step"),
                            F.lit(None).cast(opens.schema["found"].dataType).alias("found"),
                            "host", "path")

    in_order = [F.col("key"), F.col("step").desc()]
    depth = F.sum("step").over(Window.partitionBy("domain", "part").orderBy(*in_order)
                               .rowsBetween(Window.unboundedPreceding, 0))
    top = F.last(F.when(F.col("step") == 1, F.col("found")), ignorenulls=True).over(
        Window.partitionBy("domain", "part", "depth").orderBy(*in_order)
        .rowsBetween(Window.unboundedPreceding, 0))
    swept = (opens.unionByName(closes).unionByName(points).withColumn("depth", depth)
             .withColumn("top", top).filter("step = 0 and depth > 0"))
    best = swept.groupBy("host", "path").agg(F.max("top").alias("top"))
    return (pages.join(best, ["host", "path"], "left")
            .select("host", "path", F.col("top.rule").alias("rule"),
                    F.coalesce("top.verdict", F.lit(default)).alias("verdict")))


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Host, path, rule and verdict for every row of ``pages`` (page_id, url).

    NULL urls and texts without ``://`` have an empty host and path, so no rule fits them.
    """
    split = pages.select("page_id", url_host(pages["url"]).alias("host"),
                         url_path(pages["url"]).alias("path"))
    return (split.join(judge_urls(split, rules, default), ["host", "path"])
            .select("page_id", "host", "path", "rule", "verdict"))
