"""URL filters by host suffix and path prefix.

Each URL is expanded into the expressions that could name it: every suffix of its
host's labels joined with every prefix of its path whose length some rule has.
Expressions meet the rules in an equi-join on a short hash prefix; the full digest
then confirms the match, and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SHORT_HASH_DIGITS = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    parts = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 1), \
        F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    host, path = (F.coalesce(part, F.lit("")) for part in parts)
    return F.translate(host, _UPPER, _LOWER), path


def _digests(expression: Column) -> tuple[Column, Column]:
    digest = F.sha2(expression, 256)
    return F.substring(digest, 1, _SHORT_HASH_DIGITS).alias("short_hash"), digest.alias("digest")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Allow or block every page by the longest rule that fits its URL.

    ``rules`` has ``host``, ``path`` and ``verdict``; a rule fits its host and all
    subdomains where the URL's path starts with the rule's path. Returns per input
    row ``page_id``, ``host``, ``path``, ``rule`` (host and path of the deciding
    rule, else null) and ``verdict`` (that rule's, else ``default``). URLs that are
    null or have no ``://`` get an empty host and path and fit no rule. Of equal
    rules with different verdicts, block wins. Repeated pages are judged one by
    one; other columns are ignored; empty tables of pages or rules are fine.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", host.alias("host"), path.alias("path"))
    rule = F.concat("host", "path")
    listed = (rules.where("host <> '' and path is not null and verdict is not null")
              .groupBy(rule.alias("rule"), F.length("path").alias("path_chars"))
              .agg(F.max("verdict").alias("rule_verdict")))
    lengths = listed.agg(F.collect_set("path_chars").alias("lengths"))

    labels = F.split("host", r"\.")
    suffixes = F.when(F.col("host") != "", F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).otherwise(F.array())
    prefixes = F.transform(F.filter("lengths", lambda n: n <= F.length("path")),
                           lambda n: F.substring(F.col("path"), F.lit(1), n))
    expressions = F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))

    expanded = (urls.crossJoin(F.broadcast(lengths))
                .select("row", "page_id", "host", "path", F.explode_outer(expressions).alias("expression"))
                .select("*", *_digests(F.col("expression"))))
    hashed = listed.select("rule", "rule_verdict", _digests(F.col("rule"))[0],
                           _digests(F.col("rule"))[1].alias("rule_digest"))
    fits = F.col("digest") == F.col("rule_digest")
    best = F.max(F.when(fits, F.struct(F.length("rule").alias("chars"), "rule", "rule_verdict")))
    return (expanded.join(hashed, "short_hash", "left")
            .groupBy("row", "page_id", "host", "path").agg(best.alias("best"))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict")))


# Rules for the crawl's sites: host, path, verdict.
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def judged_pages(spark, folder: str) -> DataFrame:
    """Judge every crawled page by the site rules."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return judge_urls(pages, spark.createDataFrame(SITE_RULES, "host string, path string, verdict string"))
