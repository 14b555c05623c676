"""Allow and block rules for web addresses, by host suffix and path prefix.

Every distinct (host, path) is expanded into all expressions that a rule could
be written as, e.g. ``a.example.net/en/x`` into ``example.net/en/`` and
``net/``. Expressions meet the rules in an equi-join on the first four bytes of
their SHA-256 digests; whole digests confirm a match and the longest rule wins.
Only as many labels and path segments are expanded as the longest rule has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: str) -> Column:
    """The text after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _part(text: str, mark: str, count: Column) -> Column:
    return F.call_function("substring_index", F.col(text), F.lit(mark), count)


def rules_table(spark, rules=RULES) -> DataFrame:
    return spark.createDataFrame(rules, "rule_host string, rule_path string, verdict string")


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` has ``rule_host, rule_path, verdict``. A rule fits its host and all
    subdomains where the path begins with the rule's, which ends in ``/``; one
    that does not end so fits only that whole path. Without a rule the verdict is
    allow. Of equally long rules the one that blocks wins. A url that is null or
    has no ``://`` has an empty host and path, which no rule fits. Repeated rows
    are judged alike; other columns are not read.
    """
    deepest = rules.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("rule_path", "/")))).first()
    labels, segments = (x or 0 for x in deepest)
    judged = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.lit(labels), F.size(F.split("host", r"\.")))),
                        lambda i: _part("host", ".", -i))
    short = F.transform(F.sequence(F.lit(1), F.least(F.lit(segments), F.size(F.split("path", "/")))),
                        lambda i: F.concat(_part("path", "/", i), F.lit("/")))
    paths = F.array_distinct(F.concat(F.filter(short, lambda p: F.startswith(F.col("path"), p)), F.array("path")))
    full = lambda host, path: F.sha2(F.concat(host, path), 256)
    keyed = rules.select(full("rule_host", "rule_path").alias("rule_digest"), "verdict",
                         F.concat("rule_host", "rule_path").alias("rule")).withColumn(
        "prefix", F.substring("rule_digest", 1, 8))
    expressions = judged.where("host != ''").select("host", "path").distinct() \
        .select("host", "path", F.explode(hosts).alias("suffix"), paths.alias("starts")) \
        .select("host", "path", "suffix", F.explode("starts").alias("start")) \
        .select("host", "path", full("suffix", "start").alias("digest")) \
        .withColumn("prefix", F.substring("digest", 1, 8))
    best = expressions.join(keyed, "prefix").where("digest = rule_digest").groupBy("host", "path").agg(
        F.max(F.struct(F.length("rule").alias("size"), "verdict", "rule")).alias("best"))
    return judged.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))
