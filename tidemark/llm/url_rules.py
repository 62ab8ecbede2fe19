"""Allow and block rules for URLs, matched through hashed host-suffix and path-prefix expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HASH_PREFIX = 8
"""Hex digits of the digest that the join compares; full digests are confirmed afterwards."""

DOMAIN_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
                ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case (ASCII)."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(_after_scheme(url), "/", 1))
    host = F.substring_index(F.substring_index(rest, "?", 1), "#", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, _after_scheme(url))
    whole = F.substring_index(F.substring_index(rest, "?", 1), "#", 1)
    slash = F.instr(whole, "/")
    return F.coalesce(F.when(slash > 0, F.substr(whole, slash)), F.lit(""))


def _after_scheme(url: Column) -> Column:
    return F.substr(url, F.instr(url, "://") + 3)


def _folder(path: Column) -> Column:
    """The path up to its last slash, which is the part of a rule that can be compared by hash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every page.

    ``rules`` has the columns host, path and verdict. A rule fits its host and all
    subdomains where the page's path starts with the rule's path; the longest fitting
    rule wins, and among equally long ones ``block`` before ``allow``, then the smaller
    text. Pages that no rule fits get a null rule and ``default``.

    Each distinct (host, path) is expanded into its host suffixes and path prefixes, no
    deeper than the deepest rule. Their digests meet the rules' in an equi-join on a short
    prefix; the full digest and the end of the rule's path are confirmed after it. A null
    URL, or one without ``://``, has an empty host and path. Repeated pages are judged
    alike, rules with a null host or path never fit, and columns of ``pages`` named like a
    result are replaced.
    """
    judged = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    rules = rules.dropna(subset=["host", "path"]).distinct().select(
        F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.col("path").alias("rule_path"),
        F.col("verdict").alias("rule_verdict"))
    rules = rules.withColumn("digest", F.sha2(F.concat("rule_host", F.lit("\n"), _folder(F.col("rule_path"))), 256))
    depth = rules.agg(F.coalesce(F.max(F.size(F.split("rule_host", r"\."))), F.lit(0)).alias("labels"),
                      F.coalesce(F.max(F.size(F.split("rule_path", "/"))), F.lit(0)).alias("folders")).first()

    labels, parts = F.split("host", r"\."), F.split("path", "/")
    expanded = (judged.select("host", "path").distinct()
                .withColumn("suffix", F.explode(F.transform(
                    F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(depth.labels, 1)))),
                    lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))))
                .withColumn("prefix", F.explode(F.transform(
                    F.sequence(F.lit(0), F.least(F.size(parts) - 1, F.lit(max(depth.folders - 1, 0)))),
                    lambda n: F.when(n == 0, F.lit("")).otherwise(
                        F.concat(F.call_function("substring_index", F.col("path"), F.lit("/"), n), F.lit("/"))))))
                .withColumn("expression", F.sha2(F.concat("suffix", F.lit("\n"), "prefix"), 256)))
    fits = expanded.join(rules.withColumn("short", F.substring("digest", 1, HASH_PREFIX)),
                         F.substring("expression", 1, HASH_PREFIX) == F.col("short"))
    fits = fits.where((F.col("expression") == F.col("digest")) & F.col("path").startswith(F.col("rule_path")))
    text = F.concat("rule_host", "rule_path")
    best = fits.groupBy("host", "path").agg(F.min(F.struct(
        (-F.length(text)).alias("precedence"), (F.col("rule_verdict") != "block").alias("allows"),
        text.alias("rule"), F.col("rule_verdict").alias("verdict"))).alias("best"))
    return (judged.drop("rule", "verdict").join(best, ["host", "path"], "left")
            .withColumns({"rule": F.col("best.rule"), "verdict": F.coalesce("best.verdict", F.lit(default))})
            .drop("best"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by the domain rules."""
    rules = spark.createDataFrame(DOMAIN_RULES, "host string, path string, verdict string")
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
