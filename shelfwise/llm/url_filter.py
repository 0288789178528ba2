"""URL rules looked up by hashed host and path expressions.

Every URL is expanded into its host suffixes combined with its path prefixes.
These meet the rules in an equi-join on the first 32 bits of their digests;
the full digest and the rule's whole path then confirm the match, and the
longest rule decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PREFIX_DIGITS = 8


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _keyed(df: DataFrame, key: Column) -> DataFrame:
    digest = F.sha2(key, 256)
    return df.withColumn("digest", digest).withColumn("short", F.substring("digest", 1, _PREFIX_DIGITS))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge the ``url`` of every row of ``pages`` (page_id, url) by ``rules`` (host, path, verdict).

    A rule fits its host and all subdomains if the URL's path starts with the
    rule's path.  The longest rule wins (host and path together; then the longer
    host; then ``block`` over ``allow``).  Returns one row per row of ``pages``:
    page_id, host, path, rule (host and path, or null) and verdict (the rule's,
    or ``default``).  A null URL or one without ``://`` has an empty host and
    path and gets ``default``.  Rules with a null field or an empty host are
    ignored; repeated rules count once; either table may be empty.

    Each distinct host and path is expanded once, and only as deep as the deepest
    rule reaches, so a popular or very long URL costs no more than any other.
    """
    usable = rules.select("host", "path", "verdict").dropna().where(F.col("host") != "")
    usable = usable.withColumn("host", F.translate("host", string.ascii_uppercase, string.ascii_lowercase))
    deepest = usable.agg(
        F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(0)).alias("labels"),
        F.coalesce(F.max(F.size(F.split("path", "/")) - 1), F.lit(0)).alias("slashes"),
    ).first()
    # A rule's path is hashed up to its last slash, where expansion can meet it.
    keyed_rules = _keyed(usable, F.concat("host", F.regexp_extract("path", "(?s)^.*/", 0))).select(
        "short", "digest", F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict"
    )

    located = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    places = located.select("host", "path").where(F.col("host") != "").distinct()
    labels, steps = F.split("host", r"\."), F.split("path", "/")
    suffixes = F.transform(
        F.sequence(F.lit(0), F.least(F.size(labels), F.lit(deepest["labels"]))),
        lambda k: F.array_join(F.slice(labels, F.size(labels) - k + 1, k), "."),
    )
    prefixes = F.transform(
        F.sequence(F.lit(0), F.least(F.size(steps) - 1, F.lit(deepest["slashes"]))),
        lambda k: F.array_join(F.transform(F.slice(steps, F.lit(1), k), lambda s: F.concat(s, F.lit("/"))), ""),
    )
    expanded = (
        places.withColumn("suffix", F.explode(suffixes))
        .where(F.col("suffix") != "")
        .withColumn("prefix", F.explode(prefixes))
    )
    hits = (
        _keyed(expanded, F.concat("suffix", "prefix"))
        .join(keyed_rules, "short")
        .where(F.col("path").startswith(F.col("rule_path")))
        .where(keyed_rules["digest"] == F.sha2(F.concat("suffix", "prefix"), 256))
    )
    rule = F.concat("rule_host", "rule_path")
    best = hits.groupBy("host", "path").agg(
        F.max(
            F.struct(
                F.length(rule).alias("length"),
                F.length("rule_host").alias("host_length"),
                (F.col("verdict") == "block").alias("blocks"),
                rule.alias("rule"),
                F.col("verdict").alias("verdict"),
            )
        ).alias("best")
    )
    return located.join(best, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A table of (host, path, verdict) rules for ``judge_urls``."""
    return spark.createDataFrame(rules, "host string, path string, verdict string")
