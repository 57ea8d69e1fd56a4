"""Judge URLs by allow and block rules on hosts and path beginnings.

A URL is expanded into every combination of host suffix and path prefix that a rule could
name. These meet the rules in an equi-join on a short hash, as a large rule list would be
stored; equal full digests then confirm a match, and the longest matching rule decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.work import Workspace

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column | str) -> Column:
    """What stands between the first "://" and the path, A-Z in lower case; else empty."""
    found = F.translate(F.regexp_extract(url, _PARTS, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(found, F.lit(""))


def path(url: Column | str) -> Column:
    """The path after the host, without query and fragment; empty when there is none."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _hashed(df: DataFrame, expression: Column) -> DataFrame:
    digest = F.unhex(F.sha2(expression, 256))
    return df.withColumn("digest", digest).withColumn("short", F.substring("digest", 1, 4))


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to ``pages`` (with a column ``url``; columns of these
    names are replaced, others kept).

    ``rules`` has host, path and verdict (allow or block). A rule fits its host and all its
    subdomains when the URL's path starts with the rule's; the longest one wins, then the one
    with the longer host, then block before allow. URLs that no rule fits, null ones included,
    get a null rule and the verdict ``otherwise``. Each row is judged, repeated ones too."""
    kept = Workspace(pages.sparkSession, "url_rules")
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    pages = pages.select(*own, host("url").alias("host"), path("url").alias("path"))
    # Only lengths that occur in rules can match: at most as many as a URL has characters.
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).distinct().collect()
    labels = F.lit(sorted({s["labels"] for s in shapes}) or [1])
    lengths = F.lit(sorted({s["length"] for s in shapes}) or [0])
    suffixes = F.array_distinct(F.transform(labels, lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n)))
    prefixes = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    asked = pages.select("host", "path").where("host != ''").distinct()
    asked = asked.withColumn("suffix", F.explode(suffixes)).withColumn("prefix", F.explode(prefixes))
    asked = _hashed(asked, F.concat("suffix", "prefix"))
    listed = _hashed(rules.select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict"), F.col("rule"))
    matches = asked.join(listed.withColumnRenamed("digest", "rule_digest"), "short").where("digest = rule_digest")
    best = F.max(F.struct(F.length("rule").alias("length"), "host_length", "verdict", "rule")).alias("best")
    judged = kept.save(matches.groupBy("host", "path").agg(best).select("host", "path", "best.rule", "best.verdict"))
    return pages.join(judged, ["host", "path"], "left").select(*own, "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))
