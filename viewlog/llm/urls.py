"""Verdicts on urls from host and path rules.

A url is expanded into every pair of a host suffix and a path beginning that a
rule could name.  Expansions and rules meet in an equi-join on a short hash
prefix; the full digests then confirm the match, and the longest rule that
fits decides.  Urls therefore never meet rules that can't fit, however long
the rule table grows.

A rule (host, path) fits its host and all subdomains where the url's path starts
with the rule's path, which ends in ``/`` or is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: str | Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; else empty."""
    found = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _expressions(host: str, path: str, host_parts: Column, path_parts: Column) -> Column:
    """Digests of all pairs of at most that many host labels and path segments."""
    labels, segments = F.split(host, r"\."), F.split(path, "/")
    hosts = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), host_parts)),
        lambda n: F.array_join(F.slice(labels, -n, n), "."),
    )
    # the last segment has no slash behind it; the empty path is a beginning of every path
    paths = F.transform(
        F.sequence(F.lit(0), F.least(F.size(segments) - 1, path_parts)),
        lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(segments, 1, n), "/"), F.lit("/"))),
    )
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.sha2(F.concat(h, F.lit("\0"), p), 256))))


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict.

    ``rules`` has the columns host, path and verdict; rows with a null, or with a
    path that doesn't end in ``/``, are left out, and among equal rules the
    verdict first in the alphabet holds.  The longest host decides, then the
    longest path.  Urls that no rule fits get ``default`` and a null rule; so do
    null urls and those without ``://``.  Columns of the same names are replaced.
    """
    named = (
        rules.where("host is not null and path is not null and verdict is not null")
        .where((F.col("path") == "") | F.col("path").endswith("/"))
        .groupBy(F.translate("host", _UPPER, _LOWER).alias("host"), "path").agg(F.min("verdict").alias("verdict"))
        .withColumn("digest", F.sha2(F.concat("host", F.lit("\0"), "path"), 256))
    )
    longest = named.agg(
        F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")) - 1)
    ).first()
    host_parts, path_parts = (F.lit(n or 0) for n in longest)
    parts = pages.drop("host", "path", "rule", "verdict").select(
        F.monotonically_increasing_id().alias("row_no"), F.struct("*").alias("page"), host(url).alias("host"),
        path(url).alias("path"),
    )
    expanded = parts.select(
        "row_no", "page", "host", "path",
        F.posexplode(_expressions("host", "path", F.greatest(host_parts, F.lit(1)), path_parts)).alias("no", "digest"),
    ).withColumn("page", F.when(F.col("no") == 0, F.col("page")))  # one copy of the row is enough
    short = F.left("digest", F.lit(PREFIX_DIGITS))
    candidates = named.select(
        short.alias("prefix"), F.col("digest").alias("full"),
        F.struct(
            F.length("host").alias("h"), F.length("path").alias("p"), F.concat("host", "path").alias("rule"), "verdict"
        ).alias("fit"),
    )
    return (
        expanded.withColumn("prefix", short).join(candidates, "prefix", "left")
        .withColumn("fit", F.when(F.col("digest") == F.col("full"), F.col("fit")))
        .groupBy("row_no")
        .agg(F.first("page", ignorenulls=True).alias("page"), F.first("host").alias("host"), F.first("path").alias("path"),
             F.max("fit").alias("fit"))
        .select("page.*", "host", "path", F.col("fit.rule").alias("rule"),
                F.coalesce("fit.verdict", F.lit(default)).alias("verdict"))
    )
