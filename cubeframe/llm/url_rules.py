"""Allow and block rules for URLs by host and path.

Each URL is expanded into expressions, one for every host suffix joined with
every leading folder of its path, as a rule could name them.  Expressions meet
rules in an equi-join on a short prefix of their SHA-256 digest; a meeting
counts once the full digests agree.  Of the rules that fit, the longest wins.

Only DataFrame functions are used.  The rules fix how many host labels and
path folders an expression can have, so long URLs expand no further than some
rule reaches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX_DIGITS = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or
    without ``://``.  The path keeps its case and is empty if none is given."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, upper, upper.lower()), path


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """A rule frame from ``(rule, verdict)`` pairs."""
    pairs = [F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in rules]
    return spark.range(1).select(F.inline(F.array(*pairs)))


def _expressions(host: Column, path: Column, labels: Column, folders: Column) -> Column:
    """Host suffixes of up to ``labels`` labels times the path's first
    ``folders`` leading folders, as ``suffix/folder/``."""
    parts = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), labels)),
                           lambda n: F.array_join(F.slice(parts, -n, n), "."))
    steps = F.split(path, "/")
    # A path a/b/c has the leading folders "", "a/", "a/b/" after its first slash.
    leading = F.transform(F.sequence(F.lit(1), F.least(F.size(steps) - 1, folders)),
                          lambda n: F.concat(F.array_join(F.slice(steps, 1, n), "/"), F.lit("/")))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(leading, lambda p: F.concat(s, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    A rule is a host, then a path that starts and ends with ``/``, as in
    ``example.com/de/``.  It fits its host and all subdomains if the URL's path
    starts with the rule's, so a URL without a path fits none.  The longest
    rule that fits wins, the longest host first among equally long ones; of
    equal rules with differing verdicts ``block`` wins.  Where none fits,
    ``rule`` is null and ``verdict`` the default.  Null and malformed URLs
    have an empty host and path.  Rules with a null part or without a slash at
    the end are left out.  Columns of ``pages`` with one of the four new names
    are replaced.
    """
    rules = (rules.filter(F.col("rule").endswith("/") & F.col("verdict").isNotNull())
             .groupBy("rule").agg(F.max("verdict").alias("verdict"))
             .withColumn("digest", F.sha2("rule", 256)))
    reach = rules.agg(
        F.coalesce(F.max(F.size(F.split(F.substring_index("rule", "/", 1), r"\."))), F.lit(0)).alias("labels"),
        F.coalesce(F.max(F.size(F.split("rule", "/")) - 1), F.lit(0)).alias("folders"))
    host, path = host_and_path(F.col("_url"))
    # A verdict depends on host and path only, so each pair is judged once.
    places = (pages.select(F.col(url).cast("string").alias("_url")).select(host.alias("_h"), path.alias("_p"))
              .filter("_h != '' AND _p != ''").distinct())
    expressions = (places.crossJoin(F.broadcast(reach)).filter("labels > 0")  # one row
                   .select("_h", "_p", F.explode(_expressions(F.col("_h"), F.col("_p"), F.col("labels"), F.col("folders"))).alias("e"))
                   .select("_h", "_p", F.sha2("e", 256).alias("full")))
    short = lambda c: F.substring(c, 1, PREFIX_DIGITS)
    best = (expressions.join(rules, (short("full") == short("digest")) & (F.col("full") == F.col("digest")))
            .groupBy("_h", "_p")
            .agg(F.max(F.struct(F.length("rule").alias("n"), F.length(F.substring_index("rule", "/", 1)).alias("m"),
                                "rule", "verdict")).alias("best")))
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    named = (pages.select(F.struct(*kept).alias("page"), F.col(url).cast("string").alias("_url"))
             .select("page", host.alias("host"), path.alias("path")))
    return (named.join(best, (F.col("host") == F.col("_h")) & (F.col("path") == F.col("_p")), "left")
            .select("page.*", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
