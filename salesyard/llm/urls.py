"""URL allow and block rules, looked up by hashed expressions.

A rule names a host and a path prefix and covers the host, its subdomains and every path
below.  Each URL expands into the expressions that could name it in a rule: its host
suffixes with its path prefixes.  Expressions meet the rules in an equi-join on a short
prefix of their digest, the full digest confirms, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORT_DIGITS = 8
# One popular expression, such as a top-level domain, is spread over this many join keys.
SALTS = 16


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """From the end of the host to the next ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def hashed_rules(rules: DataFrame) -> DataFrame:
    """Rules (``rule``, ``verdict``) with their digests; a rule is a host, ``/`` and path segments ending in ``/``.

    Rules that don't have that form can't cover any URL and are an error.
    """
    wrong = F.raise_error(F.concat(F.lit("not a rule of the form host/ or host/path/: "), "rule"))
    digest = F.sha2(F.when(F.col("rule").rlike(r"^[^/]+/(.*/)?$"), F.col("rule")).otherwise(wrong), 256)
    return (rules.where("rule is not null")
            .select("rule", "verdict", digest.alias("digest"))
            .withColumn("short", F.substring("digest", 1, SHORT_DIGITS)))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    The longest rule that covers the URL decides; between equal rules with different
    verdicts, ``block`` does.  ``rule`` is null and ``verdict`` is ``default`` where none
    covers it, which includes null URLs and those without ``://``: their host and path are
    empty.  Repeated rows are judged and returned one by one.
    """
    hashed = hashed_rules(rules)
    depth = hashed.agg(F.max(F.size(F.split(F.substring_index("rule", "/", 1), r"\."))).alias("labels"),
                       F.max(F.length("rule") - F.length(F.replace("rule", F.lit("/")))).alias("slashes")).first()
    labels, slashes = depth["labels"] or 0, depth["slashes"] or 0
    result = ["host", "path", "rule", "verdict"]
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in result]).alias("row"),
                        url_host(F.col(f"`{url}`")).alias("host"), url_path(F.col(f"`{url}`")).alias("path"))
    rows = rows.withColumn("id", F.monotonically_increasing_id())
    # Expressions longer than the longest rule can't match one, so they aren't built.
    dots = F.length("host") - F.length(F.replace("host", F.lit(".")))
    levels = F.length("path") - F.length(F.replace("path", F.lit("/")))
    hosts = F.transform(F.sequence(F.lit(1), F.least(dots + 1, F.lit(max(labels, 1)))),
                        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    paths = F.when(levels > 0, F.transform(
        F.sequence(F.lit(1), F.least(levels, F.lit(max(slashes, 1)))),
        lambda n: F.concat(F.call_function("substring_index", F.col("path"), F.lit("/"), n), F.lit("/"))))
    expressions = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))
    salted = hashed.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    digests = F.transform(F.array_distinct(expressions), lambda e: F.sha2(e, 256))
    looked_up = (rows.withColumn("digest", F.explode_outer(digests))
                 .withColumn("short", F.substring("digest", 1, SHORT_DIGITS))
                 .withColumn("salt", F.pmod("id", F.lit(SALTS)).cast("int"))
                 .join(salted, ["short", "salt", "digest"], "left"))
    strength = F.struct(F.length("rule"), F.instr("rule", "/"), F.col("verdict") == "block", "rule", "verdict")
    judged = looked_up.groupBy("id", "row", "host", "path").agg(
        F.max(F.when(F.col("rule").isNotNull(), strength)).alias("best"))
    return judged.select("row.*", "host", "path", F.col("best.rule").alias("rule"),
                         F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
