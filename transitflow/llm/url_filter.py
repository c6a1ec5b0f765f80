"""Allow and block rules for URLs, matched by joining hashes.

A rule names a host and the beginning of a path. Each URL is expanded into the
host suffixes and path prefixes that rules could have; a short prefix of their
digests is joined with that of the rules, and the full digest confirms a match.
The rules may be as many as the URLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.llm.rows import keys_small_enough

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    # No host holds a slash, so the joined text tells both parts apart.
    return F.sha2(F.concat(host, F.lit("/"), path), 256)


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``(key, host, path, rule, verdict)`` for every row ``(key, url)``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains if the URL's path starts with the rule's. The longest rule
    that fits decides; of equally long ones, that with the longer host, then a
    block. Without one, ``rule`` is null and the verdict is ``default``. A null
    key or URL is judged like any other; repeated rows stay repeated.
    """
    rules = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()).select(
        _digest(F.col("host"), F.col("path")).alias("full"),
        F.struct(
            F.length(F.concat("host", "path")).alias("length"),
            F.length("host").alias("host_length"),
            (F.col("verdict") == "block").alias("blocks"),
            F.concat("host", "path").alias("rule"),
            F.col("verdict").alias("verdict"),
        ).alias("best"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("path_length"),
    )
    # Only as many labels and characters as some rule has can match.
    shapes = rules.agg(F.sort_array(F.collect_set("labels")).alias("labels"), F.sort_array(F.collect_set("path_length")).alias("lengths")).first()
    labels, lengths = F.array(*map(F.lit, shapes["labels"])).cast("array<int>"), F.array(*map(F.lit, shapes["lengths"])).cast("array<int>")

    pages = urls.groupBy("key", "url").agg(F.count("*").alias("times"))
    pages = pages.select("key", "url", "times", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parts = F.size(F.split("host", r"\."))
    suffixes = F.transform(F.filter(labels, lambda n: n <= parts), lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    prefixes = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.left(F.col("path"), n))
    pairs = F.flatten(F.transform(suffixes, lambda h: F.transform(prefixes, lambda p: _digest(h, p))))
    tried = pages.withColumn("digest", F.explode_outer(F.array_distinct(pairs)))
    known = rules.select(F.left("full", F.lit(8)).alias("short"), "full", "best")
    matched = tried.join(keys_small_enough(known), (F.left("digest", F.lit(8)) == F.col("short")) & (F.col("digest") == F.col("full")), "left")
    judged = matched.groupBy("key", "url", "times", "host", "path").agg(F.max("best").alias("best"))
    judged = judged.withColumn("time", F.explode(F.sequence(F.lit(1).cast("long"), "times")))
    return judged.select("key", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
