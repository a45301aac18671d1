"""Allow and block rules for URLs, matched in one sorted sweep over reversed host names."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airspark.llm.common import task_count

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
DEFAULT_VERDICT = "allow"


def url_host(url: Column) -> Column:
    """Host of a URL, from its first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, _URL, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Path of a URL, from its host to ``?``, ``#`` or the end; empty for a null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels from last to first, each ended by a dot: a domain's key starts those of all its subdomains."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT, id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains where the page's path starts
    with its own; the longest wins, of equal ones the greatest verdict (``block`` over ``allow``). Without a rule
    the verdict is ``default``.

    In the order of reversed host names a domain and its subdomains form an interval, and intervals nest. A sweep
    in that order keeps the last rule host of each number of labels, a stack whose entries are checked against
    the page's host. Pages are dealt evenly to as many sweeps as the session has shuffle tasks, each with
    its own copy of the rules, so a host with very many pages is no one's burden; rules have to be few enough
    for that. The driver learns only which numbers of labels occur.

    Null and malformed URLs have an empty host and path, which no rule fits; repeated rows come back as often as
    they occur; rules with a null host or path fit nothing.
    """
    tasks = task_count(pages)
    url, of_host = F.col(url_column), F.struct("path", "verdict")
    hosts = (
        rules.where("host is not null and path is not null")
        .groupBy("host")
        .agg(F.collect_set(of_host).alias("rules"))
        .select(host_key(F.col("host")).alias("key"), F.size(F.split("host", r"\.")).alias("labels"), F.col("host").alias("rule_host"), "rules")
    )
    depths = sorted(r["labels"] for r in hosts.select("labels").distinct().collect())
    host, path = url_host(url), url_path(url)
    asked = pages.select(
        F.pmod(F.xxhash64(id_column, url_column), F.lit(tasks)).cast("int").alias("sweep"),
        host_key(host).alias("key"),
        F.col(id_column).cast("bigint").alias("page_id"),
        host.alias("host"),
        path.alias("path"),
    )
    given = hosts.withColumn("sweep", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
    events = asked.unionByName(given, allowMissingColumns=True)
    sweep = Window.partitionBy("sweep").orderBy("key", F.col("labels").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    entry = F.struct("key", F.col("rule_host").alias("host"), "rules")
    stack = [F.last(F.when(F.col("labels") == depth, entry), ignorenulls=True).over(sweep).alias(f"at_{depth}") for depth in depths]
    swept = events.select("page_id", "host", "path", "key", "labels", *stack).where("labels is null")
    fitting = [
        F.when(
            F.startswith(F.col("key"), F.col(f"at_{depth}.key")),
            F.transform(
                F.filter(F.col(f"at_{depth}.rules"), lambda rule: F.startswith(F.col("path"), rule["path"])),
                lambda rule: _choice(F.concat(F.col(f"at_{depth}.host"), rule["path"]), rule["verdict"]),
            ),
        )
        for depth in depths
    ]
    none = F.array(_choice(F.lit(None).cast("string"), F.lit(default)))
    best = F.array_max(F.concat(none, *(F.coalesce(x, F.filter(none, lambda choice: F.lit(False))) for x in fitting)))
    return swept.withColumn("best", best).select("page_id", "host", "path", "best.rule", "best.verdict")


def _choice(rule: Column, verdict: Column) -> Column:
    return F.struct(F.coalesce(F.length(rule), F.lit(-1)).alias("length"), rule.alias("rule"), verdict.alias("verdict"))
