"""Allow and block rules for hosts and paths, applied to every url by a sorted sweep.

A host is turned round, label by label (``news.example.org`` becomes ``org.example.news.``),
so a rule's host and all its subdomains form one interval of sorted keys. Intervals are
nested or apart, never crossing. The sweep meets an interval's start and end as marks among the
sorted hosts; each mark holds the stack of rules that are active from there on, and each
host takes the stack of the last mark before it. Hosts are made distinct first, so a hot
host costs one row in the sweep.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.order import carried

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _marks(rules: DataFrame) -> DataFrame:
    """For each rule host the marks ``(key, stack)`` at the start and end of its interval."""
    labels = F.split("host", r"\.")
    hosts = rules.select("host").distinct()
    up = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    above = hosts.select("host", F.explode(up).alias("over"))
    active = above.join(rules.withColumnRenamed("host", "over"), "over")
    rule = F.struct("over", "path", "verdict")
    stacks = active.groupBy("host").agg(
        F.collect_list(rule).alias("inside"), F.collect_list(F.when(F.col("over") != F.col("host"), rule)).alias("after")
    )
    start = _key(F.col("host"))
    # "/" is the character after ".", so this is the first key past all subdomains.
    end = F.concat(F.expr("left(k, length(k) - 1)"), F.lit("/"))
    keyed = stacks.withColumn("k", start)
    starts = keyed.select(F.col("k").alias("key"), F.col("inside").alias("stack"))
    return starts.unionByName(keyed.select(end.alias("key"), F.col("after").alias("stack")))


def judged(urls: DataFrame, rules: Iterable[tuple[str, str, str]] | DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` are rows (host, path, verdict): a rule fits its host and all subdomains where
    the url's path starts with the rule's. The longest fitting rule decides (by characters of
    host and path together, then of the host; among repeated rules the one whose verdict sorts last,
    so block beats allow). Without one, ``rule`` is null and the verdict is ``default``. A null url or one without ``://`` has
    an empty host and path, which fit no rule. Existing columns of these four names are
    replaced; every input row gives one row. The rules above one host must fit in a row.
    """
    if not isinstance(rules, DataFrame):
        rules = urls.sparkSession.createDataFrame(list(rules), "host string, path string, verdict string")
    marks = _marks(rules.select("host", "path", "verdict").dropna().distinct())
    rows = urls.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).drop("rule", "verdict")
    hosts = rows.select("host").distinct()
    events = hosts.select(_key(F.col("host")).alias("key"), "host").unionByName(marks, allowMissingColumns=True)
    # Nulls sort first: a rule's mark comes before the host that equals the rule's.
    swept = carried(events, ["key", "host"], "stack", "active").where("host IS NOT NULL").select("host", "active")
    fitting = F.filter("active", lambda r: F.startswith(F.col("path"), r["path"]))
    ranked = F.transform(
        fitting,
        lambda r: F.struct(
            (F.length(r["over"]) + F.length(r["path"])).alias("long"), F.length(r["over"]).alias("host_long"),
            r["verdict"].alias("verdict"), F.concat(r["over"], r["path"]).alias("rule"),
        ),
    )
    best = rows.join(swept, "host", "left").withColumn("__best", F.array_max(ranked))
    verdict = F.coalesce("__best.verdict", F.lit(default))
    return best.withColumns({"rule": F.col("__best.rule"), "verdict": verdict}).drop("active", "__best")
