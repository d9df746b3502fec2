"""Allow and block rules for URLs, matched by a distributed sort-merge range join.

A rule names a host and a path.  It fits URLs on that host or any subdomain
whose path starts with the rule's path; the longest fitting rule decides.

Hosts are written with their labels reversed (``www.example.com`` becomes
``com.example.www``), so a rule is a prefix of the keys it fits, and a prefix is
an interval of the sorted keys.  URL keys and interval ends are sorted together
and swept once.  Open intervals nest like brackets: their count is the depth of
a stack, and the top of the stack is the latest rule opened at the present
depth.  The sweep runs in all partitions at once; each partition starts from
the stack that the earlier partitions leave, a table of one row per partition
and depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\.", -1))


def _key(labels: Column, path: Column) -> Column:
    """A host holds no slash, so one behind it keeps ``example.com`` apart from ``example.company``."""
    return F.concat(F.array_join(labels, "."), F.lit("/"), path).cast("binary")


def match_url_rules(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``urls`` with the columns host, path, rule and verdict.

    ``rules`` has the text columns host, path and verdict.  A URL that no rule
    fits, a null and a text without ``://`` get a null rule and ``default``.  Of
    rules for the same host and path, block wins; of fitting rules of equal
    length, the one with the longer host.  A rule with a null host, path or
    verdict is ignored.  Columns of ``urls`` that bear one of the four names are
    replaced; every row is returned once, repeated rows too.
    """
    urls = urls.drop("host", "path", "rule", "verdict") if url_col not in ("host", "path", "rule", "verdict") else urls
    pages = urls.withColumns({"host": url_host(urls[url_col]), "path": url_path(urls[url_col])})
    rules = (rules.where("host is not null and path is not null and verdict is not null")
             .groupBy(F.translate("host", UPPER, LOWER).alias("host"), "path").agg(F.max("verdict").alias("verdict")))

    # One key for each level of a host, so that subdomains fall inside the rules of their parents.
    distinct = pages.where("host != ''").select("host", "path").distinct()
    labels = distinct.select("host", "path", _reversed_labels(F.col("host")).alias("labels"))
    probes = labels.select("host", "path", F.explode(F.sequence(F.lit(1), F.size("labels"))).alias("level"), "labels")
    nothing = F.lit(None).cast("struct<length:int,host_length:int,rule:string,verdict:string>")
    probes = probes.select(_key(F.slice("labels", F.lit(1), F.col("level")), F.col("path")).alias("key"),
                           F.lit(0).alias("step"), nothing.alias("opened"), "host", "path")
    rule = F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"),
                    F.concat("host", "path").alias("rule"), "verdict")
    bounds = rules.select(_key(_reversed_labels(F.col("host")), F.col("path")).alias("key"), rule.alias("rule"))
    no_url = [F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path")]
    opens = bounds.select("key", F.lit(1).alias("step"), F.col("rule").alias("opened"), *no_url)
    # No UTF-8 text holds the byte FF: it sorts behind every key that starts with the rule's.
    closes = bounds.select(F.concat("key", F.unhex(F.lit("FF"))), F.lit(-1), nothing, *no_url)

    order = [F.col("key"), F.col("step").desc(), F.col("host"), F.col("path")]
    events = stored(probes.unionAll(opens).unionAll(closes).repartitionByRange(*order)
                    .withColumn("part", F.spark_partition_id()), "url-events")

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    depth_before = events.groupBy("part").agg(F.sum("step").alias("change")).select(
        "part", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("depth_before"))
    upto = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    swept = events.withColumn("steps", F.sum("step").over(upto)).join(depth_before, "part").withColumn(
        "depth", F.col("depth_before") + F.col("steps"))
    at_depth = Window.partitionBy("part", "depth").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    swept = swept.withColumn("top", F.last("opened", ignorenulls=True).over(at_depth))
    left = swept.groupBy("part", "depth").agg(
        F.max_by("opened", F.when(F.col("opened").isNotNull(), F.col("key"))).alias("left"))
    left = left.select("part", "depth", F.last("left", ignorenulls=True).over(
        Window.partitionBy("depth").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("inherited"))
    fits = (swept.where("host is not null and depth > 0").join(left, ["part", "depth"])
            .groupBy("host", "path").agg(F.max(F.coalesce("top", "inherited")).alias("best")))
    return (pages.join(fits, ["host", "path"], "left")
            .select(*[c for c in pages.columns if c not in ("host", "path")], "host", "path",
                    F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
