"""URL filters by rules on hosts and paths, matched in one sorted sweep.

A host is turned round label by label (`www.example.org` becomes `org.example.www.`), so all hosts that
a rule covers stand together in sort order: the rule is an interval. Pages are dealt out by range of that
key, each stretch gets the rules whose interval meets it, and a sweep over both in order keeps the stack
of nested rules that are open at each page. A host with many pages spreads over several stretches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from logsift.session import stored

RESULTS = ("host", "path", "rule", "verdict")
#: Verdict, host and path of the rules that the stored pages are judged by.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str, str], ...]) -> DataFrame:
    """A list of (verdict, host, path) as a table."""
    rows = F.array(*(F.struct(*(F.lit(v).alias(c) for v, c in zip(rule, ("verdict", "host", "path")))) for rule in rules))
    return spark.range(1).select(F.inline(rows))


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path, of a URL; both are empty without `://`."""
    parts = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(parts(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), parts(2)


def host_key(host: str | Column) -> Column:
    """The labels of a host from last to first, each with a full stop after it."""
    return F.concat_ws(".", F.reverse(F.split(host, r"\.")), F.lit(""))


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", keep: tuple[str, ...] = ("page_id",), default: str = "allow") -> DataFrame:
    """Judge every page by the longest rule that fits: the columns `keep`, host, path, rule, verdict.

    `rules` holds verdict, host and path. A rule fits its host and all subdomains of it, if the page's path
    starts with the rule's. The longest has the most characters in host and path together, then in the host.
    Of the same rule with two verdicts, the later in the alphabet counts: `block` before `allow`. Pages that
    no rule fits, a NULL url among them, have no rule and the verdict `default`. Repeated rows all stay. A
    column of `keep` that is named like a result gives way to it. All paths of one host's rules travel together.
    """
    host, path = host_and_path(F.col(url))
    kept = F.struct(*(c for c in keep if c not in RESULTS), F.lit(0).alias("_"))
    rows = pages.select(kept.alias("row"), host.alias("host"), path.alias("path")).withColumn("key", host_key("host"))
    # The number of the stretch is written down with its rows, as both sides of the join below need the same.
    rows = rows.repartitionByRange("key", F.xxhash64("path", "row")).withColumn("stretch", F.spark_partition_id())
    rows = stored(rows, "url-stretches")

    once = rules.where("host IS NOT NULL AND path IS NOT NULL").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    size = F.char_length("host") + F.char_length("path")
    rule = F.struct(size.alias("size"), F.char_length("host").alias("host_size"), F.concat("host", "path").alias("rule"), "verdict", "path")
    opened = once.groupBy(host_key("host").alias("key")).agg(F.collect_list(rule).alias("rules"))
    # One row per stretch, so never more than there are shuffle partitions.
    bounds = F.broadcast(rows.groupBy("stretch").agg(F.min("key").alias("first"), F.max("key").alias("last")))
    meets = (F.col("key") <= F.col("last")) & ((F.col("key") >= F.col("first")) | F.startswith("first", "key"))
    opened = opened.join(bounds, meets).select("stretch", "key", F.struct("key", "rules").alias("opened"))

    # The stack has a place for each number of labels. A rule stays in its place until the next one of as
    # many labels is opened, and is over once keys no longer start with its own.
    labels = lambda key: F.length(key) - F.length(F.replace(key, F.lit("."), F.lit("")))
    places = [r[0] for r in once.select(labels(host_key("host"))).distinct().collect()] or [0]
    sweep = W.partitionBy("stretch").orderBy("key", F.col("opened").isNull()).rowsBetween(W.unboundedPreceding, 0)
    stack = [F.last(F.when(labels(F.col("opened.key")) == n, F.col("opened")), ignorenulls=True).over(sweep) for n in places]
    swept = rows.unionByName(opened, allowMissingColumns=True).select("*", F.array(*stack).alias("stack"))
    fitting = F.flatten(F.transform(
        F.filter("stack", lambda s: s.isNotNull() & F.startswith(F.col("key"), s["key"])),
        lambda s: F.filter(s["rules"], lambda r: F.startswith(F.col("path"), r["path"])),
    ))
    swept = swept.where("opened IS NULL").withColumn("best", F.array_max(fitting))
    return swept.select("row.*", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")).drop("_")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every stored page."""
    return judge(spark.read.parquet(f"{root}/pages.parquet"), rule_table(spark, RULES))
