"""Daily metrics of the numbers inside messages, such as durations, queue depths and disk usage.

Medians and percentiles are exact. Instead of sorting all values of a template, each pass counts them in up to
4,096 equal ranges and goes on in the one that holds the wanted place, so no task needs all values of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from logsift.functions import logline as L
from logsift.operators.dedupe import once_per_line
from logsift.operators.files import join_files
from logsift.operators.parse import NEEDS_MESSAGE, has_tokens, parsed_fields
from logsift.session import stored
from logsift.sources import tables

RANGES = 4096
KEYS = ["key", "slot", "log_date"]


def values_at(values: DataFrame, places: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, name, value): the value at each of `places` (keys, name, place, low, high), counted from 1 in ascending order.

    `values` holds (keys, value, n), with n occurrences of the value. `low` and `high` are the key's smallest and
    largest value.
    """
    found = stored(places, "places")
    while not found.where("low < high").isEmpty():
        width = F.ceil((F.col("high") - F.col("low") + 1) / F.lit(RANGES).cast("decimal(20,0)")).cast("long")
        wide = found.withColumn("width", F.greatest(width, F.lit(1)))
        inside = wide.join(values, keys).where("value BETWEEN low AND high").withColumn("at", F.expr("(value - low) DIV width"))
        counted = inside.groupBy(*keys, "name", "place", "low", "width", "at").agg(F.sum("n").alias("n"))
        before = F.sum("n").over(W.partitionBy(*keys, "name").orderBy("at")) - F.col("n")
        hit = counted.withColumn("before", before).where("before < place AND place <= before + n")
        low = F.col("low") + F.col("at") * F.col("width")
        found = stored(hit.select(*keys, "name", (F.col("place") - F.col("before")).alias("place"), low.alias("low"), (low + F.col("width") - 1).alias("high")), "places")
    return found.select(*keys, "name", F.col("low").alias("value"))


def message_number_metrics(log_lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """(template, slot, log_date, n, min_value, p50, p95, max_value, mean) of each number in each template.

    A message's numbers are its runs of ASCII digits, counted by `slot` from 1; numbers of over 18 digits give no
    value. The percentiles are values that occur: those at half and at 95% of the ascending order, rounded up.
    """
    parsed = parsed_fields(log_lines, "file_id", with_message=True).where(has_tokens(NEEDS_MESSAGE))
    masked = parsed.withColumn("template", L.template("message")).withColumn("key", F.md5("template"))
    numbers = F.transform(F.regexp_extract_all("message", F.lit("[0-9]+"), 0), lambda d: F.when(F.length(d) <= 18, d).try_cast("long"))
    lines = once_per_line(masked.withColumn("numbers", numbers), ["file_id", "key", "numbers"])
    single = lines.select("file_id", "key", F.posexplode("numbers").alias("slot", "value")).where("value IS NOT NULL")
    per_file = single.groupBy("file_id", "key", (F.col("slot") + 1).alias("slot"), "value").agg(F.count(F.lit(1)).alias("n"))
    dated = join_files(per_file, log_files.where("log_date IS NOT NULL"), "inner")
    values = stored(dated.groupBy(*KEYS, "value").agg(F.sum("n").alias("n")), "message-numbers")

    totals = values.groupBy(*KEYS).agg(
        F.sum("n").alias("n"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        (F.sum(F.col("value").cast("double") * F.col("n")) / F.sum("n")).alias("mean"),
    )
    totals = stored(totals, "number-totals")
    wanted = [F.struct(F.lit(name).alias("name"), F.expr(f"(n * {share} + 99) DIV 100").alias("place")) for name, share in (("p50", 50), ("p95", 95))]
    places = totals.withColumn("wanted", F.explode(F.array(*wanted)))
    places = places.select(*KEYS, "wanted.*", F.col("min_value").alias("low"), F.col("max_value").alias("high"))
    at = values_at(values, places, KEYS).groupBy(*KEYS).agg(*[F.max(F.when(F.col("name") == p, F.col("value"))).alias(p) for p in ("p50", "p95")])
    names = masked.select("key", "template").distinct()
    joined = totals.join(at, KEYS).join(names, "key")
    return joined.select("template", "slot", "log_date", "n", "min_value", "p50", "p95", "max_value", "mean")


def run_message_number_metrics(spark: SparkSession, root: str) -> DataFrame:
    return message_number_metrics(tables.log_lines(spark, root), tables.log_files(spark, root))
