"""Published daily figures, and what late lines changed in them.

Every night the four reports of each day cover all lines received so far. As all four are sums or maxima, the
lines received since the last run are enough to bring the figures up to date.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from logsift.functions import logline as L
from logsift.functions.params import time_of_day_ns
from logsift.operators.files import join_files
from logsift.operators.merge import Store
from logsift.operators.parse import NEEDS_LEVEL, NEEDS_MESSAGE, parse_lines, well_formed_timed
from logsift.plans import reports
from logsift.session import stored, work_path
from logsift.sources import tables

FIGURE = ["log_date", "report", "key"]


def received_figures(log_lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """(run_date, log_date, report, key, value): what the lines first received on each UTC date add to each figure.

    Reports are '1' levels in the default window, '2' error seconds, '3' all levels and '4' longest messages,
    whose value is a length. A line is received with its first delivery that has text.
    """
    parsed = parse_lines(log_lines.where("value IS NOT NULL").select("line_id", "file_id", "ingested_at", "value"))
    hit = well_formed_timed() & reports.matches(reports.DEFAULT_PATTERN)
    inside = reports.in_window(time_of_day_ns(reports.DEFAULT_START), time_of_day_ns(reports.DEFAULT_END))
    figure = lambda when, report, key, value: F.when(when, F.struct(F.lit(report).alias("report"), key.alias("key"), value.alias("value")))
    one, level = F.lit(1).cast("long"), F.col("level")
    figures = F.array_compact(F.array(
        figure(hit & inside, "1", level, one),
        figure(hit & (level == "ERROR"), "2", L.second_bucket("time_text"), one),
        figure(F.col("n_tokens") >= NEEDS_LEVEL, "3", level, one),
        figure(F.col("n_tokens") >= NEEDS_MESSAGE, "4", level, L.utf16_length("msg_token")),
    ))
    lines = parsed.select("line_id", "file_id", "ingested_at", figures.alias("figures"))
    once = lines.groupBy("line_id", "file_id", "figures").agg(F.min("ingested_at").alias("at"))
    run_date = F.date_from_unix_date(F.floor(F.unix_micros("at") / 86_400_000_000).cast("int"))
    added = once.select("file_id", run_date.alias("run_date"), F.inline("figures"))
    total = F.when(F.col("report") == "4", F.max("value")).otherwise(F.sum("value")).alias("value")
    per_file = added.groupBy("file_id", "run_date", "report", "key").agg(total)
    return join_files(per_file, log_files.where("log_date IS NOT NULL"), "inner").groupBy("run_date", *FIGURE).agg(total)


def publish(log_lines: DataFrame, log_files: DataFrame, path: str, until: datetime.date | None = None) -> DataFrame:
    """Make up for all runs up to that after the date `until` (default: all dates); return the store's corrections.

    The store at `path` keeps the latest figures and, for each run, those that are new or changed: (run_date,
    log_date, report, key, old_value, new_value). Both change together, and repeating a run changes nothing.
    """
    spark, store = log_lines.sparkSession, Store(log_lines.sparkSession, path)
    before, corrections = store.read("figures"), store.read("corrections")
    added = received_figures(log_lines, log_files)
    if until is not None:
        added = added.where(F.col("run_date") <= F.lit(until))
    if corrections is not None:
        added = added.where(F.col("run_date") > F.lit(corrections.agg(F.max("run_date")).first()[0]))
    added = stored(added, "received-figures")
    if added.isEmpty():
        return corrections if corrections is not None else spark.createDataFrame([], "run_date DATE, log_date DATE, report STRING, key STRING, old_value BIGINT, new_value BIGINT")
    # The figures of the last run come before all dates.
    steps = added if before is None else added.unionByName(before.withColumn("run_date", F.lit(None).cast("date")))
    runs = W.partitionBy(*FIGURE).orderBy(F.col("run_date").asc_nulls_first())
    value = F.when(F.col("report") == "4", F.max("value").over(runs)).otherwise(F.sum("value").over(runs))
    steps = steps.withColumn("new_value", value).withColumn("old_value", F.lag("new_value").over(runs))
    steps = stored(steps.select("run_date", *FIGURE, "old_value", "new_value"), "figure-steps")
    latest = steps.groupBy(*FIGURE).agg(F.max("new_value").alias("value"))
    changed = steps.where("run_date IS NOT NULL AND NOT (old_value <=> new_value)")
    store.commit(store.write("figures", latest) | store.write("corrections", changed, "run_date"))
    return store.read("corrections")


def run_nightly_report_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Publish the first week, then the remaining nights, then repeat the last one."""
    lines, files, path = tables.log_lines(spark, root), tables.log_files(spark, root), work_path(spark, "published")
    first = lines.agg(F.min("ingested_at")).first()[0]
    for until in ([first.date() + datetime.timedelta(days=7)] if first else []) + [None, None]:
        found = publish(lines, files, path, until)
    return found.select("run_date", *FIGURE, "old_value", "new_value")
