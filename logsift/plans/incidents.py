"""Error bursts in context: incidents across hosts, early warning signs and messages never seen before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logsift.functions import logline as L
from logsift.operators.dedupe import once_per_line
from logsift.operators.files import join_files
from logsift.operators.parse import NEEDS_MESSAGE, has_tokens, parsed_fields, well_formed_timed
from logsift.plans.sequences import error_bursts
from logsift.session import stored
from logsift.sources import tables


def fleet_incidents(log_lines: DataFrame, log_files: DataFrame, gap_seconds: int = 10, min_errors: int = 5) -> DataFrame:
    """Bursts of one day that overlap in time, on any hosts, joined into incidents.

    Columns: log_date, start_ns, end_ns, first_host (of the earliest burst), hosts, bursts, errors.
    The scan runs over bursts, of which a host has at most one per ``gap_seconds``.
    """
    bursts = error_bursts(log_lines, log_files, gap_seconds, min_errors)
    day = Window.partitionBy("log_date").orderBy("start_ns", "end_ns", "host")
    reached = F.max("end_ns").over(day.rowsBetween(Window.unboundedPreceding, -1))
    marked = bursts.withColumn("starts", F.when(F.col("start_ns") <= reached, 0).otherwise(1))
    numbered = marked.withColumn("incident", F.sum("starts").over(day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    joined = numbered.groupBy("log_date", "incident").agg(
        F.min("start_ns").alias("start_ns"),
        F.max("end_ns").alias("end_ns"),
        F.min(F.struct("start_ns", "host"))["host"].alias("first_host"),
        F.count_distinct("host").alias("hosts"),
        F.count(F.lit(1)).alias("bursts"),
        F.sum("errors").alias("errors"),
    )
    return joined.drop("incident")


def burst_precursors(
    log_lines: DataFrame, log_files: DataFrame, lead_seconds: int = 300, gap_seconds: int = 10, min_errors: int = 5
) -> DataFrame:
    """Messages that are more frequent shortly before an error burst: (level, template, lines, early, lift).

    A line below ERROR is early if a burst starts on its host within ``lead_seconds`` after it;
    ``lift`` compares a template's share of early lines with that of all lines. Lines meet the bursts
    of their own stretch of ``lead_seconds`` only, so a host's lines spread over many keys.
    """
    lead = lead_seconds * L.NANOS_PER_SECOND
    bursts = error_bursts(log_lines, log_files, gap_seconds, min_errors)
    # A start warns about the stretch it lies in and the one before it.
    here = L.idiv("start_ns", lead)
    ahead = bursts.withColumn("stretch", F.explode(F.array(here - 1, here)))
    ahead = ahead.groupBy("host", "log_date", "stretch").agg(F.collect_list("start_ns").alias("starts"))

    parsed = parsed_fields(log_lines, "file_id", with_message=True).filter(well_formed_timed() & (F.col("level") != "ERROR"))
    masked = parsed.withColumn("template", L.template("message")).withColumn("key", F.md5("template"))
    lines = join_files(once_per_line(masked, ["file_id", "time_ns", "level", "key"]), log_files, "inner")
    lines = lines.filter(F.col("log_date").isNotNull()).withColumnRenamed("file_host", "host")
    met = lines.withColumn("stretch", L.idiv("time_ns", lead)).join(ahead, ["host", "log_date", "stretch"], "left")
    soon = F.exists("starts", lambda s: (s > F.col("time_ns")) & (s - F.col("time_ns") <= lead))
    counts = met.groupBy("level", "key").agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(soon, 1)).alias("early"))
    counts = stored(counts, "precursors")
    all_lines, all_early = counts.agg(F.sum("lines"), F.sum("early")).first()
    usual = (all_early or 0) / (all_lines or 1)
    texts = masked.select("key", "template").distinct()
    return counts.filter(F.col("early") > 0).join(texts, "key").select(
        "level", "template", "lines", "early", (F.col("early") / F.col("lines") / F.lit(usual)).alias("lift")
    )


def new_error_templates(log_lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """Error messages that the log's first day did not have, with where and when they first appeared.

    Columns: template, first_date, lines and hosts (on that date), last_date, example_line_id.
    """
    parsed = parsed_fields(log_lines, "file_id", with_message=True).filter(has_tokens(NEEDS_MESSAGE) & (F.col("level") == "ERROR"))
    lines = once_per_line(parsed.withColumn("template", L.template("message")), ["file_id", "template"])
    totals = [F.sum("lines").alias("lines"), F.min("example").alias("example")]
    per_file = lines.groupBy("file_id", "template").agg(F.count(F.lit(1)).alias("lines"), F.min("line_id").alias("example"))
    dated = join_files(per_file, log_files, "inner").filter(F.col("log_date").isNotNull())
    per_host = dated.groupBy("template", "log_date", "file_host").agg(*totals)
    per_day = stored(per_host.groupBy("template", "log_date").agg(*totals, F.count("file_host").alias("hosts")), "error-templates")
    first_day = per_day.agg(F.min("log_date")).first()[0]
    seen = per_day.groupBy("template").agg(
        F.min(F.struct("log_date", "lines", "hosts", "example")).alias("first"), F.max("log_date").alias("last_date")
    )
    return seen.filter(F.col("first.log_date") > F.lit(first_day)).select(
        "template",
        F.col("first.log_date").alias("first_date"),
        F.col("first.lines").alias("lines"),
        F.col("first.hosts").alias("hosts"),
        "last_date",
        F.col("first.example").alias("example_line_id"),
    )


# ---------------------------------------------------------------- runners over stored tables


def run_fleet_incidents(spark: SparkSession, root: str) -> DataFrame:
    return fleet_incidents(tables.log_lines(spark, root), tables.log_files(spark, root))


def run_burst_precursors(spark: SparkSession, root: str) -> DataFrame:
    return burst_precursors(tables.log_lines(spark, root), tables.log_files(spark, root))


def run_new_error_templates(spark: SparkSession, root: str) -> DataFrame:
    return new_error_templates(tables.log_lines(spark, root), tables.log_files(spark, root))
