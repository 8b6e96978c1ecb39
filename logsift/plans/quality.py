"""Data quality: malformed lines, saved configurations, saved count files, redeliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions import logline as L
from logsift.operators.dedupe import distinct_lines
from logsift.operators.parse import BAD_TIME, NO_LEVEL, NO_MESSAGE, malformed_reason, parsed_fields
from logsift.sources import tables
from logsift.sources.text import split_count_line

# Reasons a saved configuration is refused, in the order they are checked.
EMPTY_REGEX = "empty_regex"
BAD_REGEX = "bad_regex"
BAD_START = "bad_start"
BAD_END = "bad_end"
BAD_REDUCERS = "bad_reducers"


def quarantine(log_lines: DataFrame, reasons: tuple[str, ...] = (NO_LEVEL, NO_MESSAGE, BAD_TIME)) -> DataFrame:
    """Lines a report cannot read: (line_id, value, reason), by default those of the windowed report.

    ``reasons`` are those that stop a line from feeding the report. In plain text files, which have no
    line_id, each row is a line of its own.

    The reason is the first of no_level (under 3 tokens, NULL included),
    no_message (under 6) and bad_time (token 0 not a time of day). A line's
    text is the non-NULL text of any delivery, so a NULL copy of a line that
    arrived with text elsewhere is not malformed. The shuffle carries the id
    and two flags per delivery, and the text only for malformed ones.
    """
    stops = lambda reason: F.when(reason.isin(*reasons), reason)
    if "line_id" not in log_lines.columns:
        rows = parsed_fields(log_lines).select(F.lit(None).cast("long").alias("line_id"), "value", stops(malformed_reason()).alias("reason"))
        return rows.filter(F.col("reason").isNotNull())
    parsed = parsed_fields(log_lines).withColumn("reason", stops(malformed_reason()))
    has_text = F.col("value").isNotNull()
    per_line = parsed.groupBy("line_id").agg(
        # A line without text always has a reason.
        F.max(F.col("reason").isNull()).alias("ok"),
        F.any_value(F.when(has_text & F.col("reason").isNotNull(), F.struct("value", "reason")), True).alias("bad"),
    )
    bad = per_line.filter(~F.col("ok"))
    return bad.select(
        "line_id",
        F.col("bad.value").alias("value"),
        F.coalesce(F.col("bad.reason"), F.lit(NO_LEVEL)).alias("reason"),
    )


def dedupe_redelivered_lines(log_lines: DataFrame) -> DataFrame:
    """One row per line_id with first and last arrival and number of deliveries."""
    return distinct_lines(log_lines)


# ---------------------------------------------------------------- configurations


def config_time_ok(text: str | Column) -> Column:
    """A configured bound: a valid time of day with text on both sides of a '.'."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(L.is_time_of_day(t) & t.rlike(r"^[^.]+\.[^.]"), F.lit(False))


def validate_report_configs(report_configs: DataFrame) -> DataFrame:
    """(config_id, valid, reason) for every saved configuration.

    The regex is compiled by the JVM's own engine, per row, on the executors.
    """
    reason = (
        F.when(F.col("regex") == "", F.lit(EMPTY_REGEX))
        .when(~L.java_regex_is_valid("regex"), F.lit(BAD_REGEX))
        .when(~config_time_ok("start_time"), F.lit(BAD_START))
        .when(~config_time_ok("end_time"), F.lit(BAD_END))
        .when(F.coalesce(F.col("reducers"), F.lit(0)) < 1, F.lit(BAD_REDUCERS))
    )
    return report_configs.select(
        "config_id", reason.isNull().alias("valid"), reason.alias("reason")
    )


def valid_configs(report_configs: DataFrame) -> DataFrame:
    """The configurations that pass validation, with their bounds in nanoseconds."""
    checked = report_configs.join(validate_report_configs(report_configs), "config_id")
    return checked.filter("valid").select(
        "config_id",
        "regex",
        "start_time",
        "end_time",
        "reducers",
        L.time_of_day_ns("start_time").alias("lo_ns"),
        L.time_of_day_ns("end_time").alias("hi_ns"),
    )


# ---------------------------------------------------------------- saved count files


def parse_saved_counts(saved_counts: DataFrame) -> DataFrame:
    """Saved count lines with bucket, n and whether the line is well formed."""
    bucket, n, ok = split_count_line("value")
    return saved_counts.select("*", bucket.alias("bucket"), n.alias("n"), ok.alias("ok"))


def rank_saved_counts(saved_counts: DataFrame) -> DataFrame:
    """(run_id, bucket, n) for every well-formed saved line, ranked within its run.

    Every file of a run is read, copies included, so a bucket can repeat.
    Rows are range-partitioned by (run_id, -n, bucket) into one global order.
    """
    parsed = parse_saved_counts(saved_counts).filter("ok")
    return parsed.select("run_id", "bucket", "n").orderBy("run_id", F.col("n").desc(), F.col("bucket").asc())


def saved_count_quarantine(saved_counts: DataFrame) -> DataFrame:
    """Saved count lines that cannot be ranked: (count_line_id, run_id, part_file, line_no, value, reason).

    reason is 'no_tab' when the line has no tab, else 'bad_count' (not an
    optional '-' and ASCII digits, or outside the signed 64-bit range).
    """
    bad = parse_saved_counts(saved_counts).filter(~F.col("ok"))
    reason = F.when(F.instr("value", "\t") == 0, F.lit("no_tab")).otherwise(F.lit("bad_count"))
    return bad.select("count_line_id", "run_id", "part_file", "line_no", "value", reason.alias("reason"))


def write_ranked_saved_counts(saved_counts: DataFrame, path: str) -> None:
    """Write each run's ranked lines as ``bucket,n`` text under ``path/run_id=<id>``.

    Rows are range-partitioned in rank order, so a large run spans several files whose names keep the order.
    """
    order = [F.col("run_id"), F.col("n").desc(), F.col("bucket").asc()]
    (
        parse_saved_counts(saved_counts)
        .filter("ok")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("run_id", F.concat_ws(",", "bucket", F.col("n").cast("string")).alias("value"))
        .write.mode("errorifexists")
        .partitionBy("run_id")
        .text(path)
    )


# ---------------------------------------------------------------- runners over stored tables


def run_validate_report_configs(spark: SparkSession, root: str) -> DataFrame:
    return validate_report_configs(tables.report_configs(spark, root))


def run_saved_count_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return saved_count_quarantine(tables.saved_counts(spark, root))
