"""Reports driven by stored parameter tables: saved configurations and named time windows.

Tables of intervals are matched to lines with an equi-join on the minute of
the day: each interval is expanded into the (at most 1,441) minutes it
touches, each line carries its minute, and the exact exclusive bounds are
checked after the join. A line only meets the intervals that can hold it,
never every interval, and the expanded side is broadcast below a checked
size and shuffle-joined above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions import logline as L
from logsift.functions.params import check_java_regex
from logsift.operators.dedupe import count_lines
from logsift.operators.parse import parsed_fields, well_formed_timed
from logsift.plans import reports
from logsift.plans.quality import valid_configs, validate_report_configs

NANOS_PER_MINUTE = 60 * L.NANOS_PER_SECOND

# Largest expanded interval table (interval x minute rows) sent whole to every task.
BROADCAST_MAX_INTERVAL_MINUTES = 2_000_000
# Parts that the lines of one minute are split into when the interval table is joined by a shuffle.
MINUTE_PARTS = 64

SELECTORS = {"1": "level_counts_in_window", "2": "busiest_error_seconds", "3": "level_counts", "4": "longest_message_by_level"}


def _minute(time_ns: str | Column) -> Column:
    return L.idiv(time_ns, NANOS_PER_MINUTE)


def expand_to_minutes(intervals: DataFrame) -> DataFrame:
    """One row per interval and minute of the day it overlaps; empty intervals vanish."""
    nonempty = intervals.filter(F.col("lo_ns") < F.col("hi_ns"))
    return nonempty.withColumn("minute", F.explode(F.sequence(_minute("lo_ns"), _minute("hi_ns"))))


def join_intervals(lines: DataFrame, intervals: DataFrame) -> DataFrame:
    """Pairs of (line, interval) with lo < time < hi, via an equi-join on the minute.

    A day has only 1,440 minutes, so a shuffled join splits each minute's lines into parts by
    ``line_id`` and meets every part with a copy of the minute's intervals.
    """
    expanded = expand_to_minutes(intervals)
    keyed, on = lines.withColumn("minute", _minute("time_ns")), ["minute"]
    if expanded.limit(BROADCAST_MAX_INTERVAL_MINUTES + 1).count() <= BROADCAST_MAX_INTERVAL_MINUTES:
        expanded = F.broadcast(expanded)
    else:
        keyed, on = keyed.withColumn("part", F.pmod(F.xxhash64("line_id"), F.lit(MINUTE_PARTS))), ["minute", "part"]
        expanded = expanded.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(MINUTE_PARTS - 1).cast("long"))))
    joined = keyed.join(expanded, on)
    return joined.filter((F.col("time_ns") > F.col("lo_ns")) & (F.col("time_ns") < F.col("hi_ns")))


# ---------------------------------------------------------------- named windows


def window_table_problems(time_windows: DataFrame) -> DataFrame:
    """Windows that are skipped because a bound is NULL or not a time: (window_id, set_name, reason)."""
    reason = F.when(~F.coalesce(L.is_time_of_day("start_time"), F.lit(False)), F.lit("bad_start")).when(
        ~F.coalesce(L.is_time_of_day("end_time"), F.lit(False)), F.lit("bad_end")
    )
    return time_windows.select("window_id", "set_name", reason.alias("reason")).filter(F.col("reason").isNotNull())


def level_counts_by_window_table(
    log_lines: DataFrame,
    time_windows: DataFrame,
    set_name: str | None = None,
    pattern: str = reports.DEFAULT_PATTERN,
) -> DataFrame:
    """Windowed level counts for every valid stored window: (window_id, set_name, level, n)."""
    check_java_regex(log_lines.sparkSession, pattern)
    windows = time_windows if set_name is None else time_windows.filter(F.col("set_name") == set_name)
    windows = windows.select(
        "window_id",
        "set_name",
        L.time_of_day_ns("start_time").alias("lo_ns"),
        L.time_of_day_ns("end_time").alias("hi_ns"),
    ).filter(F.col("lo_ns").isNotNull() & F.col("hi_ns").isNotNull())
    parsed = parsed_fields(log_lines)
    hits = parsed.filter(well_formed_timed() & reports.matches(pattern)).select("line_id", "level", "time_ns")
    pairs = join_intervals(hits, windows)
    return count_lines(pairs, ["window_id", "set_name", "level"]).select("window_id", "set_name", "level", "n")


# ---------------------------------------------------------------- saved configurations


def report_per_config(log_lines: DataFrame, report_configs: DataFrame) -> DataFrame:
    """The windowed level count for every valid configuration, in one pass: (config_id, level, n).

    Invalid configurations give no rows (see :func:`config_problems`).
    """
    configs = valid_configs(report_configs)
    parsed = parsed_fields(log_lines).filter(well_formed_timed())
    pairs = join_intervals(parsed.select("line_id", "level", "time_ns", "msg_token"), configs)
    pairs = pairs.filter(F.regexp(F.col("msg_token"), F.col("regex")))
    return count_lines(pairs, ["config_id", "level"]).select(F.col("config_id").cast("long"), "level", "n")


def config_problems(report_configs: DataFrame) -> DataFrame:
    """Configurations refused by validation: (config_id, reason)."""
    return validate_report_configs(report_configs).filter(~F.col("valid")).select("config_id", "reason")


def load_config(report_configs: DataFrame, config_id: int) -> dict:
    """The one saved configuration, checked; ValueError if missing or invalid.

    Only the selected row reaches the driver (the filter is pushed to the scan).
    """
    row = (
        report_configs.filter(F.col("config_id") == config_id)
        .join(validate_report_configs(report_configs.filter(F.col("config_id") == config_id)), "config_id")
        .limit(2)
        .collect()
    )
    if not row:
        raise ValueError(f"no saved configuration {config_id}")
    r = row[0]
    if not r["valid"]:
        raise ValueError(f"configuration {config_id} is invalid: {r['reason']}")
    return {"pattern": r["regex"], "start": r["start_time"], "end": r["end_time"], "shards": r["reducers"]}


def selected(report_configs: DataFrame, selector: str, config_id: int) -> tuple[str, dict]:
    """The report that ``selector`` names (level counts for an unknown one) and its parameters from a saved configuration."""
    config = load_config(report_configs, config_id)
    name = SELECTORS.get(str(selector), "level_counts")
    takes = {
        "level_counts_in_window": ("pattern", "start", "end"),
        "busiest_error_seconds": ("pattern",),
        "level_counts": ("shards",),
        "longest_message_by_level": (),
    }
    return name, {key: config[key] for key in takes[name]}
