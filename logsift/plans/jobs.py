"""End-to-end jobs: read the stored lines, write report text and the quarantine table.

Each job writes to folders the caller names and refuses one that exists.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.params import positive_int
from logsift.operators.parse import BAD_TIME, NO_LEVEL, NO_MESSAGE, is_parsed, malformed_reason, parsed_fields
from logsift.plans import configs, learning, quality, reports, storage
from logsift.plans.quality import quarantine
from logsift.session import stored, work_path
from logsift.sources import tables
from logsift.sources.text import path_exists, read_counts, read_log_text, read_report, shard_of_level, write_counts, write_report, write_sharded_report


def busiest_error_seconds_via_saved_counts(
    log_lines: DataFrame, counts_path: str, pattern: str = reports.DEFAULT_PATTERN
) -> DataFrame:
    """Count matching ERROR lines per second, save the counts as ``bucket<TAB>n`` text, read them back ranked.

    The saved counts are a small, reusable intermediate (one line per second
    of the day seen), and the ranked result is read from them.
    """
    write_counts(reports.error_second_counts(log_lines, pattern), counts_path)
    return reports.rank_by_count(read_counts(log_lines.sparkSession, counts_path))


# Why a line cannot feed a report; the others need all three.
UNREADABLE = {"level_counts": (NO_LEVEL,), "longest_message_by_level": (NO_LEVEL, NO_MESSAGE)}

REPORTS = {
    "level_counts_in_window": ("level", "n"),
    "busiest_error_seconds": ("bucket", "n"),
    "level_counts": ("level", "n"),
    "longest_message_by_level": ("level", "max_len"),
}


# The fields that a report and its quarantine read; none of them is the text of a readable line.
FIELDS = {"level_counts": ("level",), "longest_message_by_level": ("level", "msg_token")}
ALL_FIELDS = ("time_text", "time_ns", "level", "msg_token")


def parsed_once(log_lines: DataFrame, fields: tuple[str, ...] = ALL_FIELDS, with_message: bool = False) -> DataFrame:
    """Store what reports and their quarantine read of each line, so that the log is read and parsed only once.

    The text itself is kept for malformed lines alone. Lines that are parsed already are returned as they are.
    """
    if is_parsed(log_lines):
        return log_lines
    parsed = parsed_fields(log_lines, with_message=with_message)
    kept = [F.col(c) if c in fields else F.lit(None).cast(parsed.schema[c].dataType).alias(c) for c in ALL_FIELDS]
    text = F.when(malformed_reason().isNotNull(), F.col("value")).alias("value")
    ids = [c for c in ("line_id",) if c in parsed.columns]
    return stored(parsed.select(*ids, "n_tokens", *kept, text, *(["message"] if with_message else [])), "parsed-once")


def write_report_job(
    log_lines: DataFrame,
    report: str,
    out_path: str,
    quarantine_path: str | None = None,
    counts_path: str | None = None,
    shards: int | None = None,
    **params,
) -> None:
    """Run one of the four reports and write its text output.

    ``level_counts_in_window`` and ``level_counts`` write ``LEVEL,n`` sorted by
    level; ``longest_message_by_level`` writes ``LEVEL,max_len``;
    ``busiest_error_seconds`` saves its unranked counts at ``counts_path`` and
    writes ``bucket,n`` in rank order. With ``shards``, level counts are
    written one output per shard. The malformed lines go to
    ``quarantine_path`` as a Parquet table when it is given: exactly those that the report left out
    as unreadable.
    """
    if report not in REPORTS:
        raise ValueError(f"unknown report {report!r}; one of {sorted(REPORTS)}")
    if shards is not None:
        positive_int(shards, "shards")
    spark = log_lines.sparkSession
    for path in (out_path, quarantine_path):
        if path is not None and path_exists(spark, path):
            raise AnalysisException(f"{path} exists already")
    # Building the report checks its parameters, before anything is read.
    getattr(reports, report)(log_lines, **params)
    if quarantine_path is not None:
        log_lines = parsed_once(log_lines, FIELDS.get(report, ALL_FIELDS), params.get("message_col") == "message")
    key, value = REPORTS[report]
    if report == "busiest_error_seconds":
        ranked = busiest_error_seconds_via_saved_counts(
            log_lines, counts_path or work_path(spark, "error-second-counts"), params.get("pattern", reports.DEFAULT_PATTERN)
        )
        write_report(ranked, out_path, key, value, order=[F.col("n").desc(), F.col("bucket").asc()])
    elif report == "level_counts" and shards is not None:
        write_sharded_report(reports.level_counts(log_lines), out_path, shards)
    else:
        df = getattr(reports, report)(log_lines, **params)
        write_report(df, out_path, key, value)
    if quarantine_path is not None:
        reasons = UNREADABLE.get(report, (NO_LEVEL, NO_MESSAGE, BAD_TIME))
        quarantine(log_lines, reasons).write.mode("errorifexists").parquet(quarantine_path)


def saved_report(log_lines: DataFrame, report: str, folder: str, **params) -> DataFrame:
    """Write a report to ``folder/report`` and its malformed lines to ``folder/quarantine``; return the report as written."""
    write_report_job(log_lines, report, f"{folder}/report", f"{folder}/quarantine", f"{folder}/counts", **params)
    saved = read_report(log_lines.sparkSession, f"{folder}/report", *REPORTS[report])
    return reports.rank_by_count(saved) if report == "busiest_error_seconds" else saved


def selected_report(log_lines: DataFrame, report_configs: DataFrame, selector: str, config_id: int, folder: str) -> DataFrame:
    """Write the report chosen by ``selector`` with a saved configuration; return it as (key, value).

    '1' counts levels in the window, '2' ranks error seconds, '4' finds the longest messages;
    anything else counts all levels, in as many outputs as the configuration names. The
    configuration is checked before the log is read.
    """
    report, params = configs.selected(report_configs, selector, config_id)
    saved = saved_report(log_lines, report, folder, **params)
    return saved.toDF("key", "value")


def reports_from_text(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Run all four reports on plain log files, each written under ``folder``: (report, key, value).

    ``report`` is its selector, '1' to '4'. Files have no line ids, so equal lines all count.
    """
    lines, found = parsed_once(read_log_text(spark, path)), None
    for selector, report in configs.SELECTORS.items():
        saved = saved_report(lines, report, f"{folder}/{report}").toDF("key", "value")
        rows = saved.select(F.lit(selector).alias("report"), "key", "value")
        found = rows if found is None else found.unionByName(rows)
    return found


# ---------------------------------------------------------------- runners over stored tables


def run_level_counts_in_window(spark: SparkSession, root: str) -> DataFrame:
    return saved_report(tables.log_lines(spark, root), "level_counts_in_window", work_path(spark, "level-counts-in-window"))


def run_busiest_error_seconds(spark: SparkSession, root: str) -> DataFrame:
    return saved_report(tables.log_lines(spark, root), "busiest_error_seconds", work_path(spark, "busiest-error-seconds"))


def run_level_counts(spark: SparkSession, root: str) -> DataFrame:
    return saved_report(tables.log_lines(spark, root), "level_counts", work_path(spark, "level-counts"))


def run_longest_message_by_level(spark: SparkSession, root: str) -> DataFrame:
    return saved_report(tables.log_lines(spark, root), "longest_message_by_level", work_path(spark, "longest-message"))


def run_level_counts_sharded(spark: SparkSession, root: str, shards: int = reports.DEFAULT_SHARDS) -> DataFrame:
    saved = saved_report(tables.log_lines(spark, root), "level_counts", work_path(spark, "level-counts-sharded"), shards=shards)
    return saved.select(shard_of_level("level", shards).alias("shard"), "level", "n")


def run_selected_report(spark: SparkSession, root: str, selector: str = "1", config_id: int = 10) -> DataFrame:
    folder = work_path(spark, "selected-report")
    return selected_report(tables.log_lines(spark, root), tables.report_configs(spark, root), selector, config_id, folder)


def run_rank_saved_counts(spark: SparkSession, root: str) -> DataFrame:
    """Write each run's ranked text and the lines that cannot be ranked; return the ranking."""
    saved, folder = tables.saved_counts(spark, root), work_path(spark, "ranked-counts")
    quality.write_ranked_saved_counts(saved, f"{folder}/ranked")
    quality.saved_count_quarantine(saved).write.parquet(f"{folder}/quarantine")
    return quality.rank_saved_counts(saved)


def run_parse_log_lines(spark: SparkSession, root: str) -> DataFrame:
    path = work_path(spark, "parsed-lines")
    storage.write_parsed_table(storage.parse_log_lines(tables.log_lines(spark, root), tables.log_files(spark, root)), path)
    return spark.read.parquet(path)


def run_quarantine_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    return stored(quarantine(tables.log_lines(spark, root)), "malformed-lines")


def run_dedupe_redelivered_lines(spark: SparkSession, root: str) -> DataFrame:
    return stored(quality.dedupe_redelivered_lines(tables.log_lines(spark, root)), "distinct-lines")


def run_incident_classifier(spark: SparkSession, root: str) -> DataFrame:
    labels = tables.incident_labels(spark, root)
    scored = learning.incident_classifier(tables.log_lines(spark, root), tables.log_files(spark, root), labels)
    return stored(scored, "scored-minutes")


def run_report_per_config(spark: SparkSession, root: str) -> DataFrame:
    """Write the configurations that were refused, with the reason; return the report of the others."""
    saved = tables.report_configs(spark, root)
    configs.config_problems(saved).write.parquet(work_path(spark, "refused-configs"))
    return configs.report_per_config(tables.log_lines(spark, root), saved)


def run_level_counts_by_window_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the windows that were skipped, with the reason; return the counts of the others."""
    windows = tables.time_windows(spark, root)
    configs.window_table_problems(windows).write.parquet(work_path(spark, "skipped-windows"))
    return configs.level_counts_by_window_table(tables.log_lines(spark, root), windows)
