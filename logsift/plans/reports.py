"""The log reports: counts per level, busiest seconds, longest messages, and their variants.

Every report takes the delivered ``log_lines`` (redeliveries included) and
builds one plan: parse map-side, filter, project to the few fields it needs,
then aggregate. Counts are distinct ``line_id`` counts, so a redelivered line
counts once; maxima need no deduplication at all.

Lines the report cannot read are left out; :func:`logsift.plans.quality.quarantine`
lists them with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logsift.functions import logline as L
from logsift.functions.params import check_java_regex, positive_int, time_of_day_ns
from logsift.operators.dedupe import count_lines
from logsift.operators.parse import NEEDS_LEVEL, NEEDS_MESSAGE, has_tokens, parsed_fields, well_formed_timed
from logsift.sources import tables

# Default parameters: the regex, the exclusive time-of-day window and the number of output shards.
DEFAULT_PATTERN = r"[\d]+"
DEFAULT_START = "23:51:59.824"
DEFAULT_END = "23:53:23.748"
DEFAULT_SHARDS = 2

# Intervals used when none are given to the multi-interval count: night, day and evening shifts.
DEFAULT_INTERVALS = (
    ("a", "00:00", "08:00"),
    ("b", "06:00", "18:00"),
    ("c", "16:00", "23:59:59.999"),
)


def in_window(lo_ns: int, hi_ns: int, time_ns: str = "time_ns") -> Column:
    """Predicate lo < time < hi, both bounds exclusive (lo >= hi selects nothing)."""
    return (F.col(time_ns) > F.lit(lo_ns)) & (F.col(time_ns) < F.lit(hi_ns))


def matches(pattern: str, col: str = "msg_token") -> Column:
    """Predicate: the column holds a match of the Java regex somewhere (unanchored)."""
    return F.col(col).rlike(pattern)


ON_MALFORMED = ("drop", "fail")


def keep(parsed: DataFrame, readable: Column, predicate: Column, on_malformed: str = "drop") -> DataFrame:
    """Rows that are readable and satisfy ``predicate``.

    ``on_malformed='drop'`` leaves unreadable lines out (they are listed by
    the quarantine); ``'fail'`` stops the job at the first one, even when
    another condition would have dropped it:
    the check wraps the whole predicate, so no conjunct can hide the line.
    """
    if on_malformed == "drop":
        return parsed.filter(readable & predicate)
    if on_malformed == "fail":
        error = F.raise_error(F.concat(F.lit("malformed log line: "), F.coalesce(F.col("value"), F.lit("NULL"))))
        return parsed.filter(F.when(readable, predicate).otherwise(error))
    raise ValueError(f"on_malformed must be one of {ON_MALFORMED}, got {on_malformed!r}")


# ---------------------------------------------------------------- level counts


def level_counts_in_window(
    log_lines: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    message_col: str = "msg_token",
    on_malformed: str = "drop",
) -> DataFrame:
    """Lines per level with start < time < end whose message holds a match: (level, n).

    ``message_col='message'`` searches the whole message text instead of its first word.
    """
    lo, hi = time_of_day_ns(start), time_of_day_ns(end)
    check_java_regex(log_lines.sparkSession, pattern)
    parsed = parsed_fields(log_lines, with_message=message_col == "message")
    hits = keep(parsed, well_formed_timed(), in_window(lo, hi) & matches(pattern, message_col), on_malformed)
    return count_lines(hits, ["level"])


def level_counts(log_lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Lines per level over the whole log: (level, n). A line needs 3 tokens."""
    parsed = parsed_fields(log_lines)
    return count_lines(keep(parsed, has_tokens(NEEDS_LEVEL), F.lit(True), on_malformed), ["level"])


def level_counts_sharded(log_lines: DataFrame, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """Level counts with the output shard of each row: (shard, level, n); INFO goes to 1 % shards."""
    from logsift.sources.text import shard_of_level

    positive_int(shards, "shards")
    counts = level_counts(log_lines)
    return counts.select(shard_of_level("level", shards).alias("shard"), "level", "n")


def level_counts_by_interval(
    log_lines: DataFrame,
    intervals: Sequence[tuple[str, str, str]] = DEFAULT_INTERVALS,
    pattern: str = DEFAULT_PATTERN,
) -> DataFrame:
    """The windowed level count for several (interval_id, start, end) at once, in one scan.

    Each line is tested against every interval map-side and counted in each
    one that holds it, so there is no join and no second pass; the work per
    line grows with the number of intervals. For interval sets kept in a
    table, see :mod:`logsift.plans.configs`.
    """
    check_java_regex(log_lines.sparkSession, pattern)
    specs = [(str(i), time_of_day_ns(s), time_of_day_ns(e)) for i, s, e in intervals]
    parsed = parsed_fields(log_lines)
    hits = parsed.filter(well_formed_timed() & matches(pattern))
    ids = F.array(*[F.when(in_window(lo, hi), F.lit(i)) for i, lo, hi in specs if lo < hi]) if specs else F.array()
    exploded = hits.select(*[c for c in hits.columns if c == "line_id"], "level", F.explode(F.array_compact(ids.cast("array<string>"))).alias("interval_id"))
    return count_lines(exploded, ["interval_id", "level"]).select("interval_id", "level", "n")


# ---------------------------------------------------------------- busiest seconds


def error_second_counts(log_lines: DataFrame, pattern: str = DEFAULT_PATTERN, on_malformed: str = "drop") -> DataFrame:
    """Unranked (bucket, n): ERROR lines with a match per time text before its '.'."""
    check_java_regex(log_lines.sparkSession, pattern)
    parsed = parsed_fields(log_lines)
    hits = keep(parsed, well_formed_timed(), (F.col("level") == "ERROR") & matches(pattern), on_malformed)
    return count_lines(hits.withColumn("bucket", L.second_bucket("time_text")), ["bucket"])


def rank_by_count(counts: DataFrame, key: str = "bucket") -> DataFrame:
    """Order rows by n descending, then key ascending (a global range-partitioned sort)."""
    return counts.orderBy(F.col("n").desc(), F.col(key).asc())


def busiest_error_seconds(log_lines: DataFrame, pattern: str = DEFAULT_PATTERN, on_malformed: str = "drop") -> DataFrame:
    """Seconds of the day ranked by their ERROR lines with a match: (bucket, n), dates merged."""
    return rank_by_count(error_second_counts(log_lines, pattern, on_malformed))


def busiest_error_intervals(log_lines: DataFrame, pattern: str = DEFAULT_PATTERN, width_seconds: int = 1) -> DataFrame:
    """Like busiest_error_seconds for half-open buckets of ``width_seconds``, aligned to midnight."""
    positive_int(width_seconds, "width_seconds")
    check_java_regex(log_lines.sparkSession, pattern)
    width_ns = width_seconds * L.NANOS_PER_SECOND
    parsed = parsed_fields(log_lines)
    hits = parsed.filter(well_formed_timed() & (F.col("level") == "ERROR") & matches(pattern))
    start_s = L.idiv("time_ns", width_ns) * width_seconds
    counts = count_lines(hits.withColumn("bucket", L.format_hms(start_s)), ["bucket"])
    return rank_by_count(counts)


def top_k_error_seconds(log_lines: DataFrame, pattern: str = DEFAULT_PATTERN, k: int = 10) -> DataFrame:
    """The k busiest error seconds: (rank, bucket, n); ties at the cut broken by bucket.

    Planned as a take-ordered: each task keeps its own k best, so no global sort.
    """
    positive_int(k, "k")
    top = error_second_counts(log_lines, pattern).orderBy(F.col("n").desc(), F.col("bucket").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("bucket").asc())
    return top.select(F.row_number().over(w).alias("rank"), "bucket", "n")


# ---------------------------------------------------------------- lengths


def longest_message_by_level(log_lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Per level, the largest UTF-16 length of the message token: (level, max_len).

    A maximum is the same with or without redeliveries, so this plan has no
    deduplication: one partial aggregate per task and a tiny shuffle.
    """
    parsed = keep(parsed_fields(log_lines), has_tokens(NEEDS_MESSAGE), F.lit(True), on_malformed)
    return parsed.groupBy("level").agg(F.max(L.utf16_length("msg_token")).alias("max_len"))


def longest_matching_message(log_lines: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Per level, the longest message token holding a match: (level, max_len)."""
    check_java_regex(log_lines.sparkSession, pattern)
    parsed = parsed_fields(log_lines).filter(has_tokens(NEEDS_MESSAGE) & matches(pattern))
    return parsed.groupBy("level").agg(F.max(L.utf16_length("msg_token")).alias("max_len"))


def longest_pattern_instance(log_lines: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Per level, the longest single match and the longest message reaching it: (level, match_len, msg_len)."""
    check_java_regex(log_lines.sparkSession, pattern)
    parsed = parsed_fields(log_lines).filter(has_tokens(NEEDS_MESSAGE) & matches(pattern))
    found = F.regexp_extract_all("msg_token", F.lit(pattern), 0)
    match_len = F.array_max(F.transform(found, lambda m: L.utf16_length(m)))
    best = parsed.groupBy("level").agg(
        F.max(F.struct(match_len.alias("match_len"), L.utf16_length("msg_token").alias("msg_len"))).alias("best")
    )
    return best.select("level", F.col("best.match_len").alias("match_len"), F.col("best.msg_len").alias("msg_len"))


# ---------------------------------------------------------------- instances


def pattern_instance_counts(
    log_lines: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Within the window, every non-empty match per level: (level, instance, n).

    Matches are numbered within their line, and (line_id, position) pairs are
    counted once, so redeliveries add nothing and two equal matches add 2.
    """
    lo, hi = time_of_day_ns(start), time_of_day_ns(end)
    check_java_regex(log_lines.sparkSession, pattern)
    parsed = parsed_fields(log_lines).filter(well_formed_timed() & in_window(lo, hi))
    found = parsed.select(
        "line_id", "level", F.posexplode(F.regexp_extract_all("msg_token", F.lit(pattern), 0)).alias("pos", "instance")
    ).filter(F.col("instance") != "")
    return found.groupBy("level", "instance").agg(F.count_distinct("line_id", "pos").alias("n"))


# ---------------------------------------------------------------- search


def search_log_lines(
    log_lines: DataFrame,
    log_files: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    start: str | None = None,
    end: str | None = None,
    level: str | None = None,
    log_date: str | None = None,
) -> DataFrame:
    """Raw lines matching every given condition: (line_id, file_id, line_no, log_date, value), in file order.

    Lines need 6 tokens and a valid time. With ``log_date``, only that day's
    files are joined, so the manifest side is filtered before the join.
    """
    from logsift.operators.files import join_files

    check_java_regex(log_lines.sparkSession, pattern)
    parsed = parsed_fields(log_lines, "file_id", "line_no")
    cond = well_formed_timed() & matches(pattern)
    if start is not None:
        cond = cond & (F.col("time_ns") > F.lit(time_of_day_ns(start)))
    if end is not None:
        cond = cond & (F.col("time_ns") < F.lit(time_of_day_ns(end)))
    if level is not None:
        cond = cond & (F.col("level") == F.lit(level))
    hits = parsed.filter(cond).select("line_id", "file_id", "line_no", "value").dropDuplicates(["line_id"])
    if log_date is not None:
        files = log_files.filter(F.col("log_date") == F.to_date(F.lit(log_date)))
        found = join_files(hits, files, "inner")
    else:
        found = join_files(hits, log_files)
    return found.select("line_id", "file_id", "line_no", "log_date", "value").orderBy("file_id", "line_no")


# ---------------------------------------------------------------- runners over stored tables


def run_level_counts_in_window_full_message(spark: SparkSession, root: str) -> DataFrame:
    return level_counts_in_window(tables.log_lines(spark, root), message_col="message")


def run_level_counts_by_interval(spark: SparkSession, root: str) -> DataFrame:
    return level_counts_by_interval(tables.log_lines(spark, root))


def run_longest_matching_message(spark: SparkSession, root: str) -> DataFrame:
    return longest_matching_message(tables.log_lines(spark, root))


def run_longest_pattern_instance(spark: SparkSession, root: str) -> DataFrame:
    return longest_pattern_instance(tables.log_lines(spark, root))


def run_pattern_instance_counts(spark: SparkSession, root: str) -> DataFrame:
    return pattern_instance_counts(tables.log_lines(spark, root))


def run_busiest_error_intervals(spark: SparkSession, root: str) -> DataFrame:
    return busiest_error_intervals(tables.log_lines(spark, root))


def run_top_k_error_seconds(spark: SparkSession, root: str) -> DataFrame:
    return top_k_error_seconds(tables.log_lines(spark, root))


def run_search_log_lines(spark: SparkSession, root: str) -> DataFrame:
    return search_log_lines(tables.log_lines(spark, root), tables.log_files(spark, root))
