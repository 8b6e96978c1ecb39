"""Line counts broken down by host, day, hour, logger, thread and message template.

Reports that need the file manifest aggregate per ``file_id`` first and
join the manifest to those partial counts, which are far fewer than lines:
a line_id always belongs to one file, so per-file distinct counts add up
exactly. Hot keys (one host with a large share of the lines, one frequent
template) are absorbed by map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logsift.functions import logline as L
from logsift.functions.params import positive_int
from logsift.operators.dedupe import count_lines, once_per_line
from logsift.operators.files import BROADCAST_MAX_FILES, join_files
from logsift.operators.parse import NEEDS_LEVEL, NEEDS_LOGGER, NEEDS_MESSAGE, has_tokens, parsed_fields, well_formed_timed
from logsift.operators.topk import top_k_per_group
from logsift.plans import reports
from logsift.sources import tables


def _per_file_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    return count_lines(df, ["file_id", *keys])


def _by_file_attribute(per_file: DataFrame, log_files: DataFrame, attr: str, keys: list[str], how: str = "left") -> DataFrame:
    joined = join_files(per_file, log_files, how)
    return joined.groupBy(F.col(attr), *keys).agg(F.sum("n").alias("n"))


# ---------------------------------------------------------------- by host, day, logger, hour


def level_counts_by_host(log_lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """(host, level, n); host is the manifest's, lower-cased and trimmed (NULL if the file is unlisted)."""
    per_file = _per_file_counts(parsed_fields(log_lines, "file_id").filter(has_tokens(NEEDS_LEVEL)), ["level"])
    out = _by_file_attribute(per_file, log_files, "file_host", ["level"])
    return out.select(F.col("file_host").alias("host"), "level", "n")


def level_counts_by_app(log_lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """(app, level, n): lines per application named in the manifest; unlisted files count under NULL."""
    per_file = _per_file_counts(parsed_fields(log_lines, "file_id").filter(has_tokens(NEEDS_LEVEL)), ["level"])
    apps = log_files.select("file_id", "app")
    if log_files.limit(BROADCAST_MAX_FILES + 1).count() <= BROADCAST_MAX_FILES:
        apps = F.broadcast(apps)
    joined = per_file.join(apps, "file_id", "left")
    return joined.groupBy("app", "level").agg(F.sum("n").cast("long").alias("n"))


def level_counts_by_day(log_lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """(log_date, level, n); the day is the file's log_date (NULL for live or unlisted files)."""
    per_file = _per_file_counts(parsed_fields(log_lines, "file_id").filter(has_tokens(NEEDS_LEVEL)), ["level"])
    return _by_file_attribute(per_file, log_files, "log_date", ["level"]).select("log_date", "level", "n")


def daily_level_share(log_lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """(log_date, level, n, share): each level's share of the day's counted lines; dated lines only."""
    daily = level_counts_by_day(log_lines, log_files).filter(F.col("log_date").isNotNull())
    totals = daily.groupBy("log_date").agg(F.sum("n").alias("total"))
    return daily.join(totals, "log_date").select("log_date", "level", "n", (F.col("n") / F.col("total")).alias("share"))


def day_over_day_level_change(log_lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """(log_date, level, n, prev_n, change) against the same level on the calendar day before."""
    daily = level_counts_by_day(log_lines, log_files).filter(F.col("log_date").isNotNull())
    # One row per level and day: the window over a level holds one row per day.
    w = Window.partitionBy("level").orderBy("log_date")
    before = F.lag("log_date").over(w) == F.date_sub("log_date", 1)
    prev_n = F.when(before, F.lag("n").over(w)).otherwise(F.lit(0)).cast("long")
    out = daily.withColumn("prev_n", prev_n)
    return out.select("log_date", "level", "n", "prev_n", (F.col("n") - F.col("prev_n")).alias("change"))


def hourly_level_heatmap(log_lines: DataFrame) -> DataFrame:
    """(hour, level, n) over all dates; lines need 3 tokens and a valid time."""
    parsed = parsed_fields(log_lines).filter(has_tokens(NEEDS_LEVEL) & F.col("time_ns").isNotNull())
    return count_lines(parsed.withColumn("hour", L.hour_of("time_ns")), ["hour", "level"]).select("hour", "level", "n")


def level_counts_by_logger(log_lines: DataFrame) -> DataFrame:
    """(logger, level, n); lines need 4 tokens, shifted lines count as written."""
    parsed = parsed_fields(log_lines).filter(has_tokens(NEEDS_LOGGER))
    return count_lines(parsed, ["logger", "level"]).select("logger", "level", "n")


def host_level_pivot(log_lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """One row per host: counts of TRACE, DEBUG, INFO, WARN, ERROR and every other level text."""
    by_host = level_counts_by_host(log_lines, log_files)
    cells = [F.sum(F.when(F.col("level") == lv, F.col("n")).otherwise(0)).cast("long").alias(lv) for lv in L.STANDARD_LEVELS]
    other = F.sum(F.when(~F.col("level").isin(*L.STANDARD_LEVELS), F.col("n")).otherwise(0)).cast("long").alias("other")
    return by_host.groupBy("host").agg(*cells, other)


def level_counts_rollup(log_lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """(grouping, host, level, n): per host and level, per host, and the grand total."""
    by_host = level_counts_by_host(log_lines, log_files)
    rolled = by_host.rollup("host", "level").agg(F.sum("n").cast("long").alias("n"), F.grouping_id().alias("gid"))
    label = F.when(F.col("gid") == 0, "host_level").when(F.col("gid") == 1, "host").otherwise("total")
    return rolled.select(label.alias("grouping"), "host", "level", "n")


def thread_activity(log_lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """(host, thread, lines, error_lines, first_time, last_time) per host and thread.

    first_time and last_time are the time texts of the smallest and largest
    valid time; on equal times the smaller text is kept.
    """
    parsed = parsed_fields(log_lines, "file_id").filter(has_tokens(NEEDS_LEVEL))
    lines = once_per_line(parsed, ["file_id", "thread", "level", "time_ns", "time_text"])
    timed = F.col("time_ns").isNotNull()
    per_file = lines.groupBy("file_id", "thread").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("level") == "ERROR", 1)).alias("error_lines"),
        F.min(F.when(timed, F.struct(F.col("time_ns"), F.col("time_text")))).alias("first"),
        F.min(F.when(timed, F.struct((-F.col("time_ns")).alias("neg_ns"), F.col("time_text")))).alias("last"),
    )
    joined = join_files(per_file, log_files)
    out = joined.groupBy(F.col("file_host").alias("host"), "thread").agg(
        F.sum("lines").alias("lines"),
        F.sum("error_lines").alias("error_lines"),
        F.min("first").alias("first"),
        F.min("last").alias("last"),
    )
    return out.select(
        "host",
        "thread",
        F.col("lines").cast("long").alias("lines"),
        F.col("error_lines").cast("long").alias("error_lines"),
        F.col("first.time_text").alias("first_time"),
        F.col("last.time_text").alias("last_time"),
    )


# ---------------------------------------------------------------- busiest seconds per day


def busiest_error_seconds_by_date(
    log_lines: DataFrame, log_files: DataFrame, pattern: str = reports.DEFAULT_PATTERN
) -> DataFrame:
    """(log_date, bucket, n, rank): seconds ranked within each day by matching ERROR lines."""
    from logsift.functions.params import check_java_regex

    check_java_regex(log_lines.sparkSession, pattern)
    parsed = parsed_fields(log_lines, "file_id")
    hits = parsed.filter(well_formed_timed() & (F.col("level") == "ERROR") & reports.matches(pattern))
    per_file = _per_file_counts(hits.withColumn("bucket", L.second_bucket("time_text")), ["bucket"])
    daily = _by_file_attribute(per_file, log_files, "log_date", ["bucket"])
    w = Window.partitionBy("log_date").orderBy(F.col("n").desc(), F.col("bucket").asc())
    return daily.select("log_date", "bucket", F.col("n").cast("long").alias("n"), F.row_number().over(w).alias("rank"))


# ---------------------------------------------------------------- messages


def pattern_hit_rate_by_level(log_lines: DataFrame, pattern: str = reports.DEFAULT_PATTERN) -> DataFrame:
    """(level, lines, matching, rate) over lines with 6 tokens; the time is not checked."""
    from logsift.functions.params import check_java_regex

    check_java_regex(log_lines.sparkSession, pattern)
    parsed = parsed_fields(log_lines).filter(has_tokens(NEEDS_MESSAGE))
    lines = once_per_line(parsed.withColumn("hit", reports.matches(pattern)), ["level", "hit"])
    out = lines.groupBy("level").agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("hit"), 1)).alias("matching"))
    return out.select("level", "lines", "matching", (F.col("matching") / F.col("lines")).alias("rate"))


def message_template_counts(log_lines: DataFrame) -> DataFrame:
    """(level, template, n, distinct_hosts): messages with ASCII digit runs masked as <N>.

    Lines are counted by a 128-bit hash of their template; each template's text moves once per task.
    """
    parsed = parsed_fields(log_lines, "host", with_message=True).filter(has_tokens(NEEDS_MESSAGE))
    masked = parsed.withColumn("template", L.template("message")).withColumn("key", F.md5("template"))
    counts = once_per_line(masked, ["level", "key", "host"]).groupBy("level", "key").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("host").alias("distinct_hosts")
    )
    return counts.join(masked.select("key", "template").distinct(), "key").select("level", "template", "n", "distinct_hosts")


def top_error_templates(log_lines: DataFrame, log_files: DataFrame, k: int = 10) -> DataFrame:
    """(log_date, rank, template, n): the k most frequent ERROR templates of each dated day."""
    parsed = parsed_fields(log_lines, "file_id", with_message=True)
    errors = parsed.filter(has_tokens(NEEDS_MESSAGE) & (F.col("level") == "ERROR"))
    per_file = _per_file_counts(errors.withColumn("template", L.template("message")), ["template"])
    daily = _by_file_attribute(per_file, log_files, "log_date", ["template"], how="inner").filter(
        F.col("log_date").isNotNull()
    )
    ranked = top_k_per_group(daily, ["log_date"], [F.col("n").desc(), F.col("template").asc()], k, salt="template")
    return ranked.select("log_date", "rank", "template", F.col("n").cast("long").alias("n"))


def longest_messages_top_k(log_lines: DataFrame, k: int = 5) -> DataFrame:
    """(level, rank, line_id, msg_len, msg_token): per level the k longest message tokens."""
    parsed = parsed_fields(log_lines).filter(has_tokens(NEEDS_MESSAGE))
    # Copies of a line share its dense rank, so each task keeps its k longest before anything is
    # shuffled, and copies collapse among those few.
    longest = Window.partitionBy("level").orderBy(F.col("msg_len").desc(), F.col("line_id").asc())
    ranked = parsed.withColumn("msg_len", L.utf16_length("msg_token")).withColumn("rank", F.dense_rank().over(longest))
    return ranked.filter(F.col("rank") <= positive_int(k, "k")).select("level", "rank", "line_id", "msg_len", "msg_token").distinct()


def nonstandard_levels(log_lines: DataFrame) -> DataFrame:
    """(level, n, example_line_id, case_variant) for level texts outside the five standard ones."""
    parsed = parsed_fields(log_lines).filter(has_tokens(NEEDS_LEVEL) & ~F.col("level").isin(*L.STANDARD_LEVELS))
    out = parsed.groupBy("level").agg(
        F.count_distinct("line_id").alias("n"), F.min("line_id").alias("example_line_id")
    )
    return out.select("level", "n", "example_line_id", F.upper("level").isin(*L.STANDARD_LEVELS).alias("case_variant"))


def message_length_histogram(log_lines: DataFrame) -> DataFrame:
    """(level, bucket_lo, n): message token lengths in power-of-two buckets [2^i, 2^(i+1))."""
    parsed = parsed_fields(log_lines).filter(has_tokens(NEEDS_MESSAGE))
    msg_len = L.utf16_length("msg_token")
    # 2 ** (number of binary digits - 1), exact in integers.
    bucket = F.pow(F.lit(2), F.length(F.conv(msg_len.cast("string"), 10, 2)) - 1).cast("long")
    return count_lines(parsed.withColumn("bucket_lo", bucket), ["level", "bucket_lo"]).select("level", "bucket_lo", "n")


def exception_class_counts(log_lines: DataFrame) -> DataFrame:
    """(exception, occurrences, lines): Java exception class names anywhere in the raw text."""
    found = log_lines.filter(F.col("value").isNotNull()).select(
        "line_id", F.posexplode(F.regexp_extract_all("value", F.lit(L.EXCEPTION_NAME), 0)).alias("pos", "exception")
    )
    per_line = found.groupBy("line_id", "exception").agg(F.count_distinct("pos").alias("occ"))
    return per_line.groupBy("exception").agg(
        F.sum("occ").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("lines")
    )


# ---------------------------------------------------------------- runners over stored tables


def _lf(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return tables.log_lines(spark, root), tables.log_files(spark, root)


def run_level_counts_by_host(spark: SparkSession, root: str) -> DataFrame:
    return level_counts_by_host(*_lf(spark, root))


def run_level_counts_by_day(spark: SparkSession, root: str) -> DataFrame:
    return level_counts_by_day(*_lf(spark, root))


def run_daily_level_share(spark: SparkSession, root: str) -> DataFrame:
    return daily_level_share(*_lf(spark, root))


def run_day_over_day_level_change(spark: SparkSession, root: str) -> DataFrame:
    return day_over_day_level_change(*_lf(spark, root))


def run_hourly_level_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return hourly_level_heatmap(tables.log_lines(spark, root))


def run_level_counts_by_logger(spark: SparkSession, root: str) -> DataFrame:
    return level_counts_by_logger(tables.log_lines(spark, root))


def run_host_level_pivot(spark: SparkSession, root: str) -> DataFrame:
    return host_level_pivot(*_lf(spark, root))


def run_level_counts_rollup(spark: SparkSession, root: str) -> DataFrame:
    return level_counts_rollup(*_lf(spark, root))


def run_thread_activity(spark: SparkSession, root: str) -> DataFrame:
    return thread_activity(*_lf(spark, root))


def run_busiest_error_seconds_by_date(spark: SparkSession, root: str) -> DataFrame:
    return busiest_error_seconds_by_date(*_lf(spark, root))


def run_pattern_hit_rate_by_level(spark: SparkSession, root: str) -> DataFrame:
    return pattern_hit_rate_by_level(tables.log_lines(spark, root))


def run_message_template_counts(spark: SparkSession, root: str) -> DataFrame:
    return message_template_counts(tables.log_lines(spark, root))


def run_top_error_templates(spark: SparkSession, root: str) -> DataFrame:
    return top_error_templates(*_lf(spark, root))


def run_longest_messages_top_k(spark: SparkSession, root: str) -> DataFrame:
    return longest_messages_top_k(tables.log_lines(spark, root))


def run_nonstandard_levels(spark: SparkSession, root: str) -> DataFrame:
    return nonstandard_levels(tables.log_lines(spark, root))


def run_message_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    return message_length_histogram(tables.log_lines(spark, root))


def run_exception_class_counts(spark: SparkSession, root: str) -> DataFrame:
    return exception_class_counts(tables.log_lines(spark, root))


def run_level_counts_by_app(spark: SparkSession, root: str) -> DataFrame:
    return level_counts_by_app(*_lf(spark, root))
