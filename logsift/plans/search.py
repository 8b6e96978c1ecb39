"""Finding things in the log: a word index of all files and one merged timeline of all hosts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logsift.functions import logline as L
from logsift.operators.chunks import DEFAULT_CHUNK_LINES, chunk_window, earlier_chunks, with_chunk
from logsift.operators.files import join_files
from logsift.session import cut_lineage, stored, work_path
from logsift.sources import tables

WORD = r"[\p{L}\p{M}\p{N}]+"


def _lines_in_chunks(log_lines: DataFrame, chunk_size: int) -> DataFrame:
    """Each line with text once, next to its neighbours: (file_id, chunk, line_id, line_no, value)."""
    texts = log_lines.select("line_id", "file_id", "line_no", "value").filter(F.col("value").isNotNull())
    return with_chunk(texts, chunk_size).groupBy("file_id", "chunk", "line_id").agg(
        F.any_value("line_no", True).alias("line_no"), F.any_value("value").alias("value")
    )


def _leading_time() -> Column:
    """The text before the first white space if it is a time of day, else NULL."""
    start = F.regexp_extract("value", r"^\S*", 0)
    return F.when(L.is_time_of_day(start), start)


# ---------------------------------------------------------------- word index


def log_word_index(log_lines: DataFrame, chunk_size: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Where each word occurs: (word, file_id, lines, first_line_no).

    Words are runs of letters, marks and digits, in lower case; the time a line starts with is
    left out. A file's lines are counted side by side, so a word moves once per chunk and file.
    """
    lines = _lines_in_chunks(log_lines, chunk_size)
    body = F.col("value").substr(F.coalesce(F.length(_leading_time()), F.lit(0)) + 1, F.length("value"))
    words = F.array_distinct(F.transform(F.regexp_extract_all(body, F.lit(WORD), 0), F.lower))
    found = lines.select("file_id", "line_no", F.explode(words).alias("word"))
    return found.groupBy("word", "file_id").agg(F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line_no"))


def write_word_index(index: DataFrame, path: str) -> None:
    """Store the index sorted by word: a filter on ``word`` then skips all but a few row groups."""
    index.repartitionByRange("word", "file_id").sortWithinPartitions("word", "file_id").write.parquet(path)


# ---------------------------------------------------------------- timeline


def with_carried_time(log_lines: DataFrame, chunk_size: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Each line with text once, with ``time_ns``: its own time or that of the nearest earlier line of its file, else midnight."""
    lines = cut_lineage(_lines_in_chunks(log_lines, chunk_size).withColumn("own", L.time_of_day_ns(_leading_time())))
    last_of_chunk = F.max_by("own", F.when(F.col("own").isNotNull(), F.col("line_no")))
    summary = lines.groupBy("file_id", "chunk").agg(last_of_chunk.alias("chunk_time"))
    carry = earlier_chunks(summary, {"before": F.last("chunk_time", True)})
    upto = chunk_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timed = lines.withColumn("latest", F.last("own", True).over(upto)).join(carry, ["file_id", "chunk"])
    time_ns = F.coalesce("latest", "before", F.lit(0)).cast("long")
    return timed.select("line_id", "file_id", "line_no", time_ns.alias("time_ns"), "value")


def merged_log_timeline(log_lines: DataFrame, log_files: DataFrame, chunk_size: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """All hosts' lines of a day in one order: (log_date, position, line_id, host, time_ns, value).

    Lines are sorted over all tasks by day, time, file and line number. Each task numbers its own
    stretch; how many lines of a day earlier tasks hold then turns the numbers into positions.
    """
    dated = join_files(with_carried_time(log_lines, chunk_size), log_files, "inner").filter(F.col("log_date").isNotNull())
    order = ["log_date", "time_ns", "file_id", "line_no", "line_id"]
    numbered = dated.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("number", F.monotonically_increasing_id())
    numbered = stored(numbered, "timeline-order").withColumn("task", F.shiftright("number", 33))
    stretches = numbered.groupBy("log_date", "task").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("log_date").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    # One row per task and day that meet: at most the number of tasks and days together.
    placed = numbered.join(F.broadcast(stretches), ["log_date", "task"])
    position = F.col("before") + F.col("number") - F.col("first") + 1
    return placed.select("log_date", position.alias("position"), "line_id", F.col("file_host").alias("host"), "time_ns", "value")


def write_timeline(timeline: DataFrame, path: str) -> None:
    """Store the timeline in one folder per day: its files, by name, and the lines in them are in order."""
    timeline.repartitionByRange("log_date", "position").sortWithinPartitions("log_date", "position").write.partitionBy("log_date").parquet(path)


# ---------------------------------------------------------------- runners over stored tables


def run_log_word_index(spark: SparkSession, root: str) -> DataFrame:
    path = work_path(spark, "word-index")
    write_word_index(log_word_index(tables.log_lines(spark, root)), path)
    return spark.read.parquet(path)


def run_merged_log_timeline(spark: SparkSession, root: str) -> DataFrame:
    path = work_path(spark, "timeline")
    timeline = merged_log_timeline(tables.log_lines(spark, root), tables.log_files(spark, root))
    write_timeline(timeline, path)
    return spark.read.schema(timeline.schema).parquet(path).select(*timeline.columns)
