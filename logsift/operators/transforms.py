"""Composable steps over parsed lines, for building reports with ``DataFrame.transform``.

    parse_lines(raw).transform(filter_time_range("06:00", "18:00")).transform(filter_pattern(r"\\d"))
        .transform(count_by("level"))

Each step is a built-in expression or aggregate; filters keep only readable
lines (6 tokens and a valid time for the windowed ones), like the reports.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions import logline as L
from logsift.functions.params import time_of_day_ns
from logsift.operators.dedupe import count_lines

Step = Callable[[DataFrame], DataFrame]


def filter_time_range(start: str, end: str) -> Step:
    """Keep lines with start < time of day < end, both bounds exclusive, on every date."""
    lo, hi = time_of_day_ns(start), time_of_day_ns(end)
    return lambda df: df.filter((F.col("n_tokens") >= 6) & (F.col("time_ns") > lo) & (F.col("time_ns") < hi))


def filter_pattern(pattern: str, column: str = "msg_token") -> Step:
    """Keep lines whose ``column`` holds a match of the Java regex (unanchored)."""
    return lambda df: df.filter(F.col(column).rlike(pattern))


def filter_level(level: str = "ERROR") -> Step:
    """Keep lines whose level is exactly ``level`` (case-sensitive)."""
    return lambda df: df.filter(F.col("level") == F.lit(level))


def with_second_bucket(df: DataFrame) -> DataFrame:
    """Add ``bucket``: the time text before its first '.'."""
    return df.withColumn("bucket", L.second_bucket("time_text"))


def with_message_length(df: DataFrame) -> DataFrame:
    """Add ``msg_len``: the message token's length in UTF-16 code units."""
    return df.withColumn("msg_len", L.utf16_length("msg_token"))


def count_by(*keys: str) -> Step:
    """Distinct lines per key: (keys..., n); a key without lines is absent."""
    return lambda df: count_lines(df, list(keys))


def max_by_key(key: str, measure: str, name: str = "max_value") -> Step:
    """The largest ``measure`` per ``key``: (key, name)."""
    return lambda df: df.groupBy(key).agg(F.max(measure).alias(name))


def sort_by_count(key: str, count: str = "n") -> Step:
    """All rows by count descending, then key ascending, as one global order."""
    return lambda df: df.orderBy(F.col(count).desc(), F.col(key).asc())


def sort_by_key(*keys: str | Column) -> Step:
    """All rows in byte order of the keys."""
    return lambda df: df.orderBy(*keys)
