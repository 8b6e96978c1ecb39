"""Checks of job parameters, done once when a plan is built, before any data is read."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from logsift.functions.logline import NANOS_PER_SECOND

# Same grammar as logline.TIME_OF_DAY, written for Python's engine (ASCII digits).
_TIME_OF_DAY = re.compile(r"([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d{0,9}))?)?", re.ASCII)


def time_of_day_ns(text: str) -> int:
    """Nanoseconds since midnight of an ISO local time parameter; ValueError if invalid."""
    if not isinstance(text, str):
        raise ValueError(f"time of day must be text, got {text!r}")
    m = _TIME_OF_DAY.fullmatch(text)
    if m is None:
        raise ValueError(f"not a time of day (HH:mm[:ss[.fraction]]): {text!r}")
    h, mi, s, frac = m.groups()
    secs = int(h) * 3600 + int(mi) * 60 + int(s or 0)
    return secs * NANOS_PER_SECOND + int((frac or "").ljust(9, "0"))


def positive_int(value: int, name: str) -> int:
    if not isinstance(value, int) or isinstance(value, bool) or value < 1:
        raise ValueError(f"{name} must be a positive integer, got {value!r}")
    return value


def check_java_regex(spark: SparkSession, pattern: str) -> str:
    """Fail early when ``pattern`` is not a valid Java regular expression.

    The pattern is compiled by the JVM's own engine, the one ``rlike`` uses:
    directly in the session's JVM when there is one, else by a one-row query.
    """
    if not isinstance(pattern, str):
        raise ValueError(f"pattern must be text, got {pattern!r}")
    jvm = getattr(getattr(spark, "sparkContext", None), "_jvm", None)
    if jvm is not None:
        try:
            jvm.java.util.regex.Pattern.compile(pattern)
        except Exception as exc:
            raise ValueError(f"not a valid Java regular expression: {pattern!r}") from exc
        return pattern
    ok = spark.range(1).selectExpr(
        "try_reflect('java.util.regex.Pattern', 'matches', {}, '') IS NOT NULL AS ok".format(_sql_string(pattern))
    ).first()["ok"]
    if not ok:
        raise ValueError(f"not a valid Java regular expression: {pattern!r}")
    return pattern


def _sql_string(text: str) -> str:
    """A SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
