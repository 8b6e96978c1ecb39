"""Column expressions that take a raw log line apart.

A line follows the layout ``HH:mm:ss.SSS [thread] LEVEL logger - message``.
Fields are found by position after splitting on runs of white space, so a
shifted line (leading blank, space in the thread name) yields shifted fields
rather than an error.

Everything here is a built-in Spark expression: it stays in the JVM and
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex white space, as used by String.split("\\s+").
WHITESPACE_RUN = r"\s+"
TRAILING_WHITESPACE = r"\s+\z"

# Grammar of java.time.LocalTime.parse (ISO local time): HH:mm, optional
# seconds, optional '.' with 0 to 9 fraction digits, hours 00-23.
TIME_OF_DAY = r"^([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d{0,9}))?)?\z"

# Token positions of the line layout.
TIME_TOKEN = 0
THREAD_TOKEN = 1
LEVEL_TOKEN = 2
LOGGER_TOKEN = 3
MESSAGE_TOKEN = 5

NANOS_PER_SECOND = 1_000_000_000
NANOS_PER_DAY = 86_400 * NANOS_PER_SECOND

# The five levels a well-formed line carries.
STANDARD_LEVELS = ("TRACE", "DEBUG", "INFO", "WARN", "ERROR")

# Java exception or error class name: a maximal chain of dot-separated
# identifiers (ASCII letters, digits, _ and $, not starting with a digit)
# whose last part ends in Exception or Error.
EXCEPTION_NAME = (
    r"(?<![A-Za-z0-9_$])(?<![A-Za-z0-9_$]\.)(?:[A-Za-z_$][A-Za-z0-9_$]*\.)*"
    r"(?:[A-Za-z_$][A-Za-z0-9_$]*)?(?:Exception|Error)(?![A-Za-z0-9_$]|\.[A-Za-z_$])"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The characters Java's \\s matches: trailing ones are stripped before splitting.
WHITESPACE_CHARS = " \t\n\x0b\f\r"


def strip_trailing(value: str | Column) -> Column:
    """The line without trailing white space; the front is never touched."""
    return F.rtrim(_col(value), F.lit(WHITESPACE_CHARS))


def tokens(value: str | Column) -> Column:
    """Array of white-space separated tokens; a leading blank gives an empty token 0."""
    return F.split(strip_trailing(value), WHITESPACE_RUN)


def token_count(toks: str | Column) -> Column:
    """Number of tokens, 0 for a NULL line."""
    return F.coalesce(F.size(_col(toks)), F.lit(0))


def token(toks: str | Column, i: int) -> Column:
    """Token i, or NULL when the line is shorter (never raises under ANSI mode)."""
    return F.get(_col(toks), i)


def message_text(value: str | Column) -> Column:
    """Text from token 5 to the end, inner spacing kept, trailing blanks removed."""
    return F.get(F.split(strip_trailing(value), WHITESPACE_RUN, MESSAGE_TOKEN + 1), MESSAGE_TOKEN)


def is_time_of_day(text: str | Column) -> Column:
    """True when the text is a valid ISO local time (NULL stays NULL)."""
    return _col(text).rlike(TIME_OF_DAY)


def time_of_day_ns(text: str | Column) -> Column:
    """Nanoseconds since midnight of an ISO local time text, NULL when invalid.

    One regex match validates the text; the fields then sit at fixed
    positions (HH:mm, :ss from position 7, the fraction from position 10).
    """
    t = _col(text)
    n = F.length(t)
    hours = F.substring(t, 1, 2).cast("long")
    minutes = F.substring(t, 4, 2).cast("long")
    seconds = F.when(n >= 8, F.substring(t, 7, 2).cast("long")).otherwise(F.lit(0))
    fraction = F.rpad(F.when(n >= 10, F.substring(t, 10, 9)).otherwise(F.lit("")), 9, "0").cast("long")
    ns = (hours * 3600 + minutes * 60 + seconds) * NANOS_PER_SECOND + fraction
    return F.when(is_time_of_day(t), ns)


def second_bucket(time_text: str | Column) -> Column:
    """The time text before its first '.', a one-second bucket kept as text."""
    return F.substring_index(_col(time_text), ".", 1)


def utf16_length(text: str | Column) -> Column:
    """Length in UTF-16 code units, as Java's String.length counts it.

    A character outside the Basic Multilingual Plane counts 2.
    """
    return F.shiftright(F.octet_length(F.encode(_col(text), "UTF-16BE")), 1).cast("long")


def template(text: str | Column) -> Column:
    """Message template: every maximal run of ASCII digits becomes <N>."""
    return F.regexp_replace(_col(text), "[0-9]+", "<N>")


def idiv(a: str | Column, b: int) -> Column:
    """Exact integer division of a non-negative long by a positive constant."""
    a = _col(a)
    return ((a - a % b) / b).cast("long")


def format_hms(seconds_of_day: str | Column) -> Column:
    """HH:mm:ss text for a whole number of seconds after midnight."""
    s = _col(seconds_of_day)
    return F.format_string("%02d:%02d:%02d", idiv(s, 3600), idiv(s % 3600, 60), s % 60)


def minute_of(time_ns: str | Column) -> Column:
    """HH:mm text of a time of day given in nanoseconds."""
    m = idiv(time_ns, 60 * NANOS_PER_SECOND)
    return F.format_string("%02d:%02d", idiv(m, 60), m % 60)


def hour_of(time_ns: str | Column) -> Column:
    """Hour (0-23) of a time of day given in nanoseconds."""
    return idiv(time_ns, 3600 * NANOS_PER_SECOND).cast("int")


def event_time(log_date: str | Column, time_ns: str | Column) -> Column:
    """The instant log_date + time of day in UTC, truncated to microseconds.

    Built from epoch arithmetic, so it does not depend on the session time zone.
    """
    micros = F.unix_date(_col(log_date)).cast("long") * 86_400_000_000 + idiv(time_ns, 1000)
    return F.timestamp_micros(micros)


def java_regex_is_valid(pattern: str | Column) -> Column:
    """True when the text compiles as a java.util.regex pattern; evaluated on the JVM."""
    return F.call_function(
        "try_reflect", F.lit("java.util.regex.Pattern"), F.lit("matches"), _col(pattern), F.lit("")
    ).isNotNull()
