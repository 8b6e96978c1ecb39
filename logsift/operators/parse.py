"""Turn delivered raw lines into typed fields, and say which lines are malformed.

The parse is a pure projection: it runs map-side, row by row, and adds no
shuffle. Reports filter and project the parsed fields first and only then
collapse redeliveries by ``line_id`` (see :mod:`logsift.operators.dedupe`),
so a shuffle never has to carry the raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions import logline as L

# Reasons a line cannot feed a report, in the order they are checked.
NO_LEVEL = "no_level"
NO_MESSAGE = "no_message"
BAD_TIME = "bad_time"

# How many tokens each family of reports needs.
NEEDS_LEVEL = 3
NEEDS_LOGGER = 4
NEEDS_MESSAGE = 6

PARSED_FIELDS = (
    "n_tokens",
    "time_text",
    "time_ns",
    "thread",
    "level",
    "logger",
    "msg_token",
    "message",
)


# Columns that mark the stored parsed table (one row per line_id, fields already split).
PARSED_MARKERS = ("time_text", "time_ns", "level", "msg_token")


def is_parsed(df: DataFrame) -> bool:
    """Whether ``df`` already holds the parsed fields (the stored parsed table)."""
    return all(c in df.columns for c in PARSED_MARKERS)


def token_class() -> Column:
    """A token count exact for every threshold the reports use (3, 4 and 6), from which fields exist."""
    return (
        F.when(F.col("msg_token").isNotNull(), F.lit(6))
        .when(F.col("logger").isNotNull(), F.lit(4))
        .when(F.col("level").isNotNull(), F.lit(3))
        .when(F.col("time_text").isNotNull(), F.lit(1))
        .otherwise(F.lit(0))
    )


def parse_lines(lines: DataFrame, value_col: str = "value", with_message: bool = False, with_time: bool = True) -> DataFrame:
    """Add the parsed fields of ``value_col`` to every row.

    Adds ``n_tokens`` (0 for NULL), ``time_text`` (token 0), ``time_ns``
    (nanoseconds since midnight, NULL if token 0 is not a valid time),
    ``thread``, ``level``, ``logger``, ``msg_token`` (tokens 1, 2, 3, 5) and,
    when asked, ``message`` (the text from token 5 to the end). Missing
    tokens are NULL; nothing is trimmed at the front or case-folded. Checking
    the time costs more than the rest, so ``with_time=False`` leaves ``time_ns`` out.

    The token array is built once in a generator so that the optimizer does
    not copy the split into every predicate that later reads a field.
    """
    if is_parsed(lines):
        # Already parsed: derive what the reports read instead of splitting again.
        out = lines if "n_tokens" in lines.columns else lines.withColumn("n_tokens", token_class())
        if with_message and "message" not in out.columns:
            out = out.withColumn("message", L.message_text(value_col))
        return out
    toks = "_toks"
    # Generators are barriers to expression inlining: the split runs once per
    # row, and so does each parsed field, however many predicates read it.
    split = lines.select("*", F.explode(F.array(L.tokens(value_col))).alias(toks))
    fields = [
        L.token_count(toks).alias("n_tokens"),
        L.token(toks, L.TIME_TOKEN).alias("time_text"),
        L.token(toks, L.THREAD_TOKEN).alias("thread"),
        L.token(toks, L.LEVEL_TOKEN).alias("level"),
        L.token(toks, L.LOGGER_TOKEN).alias("logger"),
        L.token(toks, L.MESSAGE_TOKEN).alias("msg_token"),
    ]
    if with_time:
        fields.append(L.time_of_day_ns(L.token(toks, L.TIME_TOKEN)).alias("time_ns"))
    if with_message:
        fields.append(L.message_text(value_col).alias("message"))
    return split.select(*lines.columns, F.inline(F.array(F.struct(*fields))))


def parsed_fields(log_lines: DataFrame, *extra: str, with_message: bool = False) -> DataFrame:
    """The parsed fields of delivered lines, plain text lines or the stored parsed table.

    The stored table passes whole (column pruning keeps what is read); other lines are first
    narrowed to ``line_id`` (plain text has none), ``value`` and ``extra``.
    """
    if is_parsed(log_lines):
        return parse_lines(log_lines, with_message=with_message)
    ids = ["line_id"] if "line_id" in log_lines.columns else []
    return parse_lines(log_lines.select(*ids, "value", *extra), with_message=with_message)


def malformed_reason(n_tokens: str | Column = "n_tokens", time_ns: str | Column = "time_ns") -> Column:
    """First reason a line cannot feed the windowed report, NULL when well formed."""
    n = F.col(n_tokens) if isinstance(n_tokens, str) else n_tokens
    t = F.col(time_ns) if isinstance(time_ns, str) else time_ns
    return (
        F.when(n < NEEDS_LEVEL, F.lit(NO_LEVEL))
        .when(n < NEEDS_MESSAGE, F.lit(NO_MESSAGE))
        .when(t.isNull(), F.lit(BAD_TIME))
    )


def has_tokens(k: int) -> Column:
    """Predicate: the parsed line has at least k tokens."""
    return F.col("n_tokens") >= k


def well_formed_timed() -> Column:
    """Predicate: at least 6 tokens and a valid time (what the windowed reports need)."""
    return (F.col("n_tokens") >= NEEDS_MESSAGE) & F.col("time_ns").isNotNull()
