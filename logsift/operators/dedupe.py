"""Collapse the collector's redeliveries.

A ``line_id`` can arrive several times (later ``ingested_at`` or exact
copies) but always with the same file, host, line number and text. Every
field derived from the text is therefore a function of ``line_id``, which
lets reports filter and project first and deduplicate only the few columns
they keep: the shuffle on ``line_id`` carries ids and small fields, never
the raw line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_lines(log_lines: DataFrame) -> DataFrame:
    """One row per ``line_id`` with its first and last arrival and delivery count.

    Columns: line_id, file_id, host, line_no, value, first_ingested_at,
    last_ingested_at, deliveries. A delivery whose text is NULL is a damaged
    copy: the line's text is the non-NULL text of any delivery, NULL only
    when every delivery is NULL. The aggregation is partial on the map side,
    so exact copies in one input split are merged before the shuffle.
    """
    return log_lines.groupBy("line_id").agg(
        F.any_value("file_id", True).alias("file_id"),
        F.any_value("host", True).alias("host"),
        F.any_value("line_no", True).alias("line_no"),
        F.any_value("value", True).alias("value"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )


# A column only tables with one row per line_id carry (the parsed table's first arrival).
ONE_ROW_PER_LINE = "first_ingested_at"


def one_row_per_line(df: DataFrame) -> bool:
    """Whether ``df`` comes from a table that already holds each line_id once."""
    return ONE_ROW_PER_LINE in df.columns


def once_per_line(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Keep one row per ``line_id`` of the projected columns ``keep``.

    ``keep`` must hold only fields that are functions of ``line_id``, and ``df`` no
    copies without text: then a distinct of all columns, which hashes, does. Rows of
    the parsed table are already one per line and pass without a shuffle.
    """
    cols = ["line_id", *[c for c in keep if c != "line_id"]]
    if one_row_per_line(df):
        return df.select(*cols)
    return df.select(*cols).distinct()


def count_lines(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Number of distinct ``line_id`` per key.

    Planned as a distinct on (line_id, keys) followed by a count per key. The
    first step needs rows clustered by (line_id, keys): input already hashed
    by line_id satisfies that with no shuffle, and otherwise the shuffle is
    spread over line ids, so one hot key (a level, a host) never lands in a
    single task. The count per key is partial on the map side. Rows without a
    ``line_id`` (plain text files) and rows of the parsed table count once each.
    """
    if one_row_per_line(df) or "line_id" not in df.columns:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    per_line = df.select("line_id", *keys).distinct()
    return per_line.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def with_text(rows: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Add ``value``, the text of each row's line, or NULL if no delivery has one.

    ``rows`` are the few lines a report ends up with, so that ranking, counting and ordering
    never carry text: the log's side of this join is the only place where it moves.
    """
    deliveries = rows.join(log_lines.select("line_id", "value"), "line_id")
    return deliveries.groupBy(*rows.columns).agg(F.any_value("value", True).alias("value"))
