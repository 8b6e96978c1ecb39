"""The file manifest as a lookup: normalised host and log date per ``file_id``.

Joins against the manifest happen after the line side is aggregated
wherever the report allows it, so the join input is one row per file and
key rather than one per line. The manifest is broadcast only below a
checked row count; above it the join is shuffled on ``file_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest manifest (rows) that is shipped whole to every task.
BROADCAST_MAX_FILES = 1_000_000


def normalised_host(host: str | Column = "host") -> Column:
    """Host name lower-cased with surrounding white space removed, so spellings merge."""
    h = F.col(host) if isinstance(host, str) else host
    return F.lower(F.trim(h))


def file_lookup(log_files: DataFrame) -> DataFrame:
    """(file_id, file_host, log_date): the manifest columns reports join on."""
    return log_files.select("file_id", normalised_host("host").alias("file_host"), "log_date")


def join_files(df: DataFrame, log_files: DataFrame, how: str = "left") -> DataFrame:
    """Attach ``file_host`` and ``log_date`` by ``file_id``.

    The manifest grows with the log (about one file per 1,500 lines), so it
    is broadcast only when its row count is checked to be small.
    """
    lookup = file_lookup(log_files)
    # Counting stops one row past the limit: the check costs at most that many rows.
    if log_files.limit(BROADCAST_MAX_FILES + 1).count() <= BROADCAST_MAX_FILES:
        lookup = F.broadcast(lookup)
    return df.join(lookup, "file_id", how)
