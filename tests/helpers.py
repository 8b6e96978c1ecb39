"""Small builders for test inputs."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

LOG_LINES_DDL = "line_id BIGINT, file_id BIGINT, host STRING, line_no BIGINT, value STRING, ingested_at TIMESTAMP"
LOG_FILES_DDL = (
    "file_id BIGINT, host STRING, path STRING, log_date DATE, app STRING, size_bytes BIGINT, discovered_at TIMESTAMP"
)

# A hand-made log of 15 lines covering both window bounds, a tie, a second
# boundary, a digit past the first word and a level without matches.
GOLDEN = [
    "23:51:59.823 [main] INFO  app.Gen$ - a1",
    "23:51:59.824 [main] ERROR app.Gen$ - b22",
    "23:51:59.825 [main] INFO  app.Gen$ - c333",
    "23:52:10.001 [pool-1] ERROR app.Gen$ - d4",
    "23:52:10.500 [pool-1] ERROR app.Gen$ - e4e55",
    "23:52:10.999 [pool-2] ERROR app.Gen$ - 6",
    "23:52:11.000 [pool-2] ERROR app.Gen$ - nodigitsatall",
    "23:52:11.250 [pool-2] ERROR app.Gen$ - failed after 3 retries",
    "23:52:30.100 [main] WARN  app.Gen$ - w7,w",
    "23:52:45.000 [main] DEBUG app.Gen$ - quiet",
    "23:53:00.010 [pool-1] ERROR app.Gen$ - f4",
    "23:53:00.020 [pool-1] ERROR app.Gen$ - g6ggggg",
    "23:53:23.747 [main] WARN  app.Gen$ - h10",
    "23:53:23.748 [main] INFO  app.Gen$ - i11iiii",
    "23:59:59.999 [main] ERROR app.Gen$ - j1234",
]

T0 = datetime.datetime(2026, 3, 1, 0, 0, 0)


def lines_from_text(spark: SparkSession, path: str, values: list[str | None], redeliver: tuple[int, ...] = ()) -> DataFrame:
    """Store the lines as a log_lines table at ``path`` (one file, line i has id i + 1) and read it back.

    Lines whose index is in ``redeliver`` arrive a second time an hour later.
    """
    rows = [(i + 1, 1, "h", i + 1, v, T0 + datetime.timedelta(seconds=i)) for i, v in enumerate(values)]
    rows += [(i + 1, 1, "h", i + 1, values[i], T0 + datetime.timedelta(hours=1, seconds=i)) for i in redeliver]
    spark.createDataFrame(rows, LOG_LINES_DDL).coalesce(1).write.parquet(path)
    return spark.read.schema(LOG_LINES_DDL).parquet(path)


def rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)
