"""Plain-text inputs and outputs: raw log files, saved count files and report files.

Reports are written as ``key,value`` lines with no header and no quoting
(the CSV writer would quote a key holding a comma), one folder per output.
An existing output path is refused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.params import positive_int

# A saved count: optional minus sign and ASCII digits, nothing else.
COUNT_TEXT = r"^-?[0-9]+\z"


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a log file, folder or glob: ``value STRING``.

    LF, CRLF and CR line ends are accepted and gzip files are read.
    """
    return spark.read.text(path)


def split_count_line(value: str | Column = "value") -> tuple[Column, Column, Column]:
    """(bucket, n, valid) of a ``bucket<TAB>n`` line.

    The line is split at its first tab; ``n`` must be an optional '-' and
    ASCII digits that fit a signed 64-bit integer, with nothing else around.
    """
    v = F.col(value) if isinstance(value, str) else value
    has_tab = F.instr(v, "\t") > 0
    bucket = F.substring_index(v, "\t", 1)
    rest = F.substr(v, F.instr(v, "\t") + 1)
    n = F.when(has_tab & rest.rlike(COUNT_TEXT), rest.try_cast("long"))
    return bucket, n, has_tab & n.isNotNull()


def read_counts(spark: SparkSession, path: str, on_malformed: str = "fail") -> DataFrame:
    """Read saved ``bucket<TAB>n`` text files as ``bucket STRING, n BIGINT``.

    A bad line fails the read (``on_malformed='fail'``) or is left out (``'drop'``).
    """
    bucket, n, ok = split_count_line("value")
    df = spark.read.text(path)
    if on_malformed == "fail":
        df = df.filter(F.when(ok, F.lit(True)).otherwise(F.raise_error(F.concat(F.lit("bad count line: "), F.col("value")))))
    elif on_malformed == "drop":
        df = df.filter(ok)
    else:
        raise ValueError(f"on_malformed must be 'fail' or 'drop', got {on_malformed!r}")
    return df.select(bucket.alias("bucket"), n.alias("n"))


def _lines(df: DataFrame, key: str, value: str, sep: str) -> DataFrame:
    return df.select(F.concat_ws(sep, F.col(key).cast("string"), F.col(value).cast("string")).alias("value"))


def write_report(df: DataFrame, path: str, key: str, value: str, order: list[Column] | None = None) -> None:
    """Write ``key,value`` lines, in byte order of the key unless ``order`` is given.

    The sort is a range partitioning, so part files taken in name order give
    one globally ordered report without funnelling it through one task.
    """
    ordered = df.orderBy(*(order or [F.col(key)]))
    _lines(ordered, key, value, ",").write.mode("errorifexists").text(path)


def read_report(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Read a written report back as ``key STRING, value BIGINT``; the key may hold commas."""
    count = F.substring_index("value", ",", -1)
    text = F.col("value").substr(F.lit(1), F.length("value") - F.length(count) - 1)
    return spark.read.text(path).select(text.alias(key), count.cast("long").alias(value))


def write_counts(df: DataFrame, path: str, key: str = "bucket", value: str = "n") -> None:
    """Save unranked counts as ``key<TAB>n`` lines, sorted by key."""
    _lines(df.orderBy(key), key, value, "\t").write.mode("errorifexists").text(path)


def shard_of_level(level: str | Column, shards: int) -> Column:
    """Shard of a level row: INFO goes to shard ``1 % shards``, every other level to 0."""
    lv = F.col(level) if isinstance(level, str) else level
    return F.when(lv == F.lit("INFO"), F.lit(1 % shards)).otherwise(F.lit(0)).cast("int")


def write_sharded_report(df: DataFrame, path: str, shards: int = 2, key: str = "level", value: str = "n") -> None:
    """Write level rows into ``shards`` outputs ``path/shard=i``, each sorted by level.

    Every shard gets an output folder; one without rows is empty.
    """
    positive_int(shards, "shards")
    sharded = df.withColumn("shard", shard_of_level(key, shards))
    (
        sharded.repartition("shard")
        # The partitioned write sorts by shard; leading with it keeps the key order inside.
        .sortWithinPartitions("shard", key)
        .select("shard", F.concat_ws(",", F.col(key), F.col(value).cast("string")).alias("value"))
        .write.mode("errorifexists")
        .partitionBy("shard")
        .text(path)
    )
    # A shard without rows gets no folder from partitionBy; give it an empty output.
    spark = df.sparkSession
    for i in range(shards):
        shard_path = f"{path}/shard={i}"
        if not path_exists(spark, shard_path):
            spark.createDataFrame([], "value STRING").write.mode("errorifexists").text(shard_path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system Spark writes to (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))
