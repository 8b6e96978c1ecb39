"""Readers for the stored log tables, each with a declared schema.

The collector's tables are Parquet; declaring the schema skips inference and
lets column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

LOG_LINES = "log_lines"
LOG_FILES = "log_files"
SAVED_COUNTS = "saved_counts"
REPORT_CONFIGS = "report_configs"
TIME_WINDOWS = "time_windows"
INCIDENT_LABELS = "incident_labels"

SCHEMAS = {
    LOG_LINES: "line_id BIGINT, file_id BIGINT, host STRING, line_no BIGINT, value STRING, ingested_at TIMESTAMP",
    LOG_FILES: "file_id BIGINT, host STRING, path STRING, log_date DATE, app STRING, size_bytes BIGINT, "
    "discovered_at TIMESTAMP",
    SAVED_COUNTS: "count_line_id BIGINT, run_id BIGINT, part_file STRING, line_no BIGINT, value STRING",
    REPORT_CONFIGS: "config_id BIGINT, regex STRING, start_time STRING, end_time STRING, reducers INT, "
    "created_at TIMESTAMP",
    TIME_WINDOWS: "window_id BIGINT, set_name STRING, start_time STRING, end_time STRING",
    INCIDENT_LABELS: "label_id BIGINT, host STRING, log_date DATE, minute STRING, incident TINYINT",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table of the log store under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LOG_LINES)


def log_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LOG_FILES)


def saved_counts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SAVED_COUNTS)


def report_configs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, REPORT_CONFIGS)


def time_windows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TIME_WINDOWS)


def incident_labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, INCIDENT_LABELS)


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a table partitioned by host names as text: host `0042` must not become the number 42."""
    found = spark.read.parquet(path).schema
    for field in found:
        if field.name in ("host", "part_host"):
            field.dataType = StringType()
    return spark.read.schema(found).parquet(path)


def parsed_lines(spark: SparkSession, path: str) -> DataFrame:
    """The stored parsed table (one row per line_id), as written by the storage jobs.

    The reports accept it in place of the raw deliveries: they then read only
    the parsed columns they use, prune by the (log_date, host) partitions
    when filtered on them, and skip both the parse and the deduplication.
    """
    return read_partitioned(spark, path)
