"""Session helpers: a working folder for intermediate outputs and a local session for tests and tools."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate outputs go there because every executor can reach it and it
    survives the loss of an executor.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return base.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the checkpoint root for one run's intermediate output."""
    return f"{checkpoint_root(spark)}/logsift-{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table into a fresh work folder and return the table read back."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return a DataFrame reading it.

    Used where a plan would otherwise re-read and re-shuffle its input once
    per branch; a reliable checkpoint also survives the loss of executors.
    Adaptive execution is paused while the checkpoint is taken so that the
    plan's partitioning is known and kept: later windows and joins on the
    same keys then read the checkpoint without shuffling it again.
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.checkpoint(eager=True)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)


def local_session(app: str = "logsift", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured like the cluster one (UTC, adaptive execution, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
