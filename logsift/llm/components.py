"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.session import work_path


def components(edges: DataFrame) -> DataFrame:
    """The component of every node of `edges` (a, b): node, component, named by one of its nodes.

    Each pass moves every node to the neighbour that comes first in a random order of that pass, and keeps
    the edges that still join different nodes. A star is done after about one pass, and a chain shrinks
    to a third. Each pass is stored in the shared working folder, so later ones do not repeat it.
    """
    spark, folder, number = edges.sparkSession, work_path(edges.sparkSession, "components"), 0

    def store(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{number}/{name}")
        return spark.read.parquet(f"{folder}/{number}/{name}")

    edges = store(edges.where("a <> b"), "edges")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not edges.isEmpty():
        number += 1
        first = lambda c: F.struct(F.xxhash64(F.lit(number), c).alias("turn"), F.col(c).alias("node"))
        ends = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")
        moves = ends.groupBy("a").agg(F.min(first("b")).alias("to"))
        moves = store(moves.select(F.col("a").alias("from"), F.least("to", first("a")).getField("node").alias("to")), "moves")
        labels = store(labels.join(moves, labels["component"] == moves["from"], "left").select("node", F.coalesce("to", "component").alias("component")), "labels")
        a, b = (moves.select(F.col("from").alias(c), F.col("to").alias(f"to_{c}")) for c in "ab")
        moved = edges.join(a, "a").join(b, "b").where("to_a <> to_b")
        edges = store(moved.select(F.greatest("to_a", "to_b").alias("a"), F.least("to_a", "to_b").alias("b")).distinct(), "edges")
    return labels
