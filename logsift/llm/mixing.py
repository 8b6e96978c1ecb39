"""Mixing sources to target weights by capped water-filling.

Each source gets its weighted share of all words, but at most `max_epochs` passes over its own. What a
capped source leaves over is shared again by weight until no source is above its cap. A source then
takes every document as many whole times as its target holds, and the rest from a seeded hash order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from logsift.llm import texts

BUCKETS = 4096
HALF = 1 << 51
#: Most sources whose plans are sent whole to every task. The rows of more sources are dealt by source in parts.
FEW_SOURCES = 100_000
PARTS = 64


def sizes(documents: DataFrame, seed: int = 1) -> DataFrame:
    """doc_id, source, number of words and place in the seeded order of every document; NULL has no words."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    return documents.select("doc_id", "source", words.alias("size"), place(seed).alias("place"))


def place(seed: int) -> Column:
    """A row's place in the seeded order, from 0 to 2**52 - 1; equal rows share one."""
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id", "source", F.xxhash64("text")), F.lit(2 * HALF))


def targets(measured: DataFrame, max_epochs: float = 3.0, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Words to take from each source: source, source_size, target.

    Sources weigh `weights` in turn, by code point with NULL last. The water-filling is solved at once:
    sorted by cap for each unit of weight, the capped sources come first, and each of the others gets
    the same amount for each unit. A source without words gets none.
    """
    by_source = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = W.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    until = order.rowsBetween(W.unboundedPreceding, -1)
    whole = W.partitionBy()
    levels = (
        by_source.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int")))
        .withColumn("_cap", cap)
        .withColumn("_level", (F.sum("source_size").over(whole) - F.coalesce(F.sum("_cap").over(until), F.lit(0.0)))
                    / (F.sum("_weight").over(whole) - F.coalesce(F.sum("_weight").over(until), F.lit(0))))
        .withColumn("_level", F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.col("_level"))).over(whole))
    )
    share = F.least("_cap", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_cap")))
    return levels.select("source", "source_size", share.alias("target"))


def plan(measured: DataFrame, goals: DataFrame) -> DataFrame:
    """How each source reaches its target: whole passes, and the last place of the seeded order that joins once more.

    The place is found in two steps: sums over 4096 ranges of places, then single rows in the one
    range that holds the border. No task sees all rows of a large source.
    """
    rest = F.pmod(F.col("target"), F.col("source_size"))
    goals = goals.select(
        F.col("source").alias("_source"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int").alias("passes"),
        F.when(F.col("source_size") > 0, rest).otherwise(0.0).alias("_rest"),
    )
    same = F.col("source").eqNullSafe(F.col("_source"))
    width = 2 * HALF // BUCKETS
    bucket = F.floor(F.col("place") / width)
    up_to = W.partitionBy("source").orderBy("bucket")
    border = (
        measured.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("n"))
        .withColumn("before", F.sum("n").over(up_to) - F.col("n"))
        .join(goals, same)
        .where("before <= _rest AND _rest < before + n")
        .select("_source", "bucket", (F.col("_rest") - F.col("before")).alias("_left"))
    )
    # Equal places go together. The row on the border joins if that brings the sum nearer to the target.
    rows = (
        measured.join(border, same & (bucket == F.col("bucket"))).groupBy("_source", "place", "_left").agg(F.sum("size").alias("n"))
        .withColumn("before", F.sum("n").over(W.partitionBy("_source").orderBy("place")) - F.col("n"))
    )
    last = rows.where("2 * (_left - before) >= n AND n > 0").groupBy("_source").agg(F.max("place").alias("last"))
    first = border.select("_source", (F.col("bucket") * width - 1).alias("first"))
    return (
        goals.join(first.withColumnRenamed("_source", "_s1"), F.col("_source").eqNullSafe(F.col("_s1")), "left")
        .join(last.withColumnRenamed("_source", "_s2"), F.col("_source").eqNullSafe(F.col("_s2")), "left")
        .select("_source", "source_size", "target", "passes", F.coalesce("last", "first", F.lit(-1)).alias("_last"))
    )


def with_plans(rows: DataFrame, plans: DataFrame, where: Column, name: str = "plan") -> DataFrame:
    """Add the plan of each row's source as a struct `name`, with `times`: how often the mix takes the row.

    `where` is the row's place in the seeded order. No source's rows are gathered in one task.
    """
    plans = plans.checkpoint()
    few = plans.limit(FEW_SOURCES + 1).count() <= FEW_SOURCES
    parts = 1 if few else PARTS
    plans = plans.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).select(F.struct("*").alias(name))
    same = F.col("source").eqNullSafe(F.col(f"{name}._source")) & (F.pmod(where, F.lit(parts)) == F.col(f"{name}.part"))
    joined = rows.join(F.broadcast(plans) if few else plans, same, "left")
    times = F.col(f"{name}.passes") + (where <= F.col(f"{name}._last")).cast("int")
    return joined.withColumn(name, F.col(name).withField("times", times))


def mix(documents: DataFrame, max_epochs: float = 3.0, weights: tuple[int, ...] = (1, 2, 3), seed: int = 1) -> DataFrame:
    """The mixed corpus: the rows of `documents`, each as often as the mix takes it, with all their columns.

    Rows with equal values are taken alike. An empty table gives an empty mix.
    """
    measured = sizes(documents, seed).checkpoint()
    # Longer than any name in the table, so it cannot clash.
    name = max(documents.columns, key=len) + "_"
    taken = with_plans(documents, plan(measured, targets(measured, max_epochs, weights)), place(seed), name)
    taken = taken.where(F.col(f"{name}.times") > 0)
    return taken.withColumn(name, F.explode(F.sequence(F.lit(1), F.col(f"{name}.times")))).select(*documents.columns)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of at most three passes takes from every stored document."""
    measured = sizes(texts.documents(spark, root)).checkpoint()
    taken = with_plans(measured, plan(measured, targets(measured)), F.col("place"))
    return taken.select("doc_id", "size", "plan.source_size", "plan.target", (F.col("size") * F.col("plan.times")).alias("taken"))
