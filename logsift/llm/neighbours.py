"""Approximate nearest neighbours by counting collisions in sorted projections.

Every vector is projected on random lines, and each line keeps its projections sorted. A query opens a
window around its own place on every line and widens all of them step by step. Vectors that lie in
enough windows are verified with their true distance. The search ends once the windows are so wide that a
vector nearer than the ones found would very likely have been counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

LINES = 64  # random lines
SHARE = 0.7  # share of the windows that a vector must lie in to be verified
REACH = 1.1  # window half-width, in distances of the k-th neighbour, at which the search ends
GROWTH = 1.25  # factor by which windows widen


class CollisionIndex:
    """Sorted projections of a block of vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 5):
        self.vectors = vectors
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], LINES))
        places = vectors @ self.lines
        self.order = np.argsort(places, axis=0, kind="stable").T.copy()
        self.places = np.sort(places, axis=0).T.copy()
        self.step = max(float(places.std()) / 4, 1e-300)

    def search(self, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Verified vectors and their distances; among them, very likely, the `count` nearest."""
        centre = query @ self.lines
        hits = np.zeros(len(self.vectors), np.int64)
        seen = np.zeros(len(self.vectors), bool)
        low = high = np.array([np.searchsorted(p, c) for p, c in zip(self.places, centre, strict=True)])
        found, distances, width = np.zeros(0, np.int64), np.zeros(0), self.step
        while True:
            lower = np.array([np.searchsorted(p, c - width) for p, c in zip(self.places, centre, strict=True)])
            upper = np.array([np.searchsorted(p, c + width, "right") for p, c in zip(self.places, centre, strict=True)])
            new = [o[a:b] for o, a, b in zip(self.order, lower, low, strict=True)] + [o[a:b] for o, a, b in zip(self.order, high, upper, strict=True)]
            hits += np.bincount(np.concatenate(new), minlength=len(hits))
            low, high = np.minimum(lower, low), np.maximum(upper, high)
            fresh = np.flatnonzero((hits >= SHARE * LINES) & ~seen)
            seen[fresh] = True
            found = np.append(found, fresh)
            distances = np.append(distances, np.sqrt(((self.vectors[fresh] - query) ** 2).sum(axis=1)))
            if len(found) == len(hits) or len(found) >= count and np.partition(distances, count - 1)[count - 1] * REACH <= width:
                return found, distances
            width *= GROWTH


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the vectors that can be compared: all components finite, not all zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def _search(count: int):
    """Each block's vectors come first and are indexed once; its queries then stream through the index."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, index = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("dims", "block", "asked")], axis=1)
            edges = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1))).tolist() if len(keys) else []
            for start, end in zip(edges, [*edges[1:], len(keys)], strict=False):
                dims, number, asked = keys[start].tolist()
                if block != (dims, number):
                    block, held, index = (dims, number), [], None
                ids = batch.column("vec_id").slice(start, end - start).to_numpy()
                rows = batch.column("embedding").slice(start, end - start).flatten().to_numpy().reshape(-1, dims)
                if not asked:
                    held.append((ids.copy(), rows.copy()))
                elif held:
                    if index is None:
                        own, index = np.concatenate([h[0] for h in held]), CollisionIndex(np.concatenate([h[1] for h in held]))
                        held = [(own[:0], rows[:0])]
                    for query_id, query in zip(ids, rows, strict=True):
                        found, distances = index.search(query, count + 1)
                        other = own[found] != query_id
                        found, distances = own[found[other]], distances[other]
                        best = np.lexsort((found, distances))[:count]
                        yield pa.RecordBatch.from_pydict({"query_id": np.full(len(best), query_id), "vec_id": found[best], "score": distances[best]})

    return run


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 10, block: int = 16_384) -> DataFrame:
    """The `count` nearest vectors of each query by Euclidean distance: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding. Vectors are dealt into blocks with an index each, and every query
    visits all blocks. A task holds one block and a batch of queries. A query is not its own neighbour. Unusable
    vectors (see `usable`) take no part; vectors of different lengths never meet; ties go to the smaller vec_id.
    Empty tables give no rows.
    """
    vectors, queries = usable(vectors), usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    blocks = max(1, math.ceil(vectors.count() / block))
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), F.size("embedding").alias("dims")]
    own = vectors.select(*columns, F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asked"))
    asked = queries.select(*columns, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asked"))
    # A fixed number of partitions keeps Spark from joining blocks, which are small but take long to search.
    dealt = own.unionAll(asked).repartition(2 * blocks, "dims", "block").sortWithinPartitions("dims", "block", "asked")
    near = dealt.mapInArrow(_search(count), "query_id long, vec_id long, score double")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def stored_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every stored vector whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
