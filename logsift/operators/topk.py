"""Top-k rows per group.

When one group can hold a large share of all rows (a level such as INFO),
ranking it in a single window task does not scale. With ``salt`` the rank is
taken in two stages: first within (group, hash(salt) mod ``buckets``), keeping
k rows per bucket, then within the group among at most k x buckets
survivors. Both stages use the same total order, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_BUCKETS = 256


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    k: int,
    salt: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order_cols`` (which must give a total order)."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    if salt is not None:
        bucket = F.pmod(F.xxhash64(F.col(salt)), F.lit(buckets))
        w1 = Window.partitionBy(*group_cols, bucket).orderBy(*order_cols)
        df = df.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= k).drop("_r1")
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
