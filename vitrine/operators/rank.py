"""Top-N ranking with seeded exploration, best-per-group picks and ordered lists.

Rankings are windows partitioned by customer over candidate rows that were
first aggregated to one row per (customer, item), so a heavy customer brings
at most one row per catalog item to its window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.rand import uniform


def best_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per ``keys`` by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_n(df: DataFrame, key: str, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n per ``key`` by ``order``."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def explore_or_exploit(
    candidates: DataFrame,
    key: str,
    item: str,
    score: str,
    n: int,
    epsilon: float,
    seed: int,
    exploit_reason: str,
    explore_reason: str,
    exploit_order: Sequence[Column] | None = None,
) -> DataFrame:
    """Per ``key``, with seeded probability ``epsilon`` take min(n, k) candidates in
    a seeded random order (``explore_reason``), else the top n by score
    (``exploit_reason``). Adds ``rank`` and ``reason``."""
    explore = uniform(f"{seed}:explore", key) < F.lit(epsilon)
    order = exploit_order or [F.col(score).desc(), F.col(item).asc()]
    # The draw is null for all items of a key that exploits, so one order serves both and
    # Spark can drop rows beyond the n-th before the shuffle.
    draw = F.when(F.col("_explore"), uniform(f"{seed}:draw", key, item))
    ranked = top_n(candidates.withColumn("_explore", explore), key, [draw.asc(), *order], n)
    reason = F.when(F.col("_explore"), F.lit(explore_reason)).otherwise(F.lit(exploit_reason))
    return ranked.withColumn("reason", reason).drop("_explore")


def ordered_lists(
    df: DataFrame, key: str, item: str, score: str, alpha: float, seed: int, list_col: str = "items"
) -> DataFrame:
    """One list of items per key: descending score (nulls last, ties by item), or
    with seeded probability ``alpha`` a seeded random permutation. Adds ``shuffled``."""
    shuffled = uniform(f"{seed}:shuffle", key) < F.lit(alpha)
    d = df.withColumn("shuffled", shuffled)
    k1 = F.when(F.col("shuffled"), uniform(f"{seed}:perm", key, item)).otherwise(
        F.when(F.col(score).isNull(), F.lit(1.0)).otherwise(F.lit(0.0))
    )
    k2 = F.when(F.col("shuffled"), F.lit(0.0)).otherwise(F.coalesce(-F.col(score), F.lit(0.0)))
    packed = F.struct(k1.alias("k1"), k2.alias("k2"), F.col(item).alias("item"))
    lists = d.groupBy(key).agg(F.first("shuffled").alias("shuffled"), F.array_sort(F.collect_list(packed)).alias("_l"))
    return lists.select(key, F.transform("_l", lambda s: s["item"]).alias(list_col), "shuffled")
