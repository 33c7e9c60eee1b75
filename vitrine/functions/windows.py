"""Window building blocks that stay parallel at scale.

``first_per_key`` keeps one row per key with ``row_number() = 1``; Spark
inserts a partial group limit before the shuffle for this pattern, so repeated
rows are dropped map-side.

``running_totals`` computes exact prefix sums along an ordered column without
sending a whole group through one task: rows are cut into value ranges by
approximate quantile edges, each range is summed by its own window partition,
and the small table of range totals supplies the offsets.

``numbered`` gives every row its place along an order of any columns, also
without gathering rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import checkpointed


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order`` (give a total order for determinism)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    descending: bool = True,
    ranges: int | None = None,
    accuracy: int = 10000,
) -> DataFrame:
    """Add ``cum_{c}``: the sum of ``c`` over rows of the same ``by`` group whose
    ``order_col`` comes at or before this row's value (ties enter together).

    ``descending=True`` accumulates from the largest value down, as needed for
    "rows with score >= t". The number of ``ranges`` follows the session's shuffle
    partitions, which are set to fit the data.
    """
    by = list(by)
    ranges = ranges or max(2, min(accuracy // 10, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    key = (-F.col(order_col)) if descending else F.col(order_col)
    data = df.withColumn("_key", key.cast("double"))
    levels = [i / ranges for i in range(1, ranges)]
    edges = data.groupBy(*by).agg(
        F.array_distinct(F.percentile_approx("_key", levels, accuracy)).alias("_edges")
    )
    data = (data.join(edges, by, "left") if by else data.crossJoin(edges)).withColumn(
        "_range", F.size(F.filter("_edges", lambda e: e < F.col("_key")))
    ).drop("_edges")
    within = Window.partitionBy(*by, "_range").orderBy("_key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    for c in sum_cols:
        data = data.withColumn(f"_in_{c}", F.sum(c).over(within))
    totals = data.groupBy(*by, "_range").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_range", *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols]
    )
    out = data.join(offsets, by + ["_range"], "left")
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.col(f"_in_{c}"))
    return out.drop("_key", "_range", *[f"_in_{c}" for c in sum_cols], *[f"_off_{c}" for c in sum_cols])


def numbered(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """``df`` with ``name`` (bigint), each row's 0-based place along ``order``.

    Spark sorts by ranges; the sorted rows are checkpointed with their place in their
    partition, and the few partition sizes supply the offsets."""
    row_bits = 33  # of monotonically_increasing_id; the partition's number is above them
    placed = checkpointed(df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", row_bits)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    within = F.col("_place").bitwiseAND((1 << row_bits) - 1)
    return placed.join(F.broadcast(offsets), part == F.col("_part")).select(*df.columns, (F.col("_offset") + within).alias(name))
