"""Exact quantiles with linear interpolation, computed without a global sort.

``percentile`` keeps every distinct value of a group in one aggregation
buffer, which does not survive a large continuous column. Here values are
counted per distinct value, so one held by a third of the rows costs one row,
and ranked by ``running_totals``, which never orders a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.windows import running_totals
from vitrine.session import checkpointed


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Linear-interpolated quantiles (DuckDB ``quantile_cont``) of non-null, non-NaN
    ``value_col`` per ``by`` group. Output columns: by..., n, q_0, q_1, ..."""
    by = list(by)
    values = df.select(*by, F.col(value_col).cast("double").alias("_x")).where("_x IS NOT NULL AND NOT isnan(_x)")
    counts = checkpointed(values.groupBy(*by, "_x").agg(F.count("*").alias("_cnt")))
    sizes = counts.groupBy(*by).agg(F.sum("_cnt").alias("n"))
    ranked = running_totals(counts, by, "_x", ["_cnt"], descending=False)
    ranked = ranked.join(sizes, by) if by else ranked.crossJoin(sizes)
    places = [(F.col("n") - 1) * F.lit(float(q)) for q in probs]

    def at(rank):
        """The value at a 0-based rank: its copies cover the ranks just below their running total."""
        return F.max(F.when((rank >= F.col("cum__cnt") - F.col("_cnt")) & (rank < F.col("cum__cnt")), F.col("_x")))

    found = ranked.groupBy(*by, "n").agg(
        *[at(F.floor(h)).alias(f"_lo{i}") for i, h in enumerate(places)], *[at(F.ceil(h)).alias(f"_hi{i}") for i, h in enumerate(places)]
    )
    between = [F.col(f"_lo{i}") + (h - F.floor(h)) * (F.col(f"_hi{i}") - F.col(f"_lo{i}")) for i, h in enumerate(places)]
    return found.select(*by, "n", *[q.alias(f"q_{i}") for i, q in enumerate(between)])
