"""Propensities and inverse propensity weights.

Counts are aggregated first (partial aggregation before the shuffle), the
small per-stratum tables are turned into weights, and one join brings the
weights back to the rows. Quantile bounds are exact (``exact_quantiles``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.exprs import clip
from vitrine.functions.quantiles import exact_quantiles
from vitrine.session import small_or_shuffled


def stratum_shares(df: DataFrame, stratum: str, treatment: str) -> DataFrame:
    """(stratum, treatment, n, propensity = n / rows of the stratum), observed pairs only."""
    counts = df.groupBy(stratum, treatment).agg(F.count("*").alias("n"))
    totals = counts.groupBy(F.col(stratum).alias("_s")).agg(F.sum("n").alias("_tot"))
    return counts.join(totals, F.col(stratum).eqNullSafe(F.col("_s"))).select(
        stratum, treatment, "n", (F.col("n") / F.col("_tot")).alias("propensity")
    )


def stabilized_weights(
    df: DataFrame, treatment: str, stratum: str, eps: float = 1e-8, lo: float = 0.1, hi: float = 10.0
) -> DataFrame:
    """Add ``weight`` = P(a) / (P(a | s) + eps) limited to [lo, hi] for each row's
    treatment a and stratum s (null strata form their own stratum)."""
    cell = df.groupBy(F.col(treatment).alias("_t"), F.col(stratum).alias("_s")).agg(F.count("*").alias("_n_as"))
    n_a = cell.groupBy(F.col("_t").alias("_ta")).agg(F.sum("_n_as").alias("_n_a"))
    n_s = cell.groupBy(F.col("_s").alias("_ss")).agg(F.sum("_n_as").alias("_n_s"))
    total = cell.agg(F.sum("_n_as").alias("_N"))
    table = (
        cell.join(n_a, F.col("_t").eqNullSafe(F.col("_ta")))
        .join(n_s, F.col("_s").eqNullSafe(F.col("_ss")))
        .crossJoin(total)
        .select(
            "_t",
            "_s",
            ((F.col("_n_a") / F.col("_N")) / ((F.col("_n_as") / F.col("_n_s")) + F.lit(eps))).alias("_w"),
        )
    )
    out = df.join(table, F.col(treatment).eqNullSafe(F.col("_t")) & F.col(stratum).eqNullSafe(F.col("_s")), "left")
    return out.select(*df.columns, clip(F.col("_w"), lo, hi).alias("weight"))


def wide_propensities(shares: DataFrame, stratum: str, treatment: str, actions: Sequence[str]) -> DataFrame:
    """One row per stratum with ``p_{i}`` per action (0 when never observed)."""
    wide = shares.groupBy(stratum).agg(
        *[F.max(F.when(F.col(treatment) == a, F.col("propensity"))).alias(f"_p{i}") for i, a in enumerate(actions)]
    )
    return wide.select(stratum, *[F.coalesce(F.col(f"_p{i}"), F.lit(0.0)).alias(f"_p{i}") for i in range(len(actions))])


def renormalised_long(
    rows: DataFrame, keys: Sequence[str], actions: Sequence[str], eligibility: Sequence[str]
) -> DataFrame:
    """From rows carrying ``_p{i}`` and eligibility columns: (keys..., action,
    p_adjusted) with p*e / sum(p*e); all null when the sum is 0."""
    pe = [F.col(f"_p{i}") * F.col(e).cast("double") for i, e in enumerate(eligibility)]
    total = pe[0]
    for t in pe[1:]:
        total = total + t
    cells = [
        F.struct(
            F.lit(a).alias("action"),
            F.when(total > 0, pe[i] / total).otherwise(F.lit(None).cast("double")).alias("p_adjusted"),
        )
        for i, a in enumerate(actions)
    ]
    return rows.select(*keys, F.explode(F.array(*cells)).alias("c")).select(*keys, "c.action", "c.p_adjusted")


def clip_to_quantiles(
    df: DataFrame, value_col: str, out_col: str, lower: float, upper: float, by: Sequence[str] = ()
) -> DataFrame:
    """Limit ``value_col`` to bounds per ``by`` group. A bound strictly inside (0, 1)
    is a quantile level (linear interpolation); any other bound is used as a
    fixed value. Null stays null."""
    levels = [q for q in (lower, upper) if 0.0 < q < 1.0]
    by = list(by)
    out = df
    lo_col: Column = F.lit(float(lower))
    hi_col: Column = F.lit(float(upper))
    if levels:
        q = exact_quantiles(df, value_col, levels, by).drop("n")
        names = {}
        for i, lv in enumerate(levels):
            names[lv] = f"_q{i}"
            q = q.withColumnRenamed(f"q_{i}", f"_q{i}")
        out = df.join(small_or_shuffled(q), by, "left") if by else df.crossJoin(q)
        if 0.0 < lower < 1.0:
            lo_col = F.col(names[lower])
        if 0.0 < upper < 1.0:
            hi_col = F.col(names[upper])
    clipped = F.when(F.col(value_col).isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(lo_col, F.least(hi_col, F.col(value_col)))
    )
    return out.select(*df.columns, clipped.alias(out_col))


def approx_clip(df: DataFrame, value_col: str, out_col: str, lower: float, upper: float, accuracy: int = 10000) -> DataFrame:
    """Clip at approximate quantiles (rank error about n / accuracy) for very large inputs."""
    b = df.agg(F.percentile_approx(value_col, [lower, upper], accuracy).alias("_b"))
    out = df.crossJoin(b)
    return out.select(*df.columns, clip(F.col(value_col), F.col("_b")[0], F.col("_b")[1]).alias(out_col))
