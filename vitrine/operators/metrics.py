"""Evaluation tables for scored binary labels, exact and distributed.

Rank metrics (ROC AUC, average precision, ROC and precision-recall curves,
lift) are computed from one row per (group, distinct score) with its row and
positive counts; cumulative counts "rows with score >= t" come from
``running_totals``, which never orders a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.exprs import log_loss_term, stable_bce
from vitrine.functions.quantiles import exact_quantiles
from vitrine.functions.windows import running_totals

EPS = 1e-7


def score_counts(df: DataFrame, by: Sequence[str], score: str = "score", label: str = "clicked") -> DataFrame:
    """(by..., score, n, pos) per distinct score."""
    return df.groupBy(*by, score).agg(F.count("*").alias("n"), F.sum(F.col(label).cast("long")).alias("pos"))


def thresholds(df: DataFrame, by: Sequence[str], score: str = "score", label: str = "clicked") -> DataFrame:
    """Per (group, distinct score t): n, pos, cum_n / cum_pos (score >= t) and
    group totals total_n, total_pos."""
    by = list(by)
    counts = score_counts(df, by, score, label)
    cum = running_totals(counts, by, score, ["n", "pos"], descending=True)
    totals = counts.groupBy(*by).agg(F.sum("n").alias("total_n"), F.sum("pos").alias("total_pos"))
    return cum.join(totals, by) if by else cum.crossJoin(totals)


def _neg(col_n: str, col_pos: str):
    return F.col(col_n) - F.col(col_pos)


def roc_auc(th: DataFrame, by: Sequence[str]) -> DataFrame:
    """Probability that a positive outscores a negative, ties counting one half."""
    total_neg = _neg("total_n", "total_pos")
    below = total_neg - _neg("cum_n", "cum_pos")
    term = F.col("pos") * (below + F.lit(0.5) * _neg("n", "pos"))
    return th.groupBy(*by).agg(
        F.sum(term).alias("_s"), F.first("total_pos").alias("_p"), F.first(total_neg).alias("_q")
    ).select(*by, F.when((F.col("_p") > 0) & (F.col("_q") > 0), F.col("_s") / (F.col("_p") * F.col("_q"))).alias("auc"))


def average_precision(th: DataFrame, by: Sequence[str]) -> DataFrame:
    """sum over thresholds of (recall step) * precision; null without positives."""
    term = (F.col("pos") / F.col("total_pos")) * (F.col("cum_pos") / F.col("cum_n"))
    return th.groupBy(*by).agg(
        F.sum(F.when(F.col("total_pos") > 0, term)).alias("average_precision"), F.first("total_pos").alias("_p")
    ).select(*by, F.when(F.col("_p") > 0, F.col("average_precision")).alias("average_precision"))


def roc_points(th: DataFrame, by: Sequence[str], score: str = "score") -> DataFrame:
    """(by..., threshold, fpr, tpr) plus a starting (null, 0, 0) row per group."""
    neg_total = _neg("total_n", "total_pos")
    pts = th.select(
        *by,
        F.col(score).alias("threshold"),
        F.when(neg_total > 0, _neg("cum_n", "cum_pos") / neg_total).alias("fpr"),
        F.when(F.col("total_pos") > 0, F.col("cum_pos") / F.col("total_pos")).alias("tpr"),
    )
    start = th.select(*by).distinct().select(
        *by, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return pts.unionByName(start)


def pr_points(th: DataFrame, by: Sequence[str], score: str = "score") -> DataFrame:
    """(by..., threshold, precision, recall, pr_auc) with the trapezoid area over
    points ordered by recall, starting at (0, precision of the top threshold)."""
    by = list(by)
    prec = F.col("cum_pos") / F.col("cum_n")
    rec = F.when(F.col("total_pos") > 0, F.col("cum_pos") / F.col("total_pos"))
    prev_n = F.col("cum_n") - F.col("n")
    prev_prec = F.when(prev_n > 0, (F.col("cum_pos") - F.col("pos")) / prev_n).otherwise(prec)
    prev_rec = F.when(F.col("total_pos") > 0, (F.col("cum_pos") - F.col("pos")) / F.col("total_pos"))
    seg = (rec - prev_rec) * (prec + prev_prec) / F.lit(2.0)
    pts = th.select(*by, F.col(score).alias("threshold"), prec.alias("precision"), rec.alias("recall"), seg.alias("_seg"))
    area = pts.groupBy(*by).agg(F.sum("_seg").alias("pr_auc"), F.count("recall").alias("_k"))
    area = area.select(*by, F.when(F.col("_k") > 0, F.col("pr_auc")).alias("pr_auc"))
    out = pts.join(area, by) if by else pts.crossJoin(area)
    return out.drop("_seg")


def lift_points(th: DataFrame, by: Sequence[str], score: str = "score") -> DataFrame:
    """(by..., threshold, population_share, cum_rate, lift)."""
    base = F.col("total_pos") / F.col("total_n")
    cum_rate = F.col("cum_pos") / F.col("cum_n")
    return th.select(
        *by,
        F.col(score).alias("threshold"),
        (F.col("cum_n") / F.col("total_n")).alias("population_share"),
        cum_rate.alias("cum_rate"),
        F.when(base > 0, cum_rate / base).alias("lift"),
    )


def summary_losses(df: DataFrame, by: Sequence[str], score: str = "score", label: str = "clicked") -> DataFrame:
    """n, positives, base_rate, log_loss, brier, accuracy per group in one pass."""
    y = F.col(label).cast("double")
    p = F.col(score)
    return df.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.sum(F.col(label).cast("long")).alias("positives"),
        F.avg(y).alias("base_rate"),
        F.avg(log_loss_term(p, y, EPS)).alias("log_loss"),
        F.avg((p - y) * (p - y)).alias("brier"),
        F.avg(F.when((p >= 0.5).cast("int") == F.col(label), 1.0).otherwise(0.0)).alias("accuracy"),
    )


def weighted_losses(df: DataFrame, by: Sequence[str], weight: str = "weight", score: str = "score", label: str = "clicked") -> DataFrame:
    """n, weighted_log_loss (stable form on the clipped logit), weighted_mse, mse, mae."""
    p = F.greatest(F.lit(EPS), F.least(F.lit(1.0 - EPS), F.col(score)))
    x = F.ln(p / (F.lit(1.0) - p))
    y = F.col(label).cast("double")
    w = F.col(weight)
    err = F.col(score) - y
    return df.groupBy(*by).agg(
        F.count("*").alias("n"),
        (F.sum(w * stable_bce(x, y)) / F.count("*")).alias("weighted_log_loss"),
        (F.sum(w * err * err) / F.count("*")).alias("weighted_mse"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
    )


def background_entropy(rate, eps: float = EPS):
    r = F.greatest(F.lit(eps), F.least(F.lit(1.0 - eps), rate))
    return -(r * F.ln(r) + (F.lit(1.0) - r) * F.ln(F.lit(1.0) - r))


def calibration(df: DataFrame, by: Sequence[str], score: str = "score", label: str = "clicked", bins: int = 10, quantile_bins: int = 5) -> DataFrame:
    """(by..., strategy, bin, n, mean_score, click_rate) for uniform and quantile bins."""
    by = list(by)
    uni = df.select(
        *by, F.lit("uniform").alias("strategy"),
        F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int").alias("bin"), score, label,
    )
    levels = [i / quantile_bins for i in range(1, quantile_bins)]
    edges = exact_quantiles(df, score, levels, by).drop("n")
    q = df.join(edges, by) if by else df.crossJoin(edges)
    bin_q = sum((F.col(f"q_{i}") <= F.col(score)).cast("int") for i in range(len(levels)))
    qua = q.select(*by, F.lit("quantile").alias("strategy"), bin_q.cast("int").alias("bin"), score, label)
    both = uni.unionByName(qua)
    return both.groupBy(*by, "strategy", "bin").agg(
        F.count("*").alias("n"), F.avg(score).alias("mean_score"), F.avg(F.col(label).cast("double")).alias("click_rate")
    )


def histogram(df: DataFrame, by: Sequence[str], value: str, bins: int = 52) -> DataFrame:
    """(by..., bin 1..bins, lower, upper, count) of equal-width bins between the
    group's min and max; the max falls in the last bin; every bin is listed."""
    by = list(by)
    rng = df.groupBy(*by).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    d = df.join(rng, by) if by else df.crossJoin(rng)
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col(value) - F.col("_lo")) / width).cast("int") + 1, F.lit(bins))
    )
    counts = d.groupBy(*by, b.alias("bin")).agg(F.count("*").alias("count"))
    grid = rng.select(*by, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, by + ["bin"], "left")
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    return out.select(
        *by,
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * w).alias("lower"),
        (F.col("_lo") + F.col("bin") * w).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def log_odds_of_rate(df: DataFrame, by: Sequence[str], label: str, eps: float = 1e-6) -> DataFrame:
    """(by..., n, rate, log_odds) with the rate limited to [eps, 1 - eps] for the odds."""
    g = df.groupBy(*by).agg(F.count("*").alias("n"), F.avg(F.col(label).cast("double")).alias("rate"))
    q = F.greatest(F.lit(eps), F.least(F.lit(1.0 - eps), F.col("rate")))
    return g.withColumn("log_odds", F.ln(q / (F.lit(1.0) - q)))
