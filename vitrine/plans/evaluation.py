"""Evaluation jobs over the logged model scores and the click labels."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import metrics
from vitrine.plans.base import evaluation, firsts, table
from vitrine.plans.weighting import STABILIZED_IPW_SQL, stabilized_ipw
from vitrine.session import run_dir
from vitrine.sources.inputs import EVALUATION_SET_SQL, FIRST_DELIVERIES_SQL, with_ctes

BY = ["model_version"]

THRESHOLDS_SQL = with_ctes(
    """
SELECT *, sum(n) OVER w AS cum_n, sum(pos) OVER w AS cum_pos,
  sum(n) OVER (PARTITION BY model_version) AS total_n, sum(pos) OVER (PARTITION BY model_version) AS total_pos
FROM sc WINDOW w AS (PARTITION BY model_version ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""",
    ev=EVALUATION_SET_SQL,
    sc="SELECT model_version, score, count(*) AS n, sum(clicked) AS pos FROM ev GROUP BY 1, 2",
)

# Rank-sum form of the AUC with average ranks for ties.
AUC_SQL = with_ctes(
    """
SELECT model_version, CASE WHEN p > 0 AND q > 0 THEN (rs - p * (p + 1) / 2.0) / (p * q) END AS auc FROM (
  SELECT model_version, sum(CASE WHEN clicked = 1 THEN r END) AS rs, sum(clicked) AS p, count(*) - sum(clicked) AS q
  FROM (SELECT model_version, clicked,
          rank() OVER (PARTITION BY model_version ORDER BY score)
          + (count(*) OVER (PARTITION BY model_version, score) - 1) / 2.0 AS r FROM ev)
  GROUP BY model_version)""",
    ev=EVALUATION_SET_SQL,
)

AP_SQL = with_ctes(
    """
SELECT model_version, CASE WHEN max(total_pos) > 0 THEN sum(pos / total_pos * cum_pos / cum_n) END AS average_precision
FROM th GROUP BY model_version""",
    th=THRESHOLDS_SQL,
)

LOSSES_SQL = with_ctes(
    """
SELECT model_version, count(*) AS n, CAST(sum(clicked) AS BIGINT) AS positives, avg(clicked) AS base_rate,
  avg(-(clicked * ln(greatest(1e-7, least(1 - 1e-7, score)))
        + (1 - clicked) * ln(1 - greatest(1e-7, least(1 - 1e-7, score))))) AS log_loss,
  avg((score - clicked) * (score - clicked)) AS brier,
  avg(CASE WHEN CAST(score >= 0.5 AS INTEGER) = clicked THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ev GROUP BY model_version""",
    ev=EVALUATION_SET_SQL,
)


def _eval(spark, table_dir):
    return evaluation(spark, table_dir)


def _thresholds(spark, table_dir):
    return metrics.thresholds(_eval(spark, table_dir), BY)


def roc_auc(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact ROC AUC per logged model version."""
    return metrics.roc_auc(_thresholds(spark, table_dir), BY)


ROC_AUC_SQL = AUC_SQL


def average_precision(spark: SparkSession, table_dir: str) -> DataFrame:
    """Average precision per logged model version."""
    return metrics.average_precision(_thresholds(spark, table_dir), BY)


AVERAGE_PRECISION_SQL = AP_SQL


def model_evaluation_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counts, base rate, AUC, AP, log loss, Brier score and accuracy per version,
    written as a table for this evaluation run."""
    ev = _eval(spark, table_dir)
    th = metrics.thresholds(ev, BY)
    report = (
        metrics.summary_losses(ev, BY)
        .join(metrics.roc_auc(th, BY), BY)
        .join(metrics.average_precision(th, BY), BY)
        .select("model_version", "n", "positives", "base_rate", "auc", "average_precision", "log_loss", "brier", "accuracy")
    )
    path = os.path.join(run_dir(spark, "model_evaluation"), "report")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


MODEL_EVALUATION_REPORT_SQL = with_ctes(
    """
SELECT l.model_version, l.n, l.positives, l.base_rate, a.auc, p.average_precision, l.log_loss, l.brier, l.accuracy
FROM l JOIN a USING (model_version) JOIN p USING (model_version)""",
    l=LOSSES_SQL,
    a=AUC_SQL,
    p=AP_SQL,
)


def roc_curve(spark: SparkSession, table_dir: str) -> DataFrame:
    """False and true positive rate at every distinct score, plus the origin."""
    return metrics.roc_points(_thresholds(spark, table_dir), BY)


ROC_CURVE_SQL = with_ctes(
    """
SELECT model_version, score AS threshold,
  CASE WHEN total_n - total_pos > 0 THEN (cum_n - cum_pos) / (total_n - total_pos) END AS fpr,
  CASE WHEN total_pos > 0 THEN cum_pos / total_pos END AS tpr FROM th
UNION ALL
SELECT DISTINCT model_version, NULL, 0.0, 0.0 FROM th""",
    th=THRESHOLDS_SQL,
)


def pr_curve(spark: SparkSession, table_dir: str) -> DataFrame:
    """Precision and recall at every distinct score and the trapezoid area."""
    return metrics.pr_points(_thresholds(spark, table_dir), BY)


PR_CURVE_SQL = with_ctes(
    """
SELECT model_version, threshold, precision, recall,
  sum((recall - coalesce(prev_rec, 0.0)) * (precision + coalesce(prev_prec, precision)) / 2.0)
    OVER (PARTITION BY model_version) AS pr_auc
FROM (
  SELECT model_version, threshold, precision, recall,
    lag(precision) OVER (PARTITION BY model_version ORDER BY threshold DESC) AS prev_prec,
    lag(recall) OVER (PARTITION BY model_version ORDER BY threshold DESC) AS prev_rec
  FROM (SELECT model_version, score AS threshold, cum_pos / cum_n AS precision,
          CASE WHEN total_pos > 0 THEN cum_pos / total_pos END AS recall FROM th))""",
    th=THRESHOLDS_SQL,
)


def lift_curve(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cumulative click rate among top-scored rows over the overall rate."""
    return metrics.lift_points(_thresholds(spark, table_dir), BY)


LIFT_CURVE_SQL = with_ctes(
    """
SELECT model_version, score AS threshold, cum_n / total_n AS population_share, cum_pos / cum_n AS cum_rate,
  CASE WHEN total_pos > 0 THEN (cum_pos / cum_n) / (total_pos / total_n) END AS lift FROM th""",
    th=THRESHOLDS_SQL,
)


def calibration_bins(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean score and click rate in ten uniform and five quantile bins per version."""
    return metrics.calibration(_eval(spark, table_dir), BY)


CALIBRATION_BINS_SQL = with_ctes(
    """
SELECT model_version, 'uniform' AS strategy, CAST(least(floor(score * 10), 9) AS INTEGER) AS bin, count(*) AS n,
  avg(score) AS mean_score, avg(clicked) AS click_rate FROM ev GROUP BY 1, 2, 3
UNION ALL
SELECT model_version, 'quantile', CAST((q1 <= score)::INT + (q2 <= score)::INT + (q3 <= score)::INT
  + (q4 <= score)::INT AS INTEGER) AS bin, count(*), avg(score), avg(clicked)
FROM ev JOIN (SELECT model_version, quantile_cont(score, 0.2) AS q1, quantile_cont(score, 0.4) AS q2,
  quantile_cont(score, 0.6) AS q3, quantile_cont(score, 0.8) AS q4 FROM ev GROUP BY 1) e USING (model_version)
GROUP BY 1, 2, 3""",
    ev=EVALUATION_SET_SQL,
)


def _weighted_eval(spark, table_dir):
    w = stabilized_ipw(spark, table_dir).select("impression_id", "weight")
    return _eval(spark, table_dir).join(w, "impression_id", "inner")


WEIGHTED_EVAL_SQL = with_ctes(
    "SELECT ev.*, w.weight FROM ev JOIN w USING (impression_id)", ev=EVALUATION_SET_SQL, w=STABILIZED_IPW_SQL
)


def weighted_log_loss(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stabilised-weight binary log loss per version (divided by the row count)."""
    return metrics.weighted_losses(_weighted_eval(spark, table_dir), BY).select("model_version", "n", "weighted_log_loss")


WEIGHTED_LOG_LOSS_SQL = with_ctes(
    """
SELECT model_version, count(*) AS n, sum(weight * (greatest(x, 0) - x * clicked + ln(1 + exp(-abs(x))))) / count(*)
  AS weighted_log_loss
FROM (SELECT *, ln(greatest(1e-7, least(1 - 1e-7, score)) / (1 - greatest(1e-7, least(1 - 1e-7, score)))) AS x FROM we)
GROUP BY model_version""",
    we=WEIGHTED_EVAL_SQL,
)


def weighted_squared_error(spark: SparkSession, table_dir: str) -> DataFrame:
    """Weighted MSE, MSE and MAE per version."""
    return metrics.weighted_losses(_weighted_eval(spark, table_dir), BY).select(
        "model_version", "n", "weighted_mse", "mse", "mae"
    )


WEIGHTED_SQUARED_ERROR_SQL = with_ctes(
    """
SELECT model_version, count(*) AS n, sum(weight * (score - clicked) * (score - clicked)) / count(*) AS weighted_mse,
  avg((score - clicked) * (score - clicked)) AS mse, avg(abs(score - clicked)) AS mae
FROM we GROUP BY model_version""",
    we=WEIGHTED_EVAL_SQL,
)


def accuracy_at_half(spark: SparkSession, table_dir: str) -> DataFrame:
    """Share of rows where (score >= 0.5) equals the click."""
    return metrics.summary_losses(_eval(spark, table_dir), BY).select("model_version", "accuracy")


ACCURACY_AT_HALF_SQL = with_ctes("SELECT model_version, accuracy FROM l", l=LOSSES_SQL)


def normalized_entropy(spark: SparkSession, table_dir: str) -> DataFrame:
    """Log loss over the entropy of the base rate per version."""
    s = metrics.summary_losses(_eval(spark, table_dir), BY)
    h = metrics.background_entropy(F.col("base_rate"))
    return s.select("model_version", "log_loss", h.alias("background_entropy")).withColumn(
        "normalized_entropy", F.col("log_loss") / F.col("background_entropy")
    )


NORMALIZED_ENTROPY_SQL = with_ctes(
    """
SELECT model_version, log_loss, h AS background_entropy, log_loss / h AS normalized_entropy FROM (
  SELECT model_version, log_loss,
    -(greatest(1e-7, least(1 - 1e-7, base_rate)) * ln(greatest(1e-7, least(1 - 1e-7, base_rate)))
      + (1 - greatest(1e-7, least(1 - 1e-7, base_rate))) * ln(1 - greatest(1e-7, least(1 - 1e-7, base_rate)))) AS h
  FROM l)""",
    l=LOSSES_SQL,
)


def prediction_error_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean and population stddev of score minus click per version."""
    e = F.col("score") - F.col("clicked")
    return _eval(spark, table_dir).groupBy("model_version").agg(
        F.avg(e).alias("mean_error"), F.stddev_pop(e).alias("sd_error")
    )


PREDICTION_ERROR_STATS_SQL = with_ctes(
    """SELECT model_version, avg(score - clicked) AS mean_error, stddev_pop(score - clicked) AS sd_error
FROM ev GROUP BY model_version""",
    ev=EVALUATION_SET_SQL,
)


def score_histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    """52 equal-width bins of all logged non-null scores per version."""
    p = table(spark, table_dir, "predictions").where(F.col("score").isNotNull())
    return metrics.histogram(p, BY, "score", 52)


SCORE_HISTOGRAM_SQL = """
WITH p AS (SELECT model_version, score FROM predictions WHERE score IS NOT NULL),
r AS (SELECT model_version, min(score) AS lo, max(score) AS hi FROM p GROUP BY 1),
c AS (SELECT p.model_version,
        CASE WHEN r.hi = r.lo THEN 1 ELSE least(CAST(floor((p.score - r.lo) / ((r.hi - r.lo) / 52.0)) AS INTEGER) + 1, 52)
        END AS bin, count(*) AS n
      FROM p JOIN r USING (model_version) GROUP BY 1, 2)
SELECT r.model_version, CAST(g.bin AS INTEGER) AS bin, r.lo + (g.bin - 1) * ((r.hi - r.lo) / 52.0) AS lower,
  r.lo + g.bin * ((r.hi - r.lo) / 52.0) AS upper, coalesce(c.n, 0) AS count
FROM r CROSS JOIN (SELECT unnest(generate_series(1, 52)) AS bin) g
LEFT JOIN c ON c.model_version = r.model_version AND c.bin = g.bin"""


def base_rate_log_odds(spark: SparkSession, table_dir: str) -> DataFrame:
    """Click rate and its log-odds per banner size."""
    return metrics.log_odds_of_rate(firsts(spark, table_dir), ["banner_size"], "clicked")


BASE_RATE_LOG_ODDS_SQL = with_ctes(
    """
SELECT banner_size, n, rate, ln(greatest(1e-6, least(1 - 1e-6, rate)) / (1 - greatest(1e-6, least(1 - 1e-6, rate))))
  AS log_odds
FROM (SELECT banner_size, count(*) AS n, avg(clicked) AS rate FROM f GROUP BY 1)""",
    f=FIRST_DELIVERIES_SQL,
)
