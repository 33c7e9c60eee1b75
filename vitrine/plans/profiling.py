"""Profiling jobs: summaries, mock data, column statistics, distincts, correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import profile
from vitrine.operators.clean import unpivot_text
from vitrine.plans.base import SEED, firsts, live_profiles, steps, table
from vitrine.sources.inputs import (
    CURRENT_PROFILES_SQL,
    ELIGIBILITY_COLUMNS,
    FIRST_DELIVERIES_SQL,
    PURCHASE_COLUMNS,
    STEP_ROWS_SQL,
    with_ctes,
)

PROFILE_BINARY = ["is_prime_member"]
PROFILE_CATEGORICAL = ["customer_type", "region"]
PROFILE_NUMERIC = ["age", "income", "monthly_spend"]


def profile_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Long summary of the current profiles."""
    return profile.summarize(live_profiles(spark, table_dir), PROFILE_BINARY, PROFILE_CATEGORICAL, PROFILE_NUMERIC)


def _cat_sql(col):
    return f"""SELECT 'categorical', '{col}', coalesce(CAST({col} AS VARCHAR), 'null'),
       count(*) / (SELECT count(*) FROM cur) FROM cur GROUP BY {col}"""


def _num_sql(col):
    x = f"CAST({col} AS DOUBLE)"
    return f"""SELECT 'numeric', '{col}', k, v FROM (SELECT avg({x}) AS mean, stddev_samp({x}) AS stddev,
       min({x}) AS min, max({x}) AS max FROM cur) UNPIVOT (v FOR k IN (mean, stddev, min, max))"""


PROFILE_SUMMARY_SQL = with_ctes(
    "\nUNION ALL\n".join(
        [
            "SELECT 'count' AS section, '' AS col_name, '' AS key, CAST(count(*) AS DOUBLE) AS value FROM cur",
            "SELECT 'schema', 'is_prime_member', 'int', NULL",
            "SELECT 'schema', 'customer_type', 'string', NULL",
            "SELECT 'schema', 'region', 'string', NULL",
            "SELECT 'schema', 'age', 'double', NULL",
            "SELECT 'schema', 'income', 'double', NULL",
            "SELECT 'schema', 'monthly_spend', 'decimal(12,2)', NULL",
            """SELECT 'binary', 'is_prime_member', v, c / t FROM (
  SELECT CAST(is_prime_member AS VARCHAR) AS v, count(*) AS c, sum(count(*)) OVER () AS t,
         count(*) OVER () AS k, row_number() OVER (ORDER BY CAST(is_prime_member AS VARCHAR) NULLS FIRST) AS pos
  FROM cur GROUP BY is_prime_member) WHERE k = 2 AND pos = 2""",
            _cat_sql("customer_type"),
            _cat_sql("region"),
            _num_sql("age"),
            _num_sql("income"),
            _num_sql("monthly_spend"),
        ]
    ),
    cur=CURRENT_PROFILES_SQL,
)


def mock_from_summary(spark: SparkSession, table_dir: str, seed: int = SEED) -> DataFrame:
    """Mock customers following the profile summary, one per current profile."""
    summary = profile_summary(spark, table_dir).collect()
    n = int(next(r["value"] for r in summary if r["section"] == "count"))
    return profile.mock_from_summary(spark, summary, n, seed)


def column_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Row count, non-null count, mean, sample stddev, min, max of customer_age and clicked."""
    return profile.numeric_stats(firsts(spark, table_dir), ["customer_age", "clicked"])


def _stats_sql(col):
    x = f"CAST({col} AS DOUBLE)"
    return f"""SELECT '{col}' AS col_name, count(*) AS n_rows, count({col}) AS n_nonnull, avg({x}) AS mean,
       stddev_samp({x}) AS stddev, min({x}) AS min, max({x}) AS max FROM f"""


COLUMN_STATS_SQL = with_ctes(
    _stats_sql("customer_age") + "\nUNION ALL\n" + _stats_sql("clicked"), f=FIRST_DELIVERIES_SQL
)


def category_proportions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Share of each stored device_type value (null its own value)."""
    counts = profile.value_counts(firsts(spark, table_dir), ["device_type"])
    total = counts.agg(F.sum("count").alias("_n"))
    return counts.crossJoin(total).select(
        F.col("value").alias("device_type"), F.col("count").cast("long").alias("count"), (F.col("count") / F.col("_n")).alias("share")
    )


CATEGORY_PROPORTIONS_SQL = with_ctes(
    "SELECT device_type, count(*) AS count, count(*) / (SELECT count(*) FROM f) AS share FROM f GROUP BY device_type",
    f=FIRST_DELIVERIES_SQL,
)


def binary_ratio(spark: SparkSession, table_dir: str) -> DataFrame:
    """Share of the larger value for columns with exactly two values."""
    counts = profile.value_counts(firsts(spark, table_dir), ["clicked", "customer_segment", "position"])
    return profile.binary_ratios(counts)


def _binary_sql(col):
    return f"""SELECT '{col}' AS col_name, v AS value, c / t AS ratio FROM (
  SELECT CAST({col} AS VARCHAR) AS v, count(*) AS c, sum(count(*)) OVER () AS t, count(*) OVER () AS k,
         row_number() OVER (ORDER BY CAST({col} AS VARCHAR) NULLS FIRST) AS pos
  FROM f GROUP BY {col}) WHERE k = 2 AND pos = 2"""


BINARY_RATIO_SQL = with_ctes(
    "\nUNION ALL\n".join(_binary_sql(c) for c in ["clicked", "customer_segment", "position"]), f=FIRST_DELIVERIES_SQL
)


DISTINCT_VALUE_COLUMNS = ["customer_segment", "device_type", "banner_size", "position", "banner_id"]


def distinct_values(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct non-null values of several columns from one scan of all rows."""
    imp = table(spark, table_dir, "impressions")
    return unpivot_text(imp, DISTINCT_VALUE_COLUMNS).where(F.col("value").isNotNull()).distinct()


DISTINCT_VALUES_SQL = "\nUNION\n".join(
    f"SELECT DISTINCT '{c}' AS col_name, CAST({c} AS VARCHAR) AS value FROM impressions WHERE {c} IS NOT NULL"
    for c in DISTINCT_VALUE_COLUMNS
)

DISTINCT_COUNT_COLUMNS = ["customer_id", "banner_id", "product_id", "page_url"]


def _distinct_table(stats: DataFrame) -> DataFrame:
    rows = [F.struct(F.lit(c).alias("col_name"), F.col(c).cast("long").alias("n_distinct")) for c in DISTINCT_COUNT_COLUMNS]
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def distinct_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact distinct counts of customers, banners, products and pages."""
    imp = table(spark, table_dir, "impressions")
    return _distinct_table(imp.agg(*[F.countDistinct(c).alias(c) for c in DISTINCT_COUNT_COLUMNS]))


DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS col_name, count(DISTINCT {c}) AS n_distinct FROM impressions" for c in DISTINCT_COUNT_COLUMNS
)


def approx_distinct_counts(spark: SparkSession, table_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts (relative standard deviation ``rsd``)."""
    imp = table(spark, table_dir, "impressions")
    return _distinct_table(imp.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in DISTINCT_COUNT_COLUMNS]))


CORRELATION_COLUMNS = list(ELIGIBILITY_COLUMNS) + list(PURCHASE_COLUMNS)


def correlation_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of eligibility and purchase columns."""
    return profile.correlation_pairs(steps(spark, table_dir), CORRELATION_COLUMNS)


CORRELATION_MATRIX_SQL = with_ctes(
    "\nUNION ALL\n".join(
        f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
  CASE WHEN stddev_pop({a}) = 0 OR stddev_pop({b}) = 0 THEN NULL ELSE corr({a}, {b}) END AS corr FROM s"""
        for a in CORRELATION_COLUMNS
        for b in CORRELATION_COLUMNS
    ),
    s=STEP_ROWS_SQL,
)
