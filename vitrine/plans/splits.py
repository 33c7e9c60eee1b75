"""Split jobs and time reports over the impression log and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.rand import uniform_sql
from vitrine.operators import split
from vitrine.plans.base import SEED, firsts, live_profiles
from vitrine.sources.inputs import CURRENT_PROFILES_SQL, FIRST_DELIVERIES_SQL, with_ctes

VAL_DAYS = 3
TEST_DAYS = 3


def temporal_split(spark: SparkSession, table_dir: str) -> DataFrame:
    """train / val / test by time, three test and three validation days back from the end."""
    df = firsts(spark, table_dir).select("impression_id", "event_ts")
    return split.temporal_labels(df, "event_ts", VAL_DAYS, TEST_DAYS)


TEMPORAL_SPLIT_SQL = with_ctes(
    """
SELECT impression_id, event_ts,
  CASE WHEN event_ts < e.t - INTERVAL 6 DAY THEN 'train' WHEN event_ts < e.t - INTERVAL 3 DAY THEN 'val'
       ELSE 'test' END AS split
FROM f CROSS JOIN (SELECT max(event_ts) AS t FROM f) e""",
    f=FIRST_DELIVERIES_SQL,
)


def split_period_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """First and last event time and rows per temporal split."""
    return temporal_split(spark, table_dir).groupBy("split").agg(
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"), F.count("*").alias("n_rows")
    )


SPLIT_PERIOD_REPORT_SQL = with_ctes(
    "SELECT split, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS n_rows FROM ts GROUP BY split",
    ts=TEMPORAL_SPLIT_SQL,
)

TEST_SIZE = 0.2
VALIDATION_SIZE = 0.1


def random_split(spark: SparkSession, table_dir: str, test_size: float = TEST_SIZE, validation_size: float = VALIDATION_SIZE, seed: int = SEED) -> DataFrame:
    """Seeded train/val/test label per live customer."""
    split.check_sizes(test_size, validation_size)
    live = live_profiles(spark, table_dir).select("customer_id")
    return split.random_labels(live, "customer_id", test_size, validation_size, seed)


RANDOM_SPLIT_SQL = with_ctes(
    f"""SELECT customer_id, CASE WHEN u < 0.2 THEN 'test' WHEN u < 0.2 + 0.1 THEN 'val' ELSE 'train' END AS split
FROM (SELECT customer_id, {uniform_sql(f'{SEED}:random split', 'customer_id')} AS u FROM cur)""",
    cur=CURRENT_PROFILES_SQL,
)


def stratified_split(spark: SparkSession, table_dir: str, test_fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    """Exactly round(20% of n) test rows within each clicked value."""
    df = firsts(spark, table_dir).select("impression_id", "clicked")
    return split.stratified_labels(df, "impression_id", ["clicked"], test_fraction, seed).select(
        "impression_id", "clicked", "split"
    )


STRATIFIED_SPLIT_SQL = with_ctes(
    f"""SELECT impression_id, clicked,
  CASE WHEN row_number() OVER (PARTITION BY clicked ORDER BY u, impression_id)
            <= floor(0.2 * count(*) OVER (PARTITION BY clicked) + 0.5) THEN 'test' ELSE 'train' END AS split
FROM (SELECT impression_id, clicked, {uniform_sql(f'{SEED}:stratified split', 'impression_id')} AS u FROM f)""",
    f=FIRST_DELIVERIES_SQL,
)


def rolling_retrain_schedule(spark: SparkSession, table_dir: str) -> DataFrame:
    """Daily batch sizes, 30-day full retrain days and 90-day window sizes."""
    return split.retrain_schedule(firsts(spark, table_dir), "event_ts", 90, 30)


_DAY_SQL = "CAST(event_ts AT TIME ZONE 'UTC' AS DATE)"

ROLLING_RETRAIN_SCHEDULE_SQL = with_ctes(
    """
SELECT d.day, coalesce(b.n, 0) AS batch_rows, (d.day - s.first) % 30 = 0 AS full_retrain,
  CAST((SELECT coalesce(sum(n), 0) FROM daily x WHERE x.day > d.day - 90 AND x.day <= d.day) AS BIGINT) AS window_rows
FROM (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily) d
CROSS JOIN (SELECT min(day) AS first FROM daily) s
LEFT JOIN daily b ON b.day = d.day""",
    f=FIRST_DELIVERIES_SQL,
    daily=f"SELECT {_DAY_SQL} AS day, count(*) AS n FROM f GROUP BY 1",
)


def late_impression_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per event day: impressions, those over a day late, largest delay in seconds."""
    return split.late_report(firsts(spark, table_dir))


LATE_IMPRESSION_REPORT_SQL = with_ctes(
    f"""
SELECT {_DAY_SQL} AS day, count(*) AS n,
  CAST(sum(CASE WHEN epoch_us(ingest_ts) - epoch_us(event_ts) > 86400000000 THEN 1 ELSE 0 END) AS BIGINT) AS late,
  CAST(max(floor((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000000)) AS BIGINT) AS max_delay_s
FROM f GROUP BY 1""",
    f=FIRST_DELIVERIES_SQL,
)
