"""Loaders of the canonical inputs used by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.sources import inputs
from vitrine.sources.tables import read_table

FIT_CUTOFF = "2026-03-15 00:00:00"
SCORED_VERSION = "fm_2026_03"
SEED = 42


def cutoff_ts():
    """The fit/transform boundary instant (2026-03-15 00:00 UTC) as a literal."""
    import datetime as dt

    from pyspark.sql import functions as F

    return F.lit(dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc))


def table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_dir, name)


def firsts(spark: SparkSession, table_dir: str) -> DataFrame:
    return inputs.first_deliveries(table(spark, table_dir, "impressions"))


def live_profiles(spark: SparkSession, table_dir: str) -> DataFrame:
    return inputs.current_profiles(table(spark, table_dir, "customer_profiles"))


def steps(spark: SparkSession, table_dir: str) -> DataFrame:
    return inputs.step_rows(table(spark, table_dir, "campaign_steps"))


def evaluation(spark: SparkSession, table_dir: str, model_version: str | None = None) -> DataFrame:
    return inputs.evaluation_set(
        table(spark, table_dir, "predictions"), table(spark, table_dir, "impressions"), model_version
    )


CUTOFF_SQL = "TIMESTAMPTZ '2026-03-15 00:00:00+00'"
