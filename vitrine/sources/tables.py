"""Reading the shop's tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "impressions",
    "customer_profiles",
    "banners",
    "banner_eligibility",
    "campaign_steps",
    "hierarchy_edges",
    "hierarchy_values",
    "scorecard_weights",
    "fm_parameters",
    "predictions",
)


def table_path(table_dir: str, name: str) -> str:
    return os.path.join(table_dir, f"{name}.parquet")


def read_table(spark: SparkSession, table_dir: str, name: str, schema=None) -> DataFrame:
    """Read table ``name`` from ``table_dir`` (a file or folder ``name.parquet``)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(table_dir, name))


def collect_bounded(df: DataFrame, limit: int, what: str) -> list:
    """Collect a dimension table to the driver only if it has at most ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it cannot be used as driver-side configuration")
    return rows
