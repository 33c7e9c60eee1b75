"""Streaming jobs over the impression table's folder (files arrive there).

A job called again with the same ``state_dir`` goes on where it stopped; without one each
call starts anew."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.text import strip_blanks
from vitrine.plans.encoding import _fitted
from vitrine.plans.learning import CLICK_FEATURES, click_features
from vitrine.plans.weighting import impression_weights
from vitrine.session import checkpointed, run_dir
from vitrine.sources.inputs import FIRST_DELIVERIES_SQL, with_ctes
from vitrine.streaming import impressions as feed

PATTERN = "impressions.parquet"


def stream_clean_impressions(spark: SparkSession, table_dir: str, state_dir: str | None = None) -> DataFrame:
    """First deliveries cleaned as they arrive, appended to a table."""
    root = state_dir or run_dir(spark, "stream_clean")
    return feed.clean_stream(spark, table_dir, os.path.join(root, "table"), os.path.join(root, "checkpoint"), PATTERN)


STREAM_CLEAN_IMPRESSIONS_SQL = with_ctes(
    """
SELECT impression_id, event_ts, customer_id, banner_id, coalesce(customer_age, 0) AS customer_age,
  CAST(customer_age IS NULL AS INTEGER) AS customer_age_isnull,
  coalesce(lower(regexp_replace(customer_segment, '^[ \\x{00A0}]+|[ \\x{00A0}]+$', '', 'g')), 'other/unknown')
    AS customer_segment,
  coalesce(lower(regexp_replace(device_type, '^[ \\x{00A0}]+|[ \\x{00A0}]+$', '', 'g')), 'other/unknown') AS device_type,
  clicked
FROM f""",
    f=FIRST_DELIVERIES_SQL,
)


def stream_growing_encoder(spark: SparkSession, table_dir: str, state_dir: str | None = None) -> DataFrame:
    """Device types of arriving impressions encoded with a per-batch growing map,
    starting from the fitted category map."""
    state = _fitted(spark, table_dir).state
    initial = [
        (r["value"], int(r["id"]))
        for r in state.where((F.col("kind") == "category") & (F.col("col_name") == "device_type")).collect()
    ]
    root = state_dir or run_dir(spark, "stream_encoder")
    return feed.growing_encoder_stream(
        spark, table_dir, os.path.join(root, "out"), os.path.join(root, "checkpoint"), initial, "device_type", PATTERN
    )


def stream_daily_partial_fit(spark: SparkSession, table_dir: str, state_dir: str | None = None) -> DataFrame:
    """Logistic click model updated once per arrival day of the streamed impressions."""
    def with_features(rows: DataFrame) -> DataFrame:
        return click_features(rows).withColumn("weight_segment", F.upper(strip_blanks("customer_segment")))

    # A weight belongs to a banner and a segment: a small table, worked out once for all batches.
    shown = with_features(impression_weights(spark, table_dir))
    weights = checkpointed(shown.groupBy("banner_id", "weight_segment").agg(F.first("weight").alias("weight")))
    work = state_dir or run_dir(spark, "stream_partial_fit")
    return feed.partial_fit_stream(spark, table_dir, work, weights, with_features, CLICK_FEATURES, "clicked", PATTERN)
