"""Campaign-log ingestion: schema check on read, quarantine of invalid rows
with a reason, repeats collapsed, step table written."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.sources.export import check_schema
from vitrine.sources.inputs import ACTIONS, ELIGIBILITY_COLUMNS, PURCHASE_COLUMNS

STEP_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.LongType()), T.StructField("step", T.IntegerType()), T.StructField("action", T.StringType())]
    + [T.StructField(c, T.IntegerType()) for c in ELIGIBILITY_COLUMNS]
    + [T.StructField(c, T.IntegerType()) for c in PURCHASE_COLUMNS]
)


def invalid_reason(max_step: int = 9) -> Column:
    """First failed rule of a step row, null when the row is valid."""
    counts = list(ELIGIBILITY_COLUMNS) + list(PURCHASE_COLUMNS)
    eligible = None
    for a, e in zip(ACTIONS, ELIGIBILITY_COLUMNS):
        cond = F.col("action") == F.lit(a)
        eligible = F.when(cond, F.col(e)) if eligible is None else eligible.when(cond, F.col(e))
    eligible = eligible.otherwise(F.lit(None))
    missing = F.col("customer_id").isNull() | F.col("step").isNull()
    for c in counts:
        missing = missing | F.col(c).isNull()
    return (
        F.when(missing, "missing_value")
        .when((F.col("step") < 0) | (F.col("step") > max_step), "step_out_of_range")
        .when(F.greatest(*[F.col(c) < 0 for c in counts]), "negative_count")
        .when(F.greatest(*[~F.col(c).isin(0, 1) for c in ELIGIBILITY_COLUMNS]), "eligibility_not_binary")
        .when(F.col("action").isNull(), "missing_action")
        .when(F.coalesce(eligible, F.lit(0)) != 1, "action_not_eligible")
    )


def ingest_steps(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Check the stored schema, split valid and invalid rows, write the quarantine
    (with ``reason``) and the deduplicated step table; return the step table."""
    check_schema(spark, source, STEP_SCHEMA)
    raw = spark.read.schema(STEP_SCHEMA).parquet(source).withColumn("reason", invalid_reason())
    raw.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    valid = raw.where(F.col("reason").isNull()).drop("reason").dropDuplicates(["customer_id", "step"])
    valid.write.mode("overwrite").parquet(os.path.join(out_dir, "steps"))
    return spark.read.parquet(os.path.join(out_dir, "steps"))
