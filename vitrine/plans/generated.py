"""Generated logs with known probabilities, for testing click models and load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.rand import uniform
from vitrine.plans.base import SEED, table

EVENTS_PER_CUSTOMER = 100
FIRST_DATE, DATES = "2025-07-01", 14
BANNERS, PRODUCTS, AGES = 100, 10, (18, 64)
BASE_RATE, EFFECT = 0.05, 0.1


def click_log_generator(spark: SparkSession, table_dir: str, seed: int = SEED) -> DataFrame:
    """A click log with 100 events per customer of the profile table, the columns drawn
    independently. A click has probability 0.05, and 0.1 more each if the customer's number
    is a multiple of 5 and if the banner is one of the first ten."""
    customers = table(spark, table_dir, "customer_profiles").select("customer_id").distinct().count()

    def drawn(name: str, first: int, count: int):
        return (F.lit(first) + F.floor(uniform(f"{seed}:click log {name}", "event_key") * count)).cast("bigint").alias(name)

    events = spark.range(EVENTS_PER_CUSTOMER * customers).withColumnRenamed("id", "event_key").select(
        "event_key",
        F.date_add(F.lit(FIRST_DATE).cast("date"), drawn("event_date", 0, DATES).cast("int")).alias("event_date"),
        drawn("customer_id", 0, customers), drawn("banner_id", 0, BANNERS), drawn("product_id", 0, PRODUCTS), drawn("customer_age", AGES[0], AGES[1] - AGES[0] + 1),
    )
    chance = BASE_RATE + EFFECT * (F.col("customer_id") % 5 == 0).cast("int") + EFFECT * (F.col("banner_id") < 10).cast("int")
    return events.withColumn("clicked", (uniform(f"{seed}:click log clicked", "event_key") < chance).cast("int"))
