"""Canonical inputs shared by many jobs.

* ``first_deliveries``: one row per impression_id, the earliest ingest_ts.
  Rows equal in (impression_id, ingest_ts) are copies, so the choice is total.
* ``current_profiles``: the latest change row per customer; deleted customers
  are left out (``live_only``).
* ``step_rows``: campaign steps with exact repeats collapsed.
* ``scored_predictions`` / ``evaluation_set``: one prediction per
  (model_version, impression_id), the latest scored_at then the largest
  prediction_id, joined to the first delivery for its label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.windows import first_per_key

IMPRESSION_COLUMNS = (
    "impression_id",
    "event_ts",
    "ingest_ts",
    "customer_id",
    "banner_id",
    "product_id",
    "customer_age",
    "customer_segment",
    "device_type",
    "banner_size",
    "position",
    "page_url",
    "clicked",
)

PROFILE_COLUMNS = (
    "customer_id",
    "updated_at",
    "age",
    "income",
    "monthly_spend",
    "is_prime_member",
    "customer_type",
    "region",
    "country",
    "product_category",
    "signup_date",
)

ACTIONS = ("NoAction", "Promo_Espresso", "Promo_Cocoa", "Promo_Lemonade", "Promo_Sparkling", "Promo_Juice")
PRODUCTS = ("espresso", "cocoa", "lemonade", "sparkling", "juice")
ELIGIBILITY_COLUMNS = tuple(f"eligibility_{a.lower()}" for a in ACTIONS)
PURCHASE_COLUMNS = tuple(f"purchased_{p}" for p in PRODUCTS)


def first_deliveries(impressions: DataFrame) -> DataFrame:
    """One row per impression_id: the first delivery (earliest ingest_ts)."""
    return first_per_key(impressions, ["impression_id"], [F.col("ingest_ts").asc()])


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """The winning change row per customer_id (latest updated_at), deletes included."""
    return first_per_key(profiles, ["customer_id"], [F.col("updated_at").desc()])


def current_profiles(profiles: DataFrame) -> DataFrame:
    """Live customers: winning row not deleted; listed profile columns."""
    return latest_profiles(profiles).where(~F.coalesce(F.col("is_deleted"), F.lit(False))).select(*PROFILE_COLUMNS)


def step_rows(steps: DataFrame) -> DataFrame:
    """Campaign steps, one row per (customer_id, step); repeats are exact copies."""
    return steps.dropDuplicates(["customer_id", "step"])


def scored_predictions(predictions: DataFrame, model_version: str | None = None) -> DataFrame:
    """Non-null scores, one per (model_version, impression_id)."""
    p = predictions.where(F.col("score").isNotNull())
    if model_version is not None:
        p = p.where(F.col("model_version") == model_version)
    return first_per_key(
        p, ["model_version", "impression_id"], [F.col("scored_at").desc(), F.col("prediction_id").desc()]
    ).select("model_version", "impression_id", "score")


def evaluation_set(predictions: DataFrame, impressions: DataFrame, model_version: str | None = None) -> DataFrame:
    """(model_version, impression_id, score, clicked, customer_id, banner_id, event_ts)."""
    firsts = first_deliveries(impressions).select("impression_id", "clicked", "customer_id", "banner_id", "event_ts")
    return scored_predictions(predictions, model_version).join(firsts, "impression_id", "inner")


FIRST_DELIVERIES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY impression_id ORDER BY ingest_ts) AS rn FROM impressions
) WHERE rn = 1
"""

CURRENT_PROFILES_SQL = """
SELECT * EXCLUDE (rn, is_deleted) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn FROM customer_profiles
) WHERE rn = 1 AND NOT coalesce(is_deleted, false)
"""

STEP_ROWS_SQL = "SELECT DISTINCT * FROM campaign_steps"

EVALUATION_SET_SQL = """
SELECT p.model_version, p.impression_id, p.score, f.clicked, f.customer_id, f.banner_id, f.event_ts
FROM (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model_version, impression_id
                                 ORDER BY scored_at DESC, prediction_id DESC) AS rn
    FROM predictions WHERE score IS NOT NULL
  ) WHERE rn = 1
) p JOIN ({firsts}) f USING (impression_id)
""".replace("{firsts}", FIRST_DELIVERIES_SQL)


def with_ctes(body: str, **ctes: str) -> str:
    """Prefix an oracle query with named CTEs."""
    if not ctes:
        return body
    parts = ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
    return f"WITH {parts}\n{body}"
