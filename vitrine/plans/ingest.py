"""Ingestion jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import run_dir
from vitrine.sources.ingest import ingest_steps
from vitrine.sources.inputs import ACTIONS, ELIGIBILITY_COLUMNS, PURCHASE_COLUMNS
from vitrine.sources.tables import table_path


def campaign_log_ingest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Validated, deduplicated campaign steps; invalid rows quarantined with a reason."""
    out = ingest_steps(spark, table_path(table_dir, "campaign_steps"), run_dir(spark, "campaign_ingest"))
    return out.select("customer_id", "step", "action", *PURCHASE_COLUMNS)


_COUNTS = list(ELIGIBILITY_COLUMNS) + list(PURCHASE_COLUMNS)

CAMPAIGN_LOG_INGEST_SQL = (
    "SELECT DISTINCT customer_id, step, action, "
    + ", ".join(PURCHASE_COLUMNS)
    + " FROM campaign_steps WHERE customer_id IS NOT NULL AND step IS NOT NULL AND "
    + " AND ".join(f"{c} IS NOT NULL" for c in _COUNTS)
    + " AND step BETWEEN 0 AND 9 AND "
    + " AND ".join(f"{c} >= 0" for c in _COUNTS)
    + " AND "
    + " AND ".join(f"{c} IN (0, 1)" for c in ELIGIBILITY_COLUMNS)
    + " AND action IS NOT NULL AND coalesce(CASE action "
    + " ".join(f"WHEN '{a}' THEN {e}" for a, e in zip(ACTIONS, ELIGIBILITY_COLUMNS))
    + " END, 0) = 1"
)
