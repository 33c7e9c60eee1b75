"""Propensity and weighting jobs over the campaign log and the impression log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.exprs import clip
from vitrine.functions.text import STRIP_SQL, canonical_level, strip_blanks
from vitrine.operators import weights
from vitrine.operators.features import CUSTOMER_TYPES
from vitrine.plans.base import firsts, live_profiles, steps
from vitrine.session import checkpointed
from vitrine.sources.inputs import (
    ACTIONS,
    CURRENT_PROFILES_SQL,
    ELIGIBILITY_COLUMNS,
    FIRST_DELIVERIES_SQL,
    STEP_ROWS_SQL,
    with_ctes,
)

UNKNOWN = "Other/Unknown"


def stratified_steps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Step rows with ``stratum``: the current customer type (cleaned), else Other/Unknown."""
    types = live_profiles(spark, table_dir).select(
        "customer_id", canonical_level("customer_type", CUSTOMER_TYPES).alias("_type")
    )
    s = steps(spark, table_dir).join(types, "customer_id", "left")
    return s.withColumn("stratum", F.coalesce(F.col("_type"), F.lit(UNKNOWN))).drop("_type")


def empirical_propensity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Share of each action within each customer-type stratum."""
    return weights.stratum_shares(stratified_steps(spark, table_dir), "stratum", "action")


_TYPE_SQL = (
    "coalesce(CASE lower(" + STRIP_SQL.format(c="c.customer_type") + ") "
    + " ".join(f"WHEN '{t.lower()}' THEN '{t}'" for t in CUSTOMER_TYPES)
    + " END, 'Other/Unknown')"
)

STEP_STRATA_SQL = with_ctes(
    f"SELECT s.*, {_TYPE_SQL} AS stratum FROM s LEFT JOIN cur c USING (customer_id)",
    s=STEP_ROWS_SQL,
    cur=CURRENT_PROFILES_SQL,
)

EMPIRICAL_PROPENSITY_SQL = with_ctes(
    """
SELECT stratum, action, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY stratum) AS propensity
FROM st GROUP BY stratum, action""",
    st=STEP_STRATA_SQL,
)


def _renormalised(spark: SparkSession, table_dir: str) -> DataFrame:
    st = stratified_steps(spark, table_dir)
    shares = weights.stratum_shares(st, "stratum", "action")
    # One row per stratum; strata are the three types plus Other/Unknown.
    wide = F.broadcast(weights.wide_propensities(shares, "stratum", "action", ACTIONS))
    rows = st.join(wide, "stratum", "left").fillna(0.0, subset=[f"_p{i}" for i in range(len(ACTIONS))])
    return weights.renormalised_long(rows, ["customer_id", "step"], ACTIONS, ELIGIBILITY_COLUMNS)


def eligibility_renormalised_propensity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per step row and action: stratum propensity restricted to eligible actions, renormalised."""
    return _renormalised(spark, table_dir)


_P_SQL = with_ctes(
    """
SELECT st.customer_id, st.step, a.action,
  coalesce(ep.propensity, 0.0) * CASE a.action """
    + " ".join(f"WHEN '{a}' THEN st.{e}" for a, e in zip(ACTIONS, ELIGIBILITY_COLUMNS))
    + """ END AS pe
FROM st CROSS JOIN (SELECT * FROM (VALUES """
    + ", ".join(f"('{a}')" for a in ACTIONS)
    + """) v(action)) a
LEFT JOIN ep ON ep.stratum = st.stratum AND ep.action = a.action""",
    st=STEP_STRATA_SQL,
    ep=EMPIRICAL_PROPENSITY_SQL,
)

ELIGIBILITY_RENORMALISED_PROPENSITY_SQL = with_ctes(
    """
SELECT customer_id, step, action,
  CASE WHEN sum(pe) OVER (PARTITION BY customer_id, step) > 0 THEN pe / sum(pe) OVER (PARTITION BY customer_id, step)
       END AS p_adjusted
FROM pe""",
    pe=_P_SQL,
)


def truncated_ipw_matrix(spark: SparkSession, table_dir: str, lower: float = 0.01, upper: float = 0.85) -> DataFrame:
    """1 / limit(p_adjusted / m(a), 1e-6, 1e6) for observed actions, clipped at
    per-action quantiles."""
    st = steps(spark, table_dir)
    n = st.agg(F.count("*").alias("_n"))
    m = st.groupBy("action").agg(F.count("*").alias("_c")).crossJoin(n).select(
        "action", (F.col("_c") / F.col("_n")).alias("_m")
    )
    p = _renormalised(spark, table_dir).join(m, "action", "inner")
    raw = F.when(F.col("p_adjusted").isNull(), F.lit(None).cast("double")).otherwise(
        F.lit(1.0) / F.greatest(F.lit(1e-6), F.least(F.lit(1e6), F.col("p_adjusted") / F.col("_m")))
    )
    raw_df = checkpointed(p.select("customer_id", "step", "action", raw.alias("raw")))
    return weights.clip_to_quantiles(raw_df, "raw", "weight", lower, upper, ["action"]).select(
        "customer_id", "step", "action", "weight"
    )


TRUNCATED_IPW_MATRIX_SQL = with_ctes(
    """
SELECT r.customer_id, r.step, r.action,
  CASE WHEN r.raw IS NULL THEN NULL ELSE greatest(q.lo, least(q.hi, r.raw)) END AS weight
FROM raw r JOIN q USING (action)""",
    rp=ELIGIBILITY_RENORMALISED_PROPENSITY_SQL,
    m="SELECT action, count(*) / (SELECT count(*) FROM (" + STEP_ROWS_SQL + ")) AS m FROM (" + STEP_ROWS_SQL + ") GROUP BY action",
    raw="""SELECT rp.customer_id, rp.step, rp.action,
  CASE WHEN rp.p_adjusted IS NULL THEN NULL ELSE 1.0 / greatest(1e-6, least(1e6, rp.p_adjusted / m.m)) END AS raw
FROM rp JOIN m USING (action)""",
    q="SELECT action, quantile_cont(raw, 0.01) AS lo, quantile_cont(raw, 0.85) AS hi FROM raw GROUP BY action",
)


def observed_weights(spark: SparkSession, table_dir: str, lower: float = 0.01, upper: float = 0.85) -> DataFrame:
    """(customer_id, step, action, weight): m / p of the taken action, clipped."""
    st = steps(spark, table_dir)
    n = st.agg(F.count("*").alias("_n"))
    m = st.groupBy("action").agg(F.count("*").alias("_c")).crossJoin(n).select(
        "action", (F.col("_c") / F.col("_n")).alias("_m")
    )
    own = _renormalised(spark, table_dir).select("customer_id", "step", F.col("action").alias("_a"), "p_adjusted")
    rows = st.select("customer_id", "step", "action").join(m, "action", "left")
    rows = rows.join(
        own, (rows["customer_id"] == own["customer_id"]) & (rows["step"] == own["step"]) & (rows["action"] == own["_a"]), "left"
    ).select(rows["customer_id"], rows["step"], rows["action"], "_m", "p_adjusted")
    raw = F.when(F.col("p_adjusted").isNull() | (F.col("p_adjusted") == 0), F.lit(1e6)).otherwise(
        F.col("_m") / F.col("p_adjusted")
    )
    raw_df = checkpointed(rows.select("customer_id", "step", "action", raw.alias("raw")))
    return weights.clip_to_quantiles(raw_df, "raw", "weight", lower, upper).select("customer_id", "step", "action", "weight")


def truncated_ipw_observed(spark: SparkSession, table_dir: str) -> DataFrame:
    """Truncated inverse propensity weight of the action taken in each step row."""
    return observed_weights(spark, table_dir)


TRUNCATED_IPW_OBSERVED_SQL = with_ctes(
    """
SELECT customer_id, step, action, greatest(q.lo, least(q.hi, raw)) AS weight FROM raw CROSS JOIN q""",
    s=STEP_ROWS_SQL,
    rp=ELIGIBILITY_RENORMALISED_PROPENSITY_SQL,
    m="SELECT action, count(*) / (SELECT count(*) FROM s) AS m FROM s GROUP BY action",
    raw="""SELECT s.customer_id, s.step, s.action,
  CASE WHEN rp.p_adjusted IS NULL OR rp.p_adjusted = 0 THEN 1e6 ELSE m.m / rp.p_adjusted END AS raw
FROM s LEFT JOIN m USING (action) LEFT JOIN rp ON rp.customer_id = s.customer_id AND rp.step = s.step
  AND rp.action = s.action""",
    q="SELECT quantile_cont(raw, 0.01) AS lo, quantile_cont(raw, 0.85) AS hi FROM raw",
)


def impression_weights(spark: SparkSession, table_dir: str) -> DataFrame:
    """First deliveries with the stabilised weight of their banner given segment."""
    f = firsts(spark, table_dir).withColumn("_stratum", F.upper(strip_blanks("customer_segment")))
    return weights.stabilized_weights(f, "banner_id", "_stratum").drop("_stratum")


def stabilized_ipw(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stabilised IPW per impression for the shown banner given customer segment."""
    return impression_weights(spark, table_dir).select("impression_id", "banner_id", "weight")


STABILIZED_IPW_SQL = with_ctes(
    """
SELECT f.impression_id, f.banner_id,
  greatest(0.1, least(10.0, (a.n / t.n) / ((c.n / s.n) + 1e-8))) AS weight
FROM f
JOIN (SELECT banner_id, count(*) AS n FROM f GROUP BY 1) a USING (banner_id)
JOIN (SELECT banner_id, st, count(*) AS n FROM f GROUP BY 1, 2) c ON c.banner_id = f.banner_id AND c.st IS NOT DISTINCT FROM f.st
JOIN (SELECT st, count(*) AS n FROM f GROUP BY 1) s ON s.st IS NOT DISTINCT FROM f.st
CROSS JOIN (SELECT count(*) AS n FROM f) t""",
    f0=FIRST_DELIVERIES_SQL,
    f="SELECT *, upper(" + STRIP_SQL.format(c="customer_segment") + ") AS st FROM f0",
)


def banner_ctr_by_position(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw and stabilised-weight click rate per banner, size and page position as shown;
    a null position is a group of its own."""
    places = {c: F.lower(strip_blanks(c)) for c in ("banner_size", "position")}
    return impression_weights(spark, table_dir).withColumns(places).groupBy("banner_id", *places).agg(
        F.count("*").alias("n"),
        F.sum("clicked").cast("long").alias("clicks"),
        (F.sum("clicked") / F.count("*")).alias("ctr"),
        (F.sum(F.col("weight") * F.col("clicked")) / F.sum("weight")).alias("weighted_ctr"),
    )


BANNER_CTR_BY_POSITION_SQL = with_ctes(
    """
SELECT w.banner_id, lower(""" + STRIP_SQL.format(c="f.banner_size") + """) AS banner_size,
  lower(""" + STRIP_SQL.format(c="f.position") + """) AS position,
  count(*) AS n, CAST(sum(f.clicked) AS BIGINT) AS clicks, sum(f.clicked) / count(*) AS ctr,
  sum(w.weight * f.clicked) / sum(w.weight) AS weighted_ctr
FROM w JOIN f USING (impression_id) GROUP BY ALL""",
    w=STABILIZED_IPW_SQL,
    f=FIRST_DELIVERIES_SQL,
)


def quantile_clip_income(spark: SparkSession, table_dir: str) -> DataFrame:
    """Income limited to its exact 1st and 99th percentiles."""
    df = live_profiles(spark, table_dir).select("customer_id", "income")
    return weights.clip_to_quantiles(df, "income", "income_clipped", 0.01, 0.99)


QUANTILE_CLIP_INCOME_SQL = with_ctes(
    """
SELECT customer_id, income, CASE WHEN income IS NULL THEN NULL ELSE greatest(q.lo, least(q.hi, income)) END
  AS income_clipped
FROM cur CROSS JOIN (SELECT quantile_cont(income, 0.01) AS lo, quantile_cont(income, 0.99) AS hi FROM cur) q""",
    cur=CURRENT_PROFILES_SQL,
)


def approx_quantile_clip_weights(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stabilised weights clipped at approximate 0.01 / 0.85 quantiles."""
    w = stabilized_ipw(spark, table_dir).select("impression_id", "weight")
    return weights.approx_clip(w, "weight", "weight_clipped", 0.01, 0.85, accuracy=10000)


def ipw_weighted_ctr(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw and stabilised-weight click rate per banner."""
    w = impression_weights(spark, table_dir)
    return w.groupBy("banner_id").agg(
        F.count("*").alias("n"),
        F.sum("clicked").cast("long").alias("clicks"),
        (F.sum("clicked") / F.count("*")).alias("ctr"),
        (F.sum(F.col("weight") * F.col("clicked")) / F.sum("weight")).alias("weighted_ctr"),
    )


IPW_WEIGHTED_CTR_SQL = with_ctes(
    """
SELECT w.banner_id, count(*) AS n, CAST(sum(f.clicked) AS BIGINT) AS clicks, sum(f.clicked) / count(*) AS ctr,
  sum(w.weight * f.clicked) / sum(w.weight) AS weighted_ctr
FROM w JOIN f USING (impression_id) GROUP BY w.banner_id""",
    w=STABILIZED_IPW_SQL,
    f=FIRST_DELIVERIES_SQL,
)
