"""Candidate generation, eligibility and top-N recommendation jobs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.rand import uniform_sql
from vitrine.operators import embed, rank
from vitrine.plans.base import SCORED_VERSION, SEED, firsts, live_profiles, table
from vitrine.plans.embeddings import PARAMETER_ROWS_SQL, params
from vitrine.session import run_dir
from vitrine.sources import inputs
from vitrine.sources.inputs import CURRENT_PROFILES_SQL, FIRST_DELIVERIES_SQL, with_ctes
from vitrine.sources.tables import collect_bounded

TOP_N = 5
EPSILON = 0.05
ALPHA = 0.1
EXPLOIT_REASON = "FactorizationMachine_v1"
EXPLORE_REASON = "exploration_random"


def eligible_pairs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct (customer_id, banner_id) of live customers and active catalog banners,
    with the banner's group and product."""
    live = live_profiles(spark, table_dir).select("customer_id")
    active = table(spark, table_dir, "banners").where(F.col("retired_at").isNull()).select(
        "banner_id", "banner_group", "product_id"
    )
    pairs = table(spark, table_dir, "banner_eligibility").select("customer_id", "banner_id").distinct()
    return pairs.join(live, "customer_id", "left_semi").join(active, "banner_id")


MAX_SIZE_OPTIONS = 10_000


def size_options(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every combination of the manipulable banner columns (here: banner_size)."""
    return table(spark, table_dir, "banners").select("banner_size").distinct()


def with_size_options(df: DataFrame, spark: SparkSession, table_dir: str) -> DataFrame:
    """``df`` repeated once per size option, as a ``banner_size`` column.

    The options are the catalog's distinct sizes, collected with a size check
    and exploded on every row: a per-row generator, no join."""
    sizes = [r[0] for r in collect_bounded(size_options(spark, table_dir), MAX_SIZE_OPTIONS, "banner size options")]
    options = F.array(*[F.lit(v).cast("string") for v in sizes]) if sizes else F.array().cast("array<string>")
    return df.select("*", F.explode(options).alias("banner_size"))


def candidate_expansion(spark: SparkSession, table_dir: str) -> DataFrame:
    """All (customer, eligible active banner, size option) candidates."""
    return with_size_options(eligible_pairs(spark, table_dir), spark, table_dir).select(
        "customer_id", "banner_id", "banner_size", "banner_group", "product_id"
    )


PAIRS_SQL = with_ctes(
    """
SELECT DISTINCT e.customer_id, e.banner_id, b.banner_group, b.product_id
FROM banner_eligibility e JOIN banners b ON b.banner_id = e.banner_id AND b.retired_at IS NULL
WHERE e.customer_id IN (SELECT customer_id FROM cur)""",
    cur=CURRENT_PROFILES_SQL,
)

CANDIDATE_EXPANSION_SQL = with_ctes(
    """SELECT p.customer_id, p.banner_id, o.banner_size, p.banner_group, p.product_id
FROM pairs p CROSS JOIN (SELECT DISTINCT banner_size FROM banners) o""",
    pairs=PAIRS_SQL,
)


def eligible_impressions(spark: SparkSession, table_dir: str) -> DataFrame:
    """First deliveries whose banner was granted to the customer at or before showing."""
    grants = table(spark, table_dir, "banner_eligibility").groupBy("customer_id", "banner_id").agg(
        F.min("granted_at").alias("_first_grant")
    )
    f = firsts(spark, table_dir).select("impression_id", "customer_id", "banner_id", "event_ts", "clicked")
    kept = f.join(grants, ["customer_id", "banner_id"], "inner").where(F.col("_first_grant") <= F.col("event_ts"))
    return kept.select("impression_id", "customer_id", "banner_id", "event_ts", "clicked")


ELIGIBLE_IMPRESSIONS_SQL = with_ctes(
    """SELECT impression_id, customer_id, banner_id, event_ts, clicked FROM f
WHERE EXISTS (SELECT 1 FROM banner_eligibility e WHERE e.customer_id = f.customer_id AND e.banner_id = f.banner_id
              AND e.granted_at <= f.event_ts)""",
    f=FIRST_DELIVERIES_SQL,
)


def scored_pairs(spark: SparkSession, table_dir: str, how: str = "max") -> DataFrame:
    """(customer_id, banner_id, score) from the logged scores of the ranking model,
    aggregated per pair (max or mean)."""
    s = inputs.scored_predictions(table(spark, table_dir, "predictions"), SCORED_VERSION)
    f = firsts(spark, table_dir).select("impression_id", "customer_id", "banner_id")
    agg = F.max("score") if how == "max" else F.avg("score")
    return s.join(f, "impression_id").groupBy("customer_id", "banner_id").agg(agg.alias("score"))


SCORED_SQL = with_ctes(
    f"""SELECT f.customer_id, f.banner_id, p.score FROM (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_version, impression_id
                                               ORDER BY scored_at DESC, prediction_id DESC) AS rn
                 FROM predictions WHERE score IS NOT NULL AND model_version = '{SCORED_VERSION}') WHERE rn = 1) p
JOIN f USING (impression_id)""",
    f=FIRST_DELIVERIES_SQL,
)


def top_n_banners_by_score(spark: SparkSession, table_dir: str, n: int = TOP_N) -> DataFrame:
    """Top five banners per customer by best logged score (ties: smaller banner_id)."""
    pairs = scored_pairs(spark, table_dir, "max")
    return rank.top_n(pairs, "customer_id", [F.col("score").desc(), F.col("banner_id").asc()], n).select(
        "customer_id", "rank", "banner_id", "score"
    )


TOP_N_BANNERS_BY_SCORE_SQL = with_ctes(
    """SELECT customer_id, rank, banner_id, score FROM (
  SELECT customer_id, banner_id, score,
    CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, banner_id) AS INTEGER) AS rank
  FROM (SELECT customer_id, banner_id, max(score) AS score FROM sc GROUP BY 1, 2)) WHERE rank <= 5""",
    sc=SCORED_SQL,
)


def explore_or_exploit_top_n(spark: SparkSession, table_dir: str, n: int = TOP_N, epsilon: float = EPSILON, seed: int = SEED) -> DataFrame:
    """Top-N by score, or with probability epsilon per customer N random candidates."""
    pairs = scored_pairs(spark, table_dir, "max")
    out = rank.explore_or_exploit(pairs, "customer_id", "banner_id", "score", n, epsilon, seed, EXPLOIT_REASON, EXPLORE_REASON)
    return out.select("customer_id", "rank", "banner_id", "score", "reason")


def _explore_sql(source: str, item_order: str) -> str:
    explore = uniform_sql(f"{SEED}:explore", "customer_id")
    draw = uniform_sql(f"{SEED}:draw", "customer_id", "banner_id")
    return f"""SELECT *, CASE WHEN ex THEN 'exploration_random' ELSE 'FactorizationMachine_v1' END AS reason FROM (
  SELECT *, CAST(CASE WHEN ex THEN row_number() OVER (PARTITION BY customer_id ORDER BY dr, banner_id)
                      ELSE row_number() OVER (PARTITION BY customer_id ORDER BY {item_order}) END AS INTEGER) AS rank
  FROM (SELECT *, {explore} < {EPSILON} AS ex, {draw} AS dr FROM {source})) WHERE rank <= 5"""


EXPLORE_OR_EXPLOIT_TOP_N_SQL = with_ctes(
    "SELECT customer_id, rank, banner_id, score, reason FROM (" + _explore_sql("pairs", "score DESC, banner_id") + ")",
    sc=SCORED_SQL,
    pairs="SELECT customer_id, banner_id, max(score) AS score FROM sc GROUP BY 1, 2",
)


def best_banner_per_group(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per customer and banner group, the catalog banner with the highest mean score."""
    pairs = scored_pairs(spark, table_dir, "mean")
    banners = table(spark, table_dir, "banners").select("banner_id", "banner_group")
    best = rank.best_per_group(
        pairs.join(banners, "banner_id"), ["customer_id", "banner_group"], [F.col("score").desc(), F.col("banner_id").asc()]
    )
    return best.select("customer_id", "banner_group", "banner_id", "score")


BEST_BANNER_PER_GROUP_SQL = with_ctes(
    """SELECT customer_id, banner_group, banner_id, score FROM (
  SELECT p.*, b.banner_group, row_number() OVER (PARTITION BY p.customer_id, b.banner_group
                                                 ORDER BY p.score DESC, p.banner_id) AS rn
  FROM (SELECT customer_id, banner_id, avg(score) AS score FROM sc GROUP BY 1, 2) p
  JOIN banners b USING (banner_id)) WHERE rn = 1""",
    sc=SCORED_SQL,
)


def full_eligible_ranking(spark: SparkSession, table_dir: str, alpha: float = ALPHA, seed: int = SEED) -> DataFrame:
    """Each customer's whole eligible banner list by mean score (nulls last), or a
    seeded random permutation with probability alpha."""
    eligible = table(spark, table_dir, "banner_eligibility").select("customer_id", "banner_id").distinct()
    scored = scored_pairs(spark, table_dir, "mean")
    cand = eligible.join(scored, ["customer_id", "banner_id"], "left")
    return rank.ordered_lists(cand, "customer_id", "banner_id", "score", alpha, seed, "banner_ids")


FULL_ELIGIBLE_RANKING_SQL = with_ctes(
    f"""
SELECT customer_id,
  CASE WHEN sh THEN list(banner_id ORDER BY {uniform_sql(f'{SEED}:perm', 'customer_id', 'banner_id')}, banner_id)
       ELSE list(banner_id ORDER BY score DESC NULLS LAST, banner_id) END AS banner_ids,
  sh AS shuffled
FROM (SELECT e.customer_id, e.banner_id, s.score, {uniform_sql(f'{SEED}:shuffle', 'e.customer_id')} < {ALPHA} AS sh
      FROM (SELECT DISTINCT customer_id, banner_id FROM banner_eligibility) e
      LEFT JOIN (SELECT customer_id, banner_id, avg(score) AS score FROM sc GROUP BY 1, 2) s
      USING (customer_id, banner_id))
GROUP BY customer_id, sh""",
    sc=SCORED_SQL,
)


def banner_score_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """FM score of every (active banner, size option, age bucket) combination and,
    per (banner, age bucket), the best size (ties: smaller size string).

    The score of a candidate depends on the customer only through the age
    bucket, so scoring this catalog-sized table replaces scoring every
    (customer, banner, size) candidate."""
    active = table(spark, table_dir, "banners").where(F.col("retired_at").isNull()).select(
        "banner_id", "banner_group", "product_id"
    )
    # Age buckets 0..9 and null (age unknown).
    buckets = F.array(F.lit(None).cast("long"), *[F.lit(b).cast("long") for b in range(10)])
    grid = with_size_options(active, spark, table_dir).select("*", F.explode(buckets).alias("age_bucket"))
    coded = grid.select(
        "*",
        F.col("banner_id").cast("long").alias("code_banner_id"),
        F.col("product_id").cast("long").alias("code_product_id"),
        F.col("age_bucket").cast("long").alias("code_customer_age_bucket"),
        embed._code(F.col("banner_size"), embed.BANNER_SIZES).alias("code_banner_size"),
    )
    fields = ["banner_id", "product_id", "customer_age_bucket", "banner_size"]
    scored = embed.score(coded, params(spark, table_dir), fields).select(
        "banner_id", "banner_group", "banner_size", "age_bucket", "score"
    )
    return rank.best_per_group(
        scored, ["banner_id", "age_bucket"], [F.col("score").desc(), F.col("banner_size").asc()]
    )


def recommendations(spark: SparkSession, table_dir: str, n: int = TOP_N, epsilon: float = EPSILON, seed: int = SEED) -> DataFrame:
    """Top-N banners per live customer, best version per banner group, with exploration."""
    ages = live_profiles(spark, table_dir).select("customer_id", embed.age_bucket("age").alias("age_bucket"))
    pairs = eligible_pairs(spark, table_dir).select("customer_id", "banner_id").join(ages, "customer_id")
    # Catalog-sized: active banners x 11 age buckets, one best size each.
    best_sizes = banner_score_table(spark, table_dir)
    cand = pairs.join(best_sizes, [pairs["banner_id"] == best_sizes["banner_id"], pairs["age_bucket"].eqNullSafe(best_sizes["age_bucket"])])
    cand = cand.select(pairs["customer_id"], pairs["banner_id"], "banner_group", "banner_size", "score")
    per_group = rank.best_per_group(cand, ["customer_id", "banner_group"], [F.col("score").desc(), F.col("banner_id").asc()])
    out = rank.explore_or_exploit(per_group, "customer_id", "banner_id", "score", n, epsilon, seed, EXPLOIT_REASON, EXPLORE_REASON)
    return out.select("customer_id", "rank", "banner_id", "banner_group", "banner_size", "score", "reason")


def ranked_recommendations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Recommendations written as a table for today's run date, returned as stored."""
    path = os.path.join(run_dir(spark, "recommendations"), "recommendations")
    run_date = dt.datetime.now(dt.timezone.utc).date().isoformat()
    recommendations(spark, table_dir).withColumn("run_date", F.lit(run_date)).write.mode("overwrite").partitionBy(
        "run_date"
    ).parquet(path)
    return spark.read.parquet(path).select("customer_id", "rank", "banner_id", "banner_group", "banner_size", "score", "reason")


def _rec_logit_sql() -> str:
    fields = ["banner_id", "product_id", "customer_age_bucket", "banner_size"]
    lin = " + ".join(f"coalesce(p_{f}.w, 0)" for f in fields)
    sv = " + ".join(f"coalesce(p_{f}.v[k], 0)" for f in fields)
    sq = " + ".join(f"coalesce(p_{f}.v[k] * p_{f}.v[k], 0)" for f in fields)
    return f"coalesce(bb.bias, 0) + {lin} + 0.5 * list_sum(list_transform(range(1, 9), lambda k: pow({sv}, 2) - ({sq})))"


RANKED_RECOMMENDATIONS_SQL = with_ctes(
    "SELECT customer_id, rank, banner_id, banner_group, banner_size, score, reason FROM ("
    + _explore_sql("best", "score DESC, banner_id")
    + ")",
    cur=CURRENT_PROFILES_SQL,
    pairs=PAIRS_SQL,
    p=PARAMETER_ROWS_SQL,
    cand=f"""
SELECT c.customer_id, c.banner_id, c.banner_group, o.banner_size,
  1.0 / (1.0 + exp(-({_rec_logit_sql()}))) AS score
FROM (SELECT pr.*, CASE WHEN cu.age >= 0 THEN least(9, floor(cu.age / 10)) END AS age_bucket
      FROM pairs pr JOIN cur cu USING (customer_id)) c
CROSS JOIN (SELECT DISTINCT banner_size FROM banners) o
LEFT JOIN p p_banner_id ON p_banner_id.field = 'banner_id' AND p_banner_id.id = c.banner_id
LEFT JOIN p p_product_id ON p_product_id.field = 'product_id' AND p_product_id.id = c.product_id
LEFT JOIN p p_customer_age_bucket ON p_customer_age_bucket.field = 'customer_age_bucket'
  AND p_customer_age_bucket.id = c.age_bucket
LEFT JOIN p p_banner_size ON p_banner_size.field = 'banner_size' AND p_banner_size.id = CASE o.banner_size """
    + " ".join(f"WHEN '{s}' THEN {i}" for i, s in enumerate(embed.BANNER_SIZES))
    + """ END
CROSS JOIN (SELECT w AS bias FROM p WHERE field = 'bias' LIMIT 1) bb""",
    best="""
SELECT customer_id, banner_id, banner_group, banner_size, score FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, banner_group ORDER BY score DESC, banner_id, banner_size) AS rn
  FROM cand) WHERE rn = 1""",
)
