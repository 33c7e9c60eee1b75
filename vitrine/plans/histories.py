"""What was known when: training rows as of the time they were shown, and reach over any
range of days from stored daily summaries."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.exprs import MICROS_PER_DAY, utc_day
from vitrine.plans.base import firsts, table
from vitrine.session import run_dir
from vitrine.sources.inputs import FIRST_DELIVERIES_SQL, with_ctes

PROFILE_AS_OF = ("age", "income", "is_prime_member", "customer_type", "region")
HISTORY_DAYS = 7
#: Parts of a busy key: the hours of the history's period. Times one period apart are in the same part.
PARTS = HISTORY_DAYS * 24
MICROS_PER_HOUR = MICROS_PER_DAY // 24
#: With more rows than this a key is busy, and shared out among tasks.
BUSY_ROWS = 100_000


def busy_values(log: DataFrame, key: str, most_rows: int = BUSY_ROWS) -> DataFrame:
    """The values of ``key`` with more than ``most_rows`` rows, few by that limit, with ``_busy``."""
    return F.broadcast(log.groupBy(key).count().where(F.col("count") > most_rows).select(key, F.lit(True).alias("_busy")))


def profile_as_of(rows: DataFrame, profiles: DataFrame, time: str, busy: DataFrame) -> DataFrame:
    """``rows``, dealt by customer and ``_part``, with the profile columns that held at ``time``; null
    without a profile or with a deleted one. Versions are turned into intervals first, so each
    row finds at most one; those of a ``busy`` customer go to all parts."""
    versions = profiles.dropDuplicates(["customer_id", "updated_at"])
    until = F.lead("updated_at").over(Window.partitionBy("customer_id").orderBy("updated_at"))
    parts = F.when(F.col("_busy"), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    spans = versions.withColumn("_until", until).where("not coalesce(is_deleted, false)").join(busy, "customer_id", "left").select(
        F.col("customer_id").alias("_customer"), F.explode(parts).alias("_in"), F.col("updated_at").alias("_since"), "_until", *PROFILE_AS_OF
    )
    same = (F.col("customer_id") == F.col("_customer")) & (F.col("_part") == F.col("_in"))
    held = (F.col(time) >= F.col("_since")) & (F.col("_until").isNull() | (F.col(time) < F.col("_until")))
    return rows.join(spans, same & held, "left").drop("_customer", "_in", "_since", "_until")


def _hour(time: Column) -> Column:
    """The number of an hour, from microseconds."""
    return F.floor(time / MICROS_PER_HOUR)


def whole_hours(log: DataFrame, key: str, busy: DataFrame) -> DataFrame:
    """For each ``busy`` key and ``_part``, the map ``_whole``: from an hour to what arrived in the whole
    hours of the period before it. One row for each part lets rows dealt by part stay in place."""

    def counted(time: str, shown: int) -> Column:
        return F.struct(_hour(F.unix_micros(time)).alias("_hour"), F.lit(shown).alias("_shown"), (shown * F.col("clicked")).alias("_clicks"))

    hours = log.join(busy, key).select(key, F.inline(F.array(counted("ingest_ts", 1), counted("event_ts", 0)))).where("_hour is not null")
    hourly = hours.groupBy(key, "_hour").agg(F.sum("_shown").alias("_shown"), F.sum("_clicks").alias("_clicks"))
    before = Window.partitionBy(key).orderBy("_hour").rangeBetween(1 - PARTS, -1)
    sums = hourly.select(key, "_hour", F.struct(*[F.sum(c).over(before).alias(c) for c in ("_shown", "_clicks")]).alias("_sums"))
    part = F.pmod("_hour", F.lit(PARTS)).cast("int").alias("_part")
    return sums.groupBy(key, part).agg(F.map_from_entries(F.collect_list(F.struct("_hour", "_sums"))).alias("_whole"))


def recent_history(rows: DataFrame, log: DataFrame, key: str, name: str, busy: DataFrame) -> DataFrame:
    """``rows`` with ``{name}_shown`` and ``{name}_clicks``: the other rows with the same ``key`` that
    arrived in the ``HISTORY_DAYS`` before the row was shown, and their clicks. ``log`` has the
    same impressions, stored.

    Each row is dealt once, whole, by its key. There it enters the history when it arrives and
    leaves it a period later, so a running sum over time is the answer. A ``busy`` key is dealt by
    key and ``_part``: the running sum then covers the two hours at the ends of the period, and
    ``whole_hours`` those between."""
    shown, arrived = F.unix_micros("event_ts"), F.unix_micros("ingest_ts")
    others = [c for c in rows.columns if c != key]

    def part(time: Column) -> Column:
        return F.when(F.col("_busy") | F.col(key).isNull(), F.pmod(_hour(time), F.lit(PARTS)).cast("int")).otherwise(0)

    def piece(time: Column, asks: bool, arrives: bool) -> Column:
        return F.struct(part(time).alias("_part"), F.lit(asks).alias("_asks"), F.lit(arrives).alias("_arrives"))

    def entry(time: Column, change: int) -> Column:
        """A row that asks for its history (change 0), enters that of others (1) or leaves it (-1)."""
        row = F.lit(None).cast(rows.select(*others).schema) if change else F.struct(*others)
        return F.struct(time.alias("_time"), F.lit(change).alias("_shown"), (change * F.col("clicked")).alias("_clicks"), row.alias("_row"))

    apart = F.array(piece(shown, True, False), piece(arrived, False, True))
    pieces = F.when(part(shown) == part(arrived), F.array(piece(shown, True, True))).otherwise(apart)
    dealt = rows.join(busy, key, "left").select(*rows.columns, F.inline(pieces)).repartition(key, "_part")
    asks = F.when(F.col("_asks"), F.array(entry(shown, 0))).otherwise(F.array())
    moves = F.array(entry(arrived, 1), entry(arrived + HISTORY_DAYS * MICROS_PER_DAY, -1))
    entries = F.concat(asks, F.when(F.col("_arrives"), moves).otherwise(F.array()))
    earlier = Window.partitionBy(key, "_part").orderBy("_time").rangeBetween(Window.unboundedPreceding, -1)
    sums = {f"_sum{c}": F.sum(c).over(earlier) for c in ("_shown", "_clicks")}
    answers = dealt.select(key, "_part", F.inline(entries)).where("_time is not null").withColumns(sums).where("_row is not null")
    found = answers.select(key, "_part", "_row.*", *sums).join(whole_hours(log, key, busy), [key, "_part"], "left")

    # A row can have arrived before it was shown, by the clocks; it is no part of its own history.
    own = ((arrived >= shown - HISTORY_DAYS * MICROS_PER_DAY) & (arrived < shown)).cast("int")

    def answer(c: str, less: Column) -> Column:
        total = F.coalesce(f"_sum{c}", F.lit(0)) + F.coalesce(F.col("_whole")[_hour(shown)][c], F.lit(0)) - less
        return F.when(F.col(key).isNotNull(), total).cast("bigint").alias(name + c)

    return found.select(*rows.columns, "_part", answer("_shown", own), answer("_clicks", own * F.col("clicked")))


def as_of_shown(log: DataFrame, profiles: DataFrame, most_rows: int = BUSY_ROWS) -> DataFrame:
    """Stored impressions, one row each, with what was known of customer and banner when they were shown."""
    banners, customers = busy_values(log, "banner_id", most_rows), busy_values(log, "customer_id", most_rows)
    rows = recent_history(log, log, "banner_id", "banner", banners).drop("_part")
    rows = profile_as_of(recent_history(rows, log, "customer_id", "customer", customers), profiles, "event_ts", customers)
    columns = ["customer_shown", "customer_clicks", "banner_shown", "banner_clicks"]
    return rows.select("impression_id", "event_ts", "customer_id", "banner_id", *PROFILE_AS_OF, *columns, "clicked")


def training_set_as_of(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each impression with the customer profile and the recent history of customer and banner
    that were known when it was shown; stored by event date."""
    work = run_dir(spark, "training_set")
    shown, path = os.path.join(work, "shown"), os.path.join(work, "rows")
    firsts(spark, table_dir).select("impression_id", "event_ts", "ingest_ts", "customer_id", "banner_id", "clicked").write.parquet(shown)
    found = as_of_shown(spark.read.parquet(shown), table(spark, table_dir, "customer_profiles"))
    found.withColumn("event_date", utc_day("event_ts")).hint("rebalance", "event_date").write.partitionBy("event_date").parquet(path)
    return spark.read.parquet(path).drop("event_date")


def _history_sql(name: str, key: str) -> str:
    return f"""
SELECT a.impression_id, count(b.impression_id) AS {name}_shown, coalesce(sum(b.clicked), 0)::BIGINT AS {name}_clicks
FROM f a LEFT JOIN f b ON a.{key} = b.{key} AND a.impression_id <> b.impression_id
  AND b.ingest_ts >= a.event_ts - INTERVAL 7 DAYS AND b.ingest_ts < a.event_ts GROUP BY a.impression_id"""


TRAINING_SET_AS_OF_SQL = with_ctes(
    """
SELECT a.impression_id, a.event_ts, a.customer_id, a.banner_id,
  CASE WHEN NOT p.is_deleted THEN p.age END AS age, CASE WHEN NOT p.is_deleted THEN p.income END AS income,
  CASE WHEN NOT p.is_deleted THEN p.is_prime_member END AS is_prime_member,
  CASE WHEN NOT p.is_deleted THEN p.customer_type END AS customer_type, CASE WHEN NOT p.is_deleted THEN p.region END AS region,
  customer_shown, customer_clicks, banner_shown, banner_clicks, a.clicked
FROM f a ASOF LEFT JOIN p ON a.customer_id = p.customer_id AND a.event_ts >= p.updated_at
JOIN hc ON hc.impression_id = a.impression_id JOIN hb ON hb.impression_id = a.impression_id""",
    f=FIRST_DELIVERIES_SQL,
    p="SELECT DISTINCT * FROM customer_profiles",
    hc=_history_sql("customer", "customer_id"),
    hb=_history_sql("banner", "banner_id"),
)


PERIODS = (1, 7, 28)
#: Sketch sizes: about 0.8% error of a distinct count, 0.5% of a quantile's rank.
REACH_BITS, AGE_ITEMS = 14, 800


def daily_reach(impressions: DataFrame, banners: DataFrame) -> DataFrame:
    """Per UTC day and banner group: ``shown``, and mergeable sketches of the customers reached
    and of their ages."""
    grouped = impressions.join(banners.select("banner_id", "banner_group"), "banner_id")
    return grouped.groupBy(utc_day("event_ts").alias("day"), "banner_group").agg(
        F.count("*").alias("shown"),
        F.hll_sketch_agg("customer_id", REACH_BITS).alias("customers"),
        F.kll_sketch_agg_bigint("customer_age", AGE_ITEMS).alias("ages"),
    )


def reach_in_periods(daily: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """For every day and each number of days up to it, what ``daily_reach`` summaries say of each
    banner group."""
    last = daily.agg(F.max("day").alias("_last"))
    lengths = F.explode(F.array(*[F.lit(p) for p in periods]))
    counted = daily.crossJoin(last).withColumn("period_days", lengths)
    final = F.least("_last", F.expr("date_add(day, period_days - 1)"))
    merged = counted.withColumn("day", F.explode(F.sequence("day", final))).groupBy("day", "period_days", "banner_group").agg(
        F.sum("shown").alias("shown"), F.hll_union_agg("customers").alias("customers"), F.kll_merge_agg_bigint("ages").alias("ages")
    )
    median = F.when(F.kll_sketch_get_n_bigint("ages") > 0, F.kll_sketch_get_quantile_bigint("ages", F.lit(0.5)))
    return merged.select("day", "period_days", "banner_group", "shown", F.hll_sketch_estimate("customers").alias("reach"), median.cast("double").alias("median_age"))


def banner_group_reach(spark: SparkSession, table_dir: str) -> DataFrame:
    """Different customers and median age that each banner group reached in the last 1, 7 and
    28 days, from summaries stored per day."""
    path = os.path.join(run_dir(spark, "daily_reach"), "summaries")
    daily_reach(firsts(spark, table_dir), table(spark, table_dir, "banners")).write.partitionBy("day").parquet(path)
    return reach_in_periods(spark.read.parquet(path))
