"""Click models that are kept current: updated daily, retrained weekly, and used to choose
the size and position of each banner."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.exprs import clip, utc_day
from vitrine.functions.text import strip_blanks
from vitrine.operators import embed, factorization, split
from vitrine.plans.base import table
from vitrine.plans.learning import coded_firsts, fm_training
from vitrine.plans.splits import TEST_DAYS, VAL_DAYS
from vitrine.plans.weighting import impression_weights
from vitrine.session import checkpointed, run_dir
from vitrine.sources import store

DAILY_FIELDS = [f for f in embed.FIELDS if f != "customer_age_bucket"]
FIRST_DAYS = 8


def _since_first_day(rows: DataFrame) -> DataFrame:
    """``rows`` with their UTC ``day`` and ``_offset``, the days since the first one."""
    dated = rows.withColumn("day", utc_day("event_ts"))
    return dated.crossJoin(dated.agg(F.min("day").alias("_first_day"))).withColumn("_offset", F.datediff("day", "_first_day"))


def _weighted_by_day(rows: DataFrame) -> DataFrame:
    """``rows`` with ``weight``: P(banner) / P(banner | segment) among the rows of the same
    day, limited to [0.1, 10]."""
    rows = rows.withColumn("_stratum", F.upper(strip_blanks("customer_segment")))
    cell = rows.groupBy("day", "banner_id", "_stratum").agg(F.count("*").alias("_both"))

    def total(*by: str):
        return F.sum("_both").over(Window.partitionBy("day", *by))

    ratio = total("banner_id") / total() / (F.col("_both") / total("_stratum") + F.lit(1e-8))
    shares = cell.select(F.col("day").alias("_d"), F.col("banner_id").alias("_b"), F.col("_stratum").alias("_s"), clip(ratio, 0.1, 10.0).alias("weight"))
    same = (F.col("day") == F.col("_d")) & (F.col("banner_id") == F.col("_b")) & F.col("_stratum").eqNullSafe(F.col("_s"))
    return rows.join(shares, same).drop("_d", "_b", "_s", "_stratum")


def fm_daily_update(spark: SparkSession, table_dir: str, state_dir: str | None = None) -> DataFrame:
    """The click model's parameters after its first fit on eight days and after the update
    with each later day, one row per day, field and id.

    Each day's table is stored as ``state_dir/day=...``; a run with the ``state_dir`` of an
    earlier one continues after its last day."""
    work = state_dir or run_dir(spark, "fm_daily_update")
    rows = _since_first_day(coded_firsts(spark, table_dir, "banner_id", "customer_segment", "customer_age"))
    ages = rows.where(F.col("_offset") < FIRST_DAYS).agg(F.avg("customer_age").alias("mean"), F.stddev_pop("customer_age").alias("spread")).first()
    x = (F.col("customer_age") - F.lit(ages["mean"])) / F.lit(ages["spread"] or 1.0)
    rows = _weighted_by_day(rows.withColumn("x_customer_age", F.coalesce(x, F.lit(0.0))))
    # The first days are learned unweighted, as one batch.
    batch = F.greatest(F.col("_offset"), F.lit(FIRST_DAYS - 1)).alias("batch")
    rows = rows.withColumn("weight", F.when(F.col("_offset") < FIRST_DAYS, 1.0).otherwise(F.col("weight")))
    ready = factorization.ready_rows(rows, DAILY_FIELDS, "clicked", "weight")
    inputs = [*(f"code_{f}" for f in DAILY_FIELDS), "x_customer_age", "_label", "_weight"]
    path = os.path.join(run_dir(spark, "fm_daily_rows"), "rows")
    # In this order each task of a later pass meets few banners, so it sums few parameters.
    ready.select(*inputs, batch).repartitionByRange("batch", *inputs).write.partitionBy("batch").parquet(path)
    data = spark.read.parquet(path)

    start = rows.agg(F.min("_first_day")).first()[0]
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"code_{f}").alias("id")) for f in DAILY_FIELDS])
    met = data.select("batch", F.explode(fields).alias("c")).where("c.id <> -1").groupBy("c.field", "c.id").agg(F.min("batch").alias("batch"))
    first_met = checkpointed(met)
    batches = [r["batch"] for r in data.select("batch").distinct().orderBy("batch").collect()]
    done = {n for n in store.list_names(spark, work) if n.startswith("day=") and store.exists(spark, os.path.join(work, n, "_SUCCESS"))}
    machine, paths = None, []
    by_batch: dict[int, dict[str, list[int]]] = {}
    for r in factorization.collect_bounded(first_met, factorization.MOST_PARAMETERS, "the set of ids to learn"):
        by_batch.setdefault(r["batch"], {}).setdefault(r["field"], []).append(r["id"])
    for b in batches:
        day = (start + dt.timedelta(days=b)).isoformat()
        paths.append((day, os.path.join(work, f"day={day}")))
        if f"day={day}" in done:
            machine = None
            continue
        own = data.where(F.col("batch") == b)
        if len(paths) == 1:
            machine, curvature, _ = factorization.fit(own, factorization.first_fit(own, DAILY_FIELDS, ["customer_age"]))
        else:
            machine = machine or factorization.Machine.from_table(spark.read.parquet(paths[-2][1]), DAILY_FIELDS, ["customer_age"])
            machine, curvature, _ = factorization.fit(own, machine.with_ids(by_batch.get(b, {})), passes=3)
        machine = machine.learned(curvature)
        machine.table(spark).coalesce(1).write.mode("overwrite").parquet(paths[-1][1])
    tables = [spark.read.parquet(p).select(F.lit(day).cast("date").alias("day"), "field", "id", "w", "v") for day, p in paths]
    return reduce(DataFrame.unionByName, tables)


WINDOW_DAYS = 90
#: So many weeks' models learn in the same passes over the log.
WEEKS_AT_ONCE = 16


def weekly_retrain_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Click probability of every impression from the eighth day on, by a model of the 90 days
    before its week and by the one that was trained once."""
    labelled = split.temporal_labels(coded_firsts(spark, table_dir, "impression_id"), "event_ts", VAL_DAYS, TEST_DAYS)
    rows = factorization.ready_rows(_since_first_day(labelled), embed.FIELDS, "clicked")
    # Week n starts on day 7 (n + 1) and learns from the 90 days before that.
    rows = rows.withColumns(
        {
            "_week": F.floor(F.col("_offset") / 7).cast("int") - 1,
            "_from": F.floor(F.col("_offset") / 7).cast("int"),
            "_to": F.floor((F.col("_offset") + WINDOW_DAYS) / 7).cast("int") - 1,
            "week_start": F.expr("date_add(_first_day, cast(7 * floor(_offset / 7) as int))"),
        }
    )
    names = ["impression_id", "week_start", "split", "_week", "_from", "_to", "_label", "_weight", *(f"code_{f}" for f in embed.FIELDS)]
    data = checkpointed(rows.select(*names))
    weeks = (data.agg(F.max("_week")).first()[0] or 0) + 1
    single = fm_training(spark, table_dir)
    parts = []
    for first in range(0, weeks, WEEKS_AT_ONCE):
        n = min(WEEKS_AT_ONCE, weeks - first)
        near = data.withColumns({"_from": F.col("_from") - first, "_to": F.col("_to") - first})
        own = near.where(F.col("_week").between(first, first + n - 1)).withColumn("_model", F.col("_week") - first)
        windows = {str(m): f"{m} between _from and _to" for m in range(n)}
        known = checkpointed(factorization.tallied(near.where(f"_from < {n} and _to >= 0"), [f"code_{f}" for f in embed.FIELDS], windows))
        machine = factorization.first_fit(known, embed.FIELDS, rated=factorization.tally(0), models=n)
        machine, _, _ = factorization.fit(known, machine, learn=[factorization.tally(m) for m in windows])
        keep = ["impression_id", "week_start", "split", *(f"code_{f}" for f in embed.FIELDS)]
        parts.append(factorization.scored(own, machine, keep, "_weekly", "_model"))
    if not parts:
        parts = [data.where("false").select("*", F.lit(0.5).alias("_weekly"))]
    both = embed.score(reduce(DataFrame.unionByName, parts), single)
    return both.select("impression_id", "week_start", "split", F.col("_weekly").alias("score"), F.col("score").alias("single_score"))


PLACEMENT_FIELDS = ["banner_id", "banner_size", "position", "customer_segment"]
POSITIONS = ["bottom", "middle", "sidebar", "top"]


def _placement_codes(rows: DataFrame) -> DataFrame:
    position = F.array_position(F.array(*map(F.lit, POSITIONS)), F.lower(strip_blanks("position"))) - 1
    return rows.withColumn("code_position", F.when(position >= 0, position))


def placement_choice(spark: SparkSession, table_dir: str) -> DataFrame:
    """Click probability of every active banner for each customer segment in every
    combination of size and position, the best one marked."""
    shown = _placement_codes(embed.field_codes(impression_weights(spark, table_dir)))
    ready = factorization.ready_rows(shown, PLACEMENT_FIELDS, "clicked", "weight")
    data = checkpointed(ready.select("_label", "_weight", *(f"code_{f}" for f in PLACEMENT_FIELDS)))
    machine, _, _ = factorization.fit(data, factorization.first_fit(data, PLACEMENT_FIELDS))

    banners = table(spark, table_dir, "banners")
    sizes = [F.collect_set(c).alias(c) for c in ("banner_size", "position")]
    options = banners.agg(*sizes)  # one row: the few values of each option
    active = banners.where("retired_at is null").select("banner_id").crossJoin(options)
    for column, values in (("segment", F.array(*map(F.lit, embed.SEGMENTS))), ("banner_size", F.col("banner_size")), ("position", F.col("position"))):
        active = active.withColumn(column, F.explode(values))
    named = active.withColumns({c: F.lit(None).cast("bigint") for c in ("product_id", "customer_age")})
    named = named.withColumns({"device_type": F.lit(None).cast("string"), "customer_segment": F.col("segment")})
    coded = factorization.ready_rows(_placement_codes(embed.field_codes(named)).withColumn("_none", F.lit(0)), PLACEMENT_FIELDS, "_none")
    chances = factorization.scored(coded, machine, ["banner_id", "segment", "banner_size", "position"], "click_probability")
    order = Window.partitionBy("banner_id", "segment").orderBy(F.desc("click_probability"), "banner_size", "position")
    return chances.withColumn("best", F.row_number().over(order) == 1)
