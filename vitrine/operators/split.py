"""Train/validation/test splits and time-based reports.

* ``temporal_labels``: counted back from the latest event.
* ``random_labels``: a seeded uniform of the key, so labels never depend on
  partitioning or row order.
* ``stratified_labels``: an exact share per stratum without sorting a stratum
  in one task. Rows are spread over many fine buckets of their seeded uniform;
  bucket counts (a small table) locate the one bucket where the wanted count
  is reached, and only that bucket's rows are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.exprs import MICROS_PER_DAY, utc_day
from vitrine.functions.rand import uniform


def temporal_labels(df: DataFrame, ts_col: str, val_days: int, test_days: int | None = None) -> DataFrame:
    """Add ``split``: train before train_end, val in [train_end, val_end), test from
    val_end on. Without test days, val_end is the latest time and rows at exactly
    that time get no split (they are left out)."""
    end = df.agg(F.max(ts_col).alias("_end"))
    test_span = F.expr(f"INTERVAL {int(test_days)} DAYS") if test_days else None
    val_end = (F.col("_end") - test_span) if test_span is not None else F.col("_end")
    train_end = val_end - F.expr(f"INTERVAL {int(val_days)} DAYS")
    ts = F.col(ts_col)
    label = F.when(ts < train_end, "train").when(ts < val_end, "val")
    if test_days:
        label = label.otherwise("test")
    out = df.crossJoin(end).withColumn("split", label).drop("_end")
    return out.where(F.col("split").isNotNull())


def check_sizes(test_size: float, validation_size: float) -> None:
    for name, v in (("test_size", test_size), ("validation_size", validation_size)):
        if not 0.0 <= v < 1.0:
            raise ValueError(f"{name} must lie in [0, 1), got {v}")
    if test_size + validation_size >= 1.0:
        raise ValueError("test_size + validation_size must be below 1")


def random_labels(df: DataFrame, key: str, test_size: float, validation_size: float, seed: int) -> DataFrame:
    """'test' if u < test_size, 'val' if u < test_size + validation_size, else 'train'."""
    check_sizes(test_size, validation_size)
    u = uniform(f"{seed}:random split", key)
    label = F.when(u < F.lit(test_size), "test").when(u < F.lit(test_size + validation_size), "val").otherwise("train")
    return df.withColumn("split", label)


def stratified_labels(
    df: DataFrame, key: str, strata: Sequence[str], test_fraction: float, seed: int, buckets: int = 1 << 20
) -> DataFrame:
    """Mark round(test_fraction * n) rows of each stratum as 'test' (lowest seeded
    uniforms, ties by key), the rest 'train'."""
    strata = list(strata)
    d = df.withColumn("_u", uniform(f"{seed}:stratified split", key)).withColumn("_b", F.floor(F.col("_u") * F.lit(buckets)).cast("long"))
    counts = d.groupBy(*strata, "_b").agg(F.count("*").alias("_c"))
    upto = Window.partitionBy(*strata).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumn("_cum", F.sum("_c").over(upto)).withColumn(
        "_k", F.floor(F.lit(float(test_fraction)) * F.sum("_c").over(Window.partitionBy(*strata)) + F.lit(0.5))
    )
    boundary = counts.where((F.col("_cum") - F.col("_c") < F.col("_k")) & (F.col("_k") <= F.col("_cum"))).select(
        *strata, F.col("_b").alias("_bb"), (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_need")
    )
    marked = d.join(boundary, [d[s].eqNullSafe(boundary[s]) for s in strata], "left")
    marked = marked.select(d["*"], "_bb", "_need")
    inside = marked.where(F.col("_b") == F.col("_bb"))
    outside = marked.where(F.col("_bb").isNull() | (F.col("_b") != F.col("_bb")))
    w = Window.partitionBy(*strata).orderBy("_u", key)
    inside = inside.withColumn(
        "split", F.when(F.row_number().over(w) <= F.col("_need"), "test").otherwise("train")
    )
    outside = outside.withColumn(
        "split", F.when(F.col("_bb").isNotNull() & (F.col("_b") < F.col("_bb")), "test").otherwise("train")
    )
    return inside.unionByName(outside).drop("_u", "_b", "_bb", "_need")


def retrain_schedule(df: DataFrame, ts_col: str, window_days: int = 90, full_every: int = 30) -> DataFrame:
    """(day, batch_rows, full_retrain, window_rows) for every UTC day from the first
    to the last event day; window_rows counts the ``window_days`` days up to d."""
    daily = df.groupBy(utc_day(ts_col).alias("day")).agg(F.count("*").alias("batch_rows"))
    span = daily.agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    days = span.select("_first", F.explode(F.sequence("_first", "_last")).alias("day"))
    out = days.join(daily, "day", "left").withColumn("batch_rows", F.coalesce("batch_rows", F.lit(0)).cast("long"))
    w = Window.orderBy(F.col("_n")).rangeBetween(-(window_days - 1), 0)
    out = out.withColumn("_n", F.datediff("day", "_first"))
    return out.select(
        "day",
        "batch_rows",
        (F.col("_n") % F.lit(full_every) == 0).alias("full_retrain"),
        F.sum("batch_rows").over(w).cast("long").alias("window_rows"),
    )


def delay_micros(later: str, earlier: str) -> Column:
    return F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))


def late_report(df: DataFrame, event_col: str = "event_ts", ingest_col: str = "ingest_ts", late_after_days: int = 1) -> DataFrame:
    """Per UTC event day: rows, rows later than the limit, largest delay in seconds."""
    delay = delay_micros(ingest_col, event_col)
    return df.groupBy(utc_day(event_col).alias("day")).agg(
        F.count("*").alias("n"),
        F.sum(F.when(delay > F.lit(late_after_days * MICROS_PER_DAY), 1).otherwise(0)).cast("long").alias("late"),
        F.max(F.floor(delay / F.lit(1_000_000))).cast("long").alias("max_delay_s"),
    )
