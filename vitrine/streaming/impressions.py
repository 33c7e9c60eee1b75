"""Streaming jobs over arriving impression files.

Each job reads Parquet files from a landing folder with an enforced schema,
keeps its progress in a checkpoint folder and writes with exactly-once
semantics, so a stopped job restarted on the same folders loses nothing and
writes nothing twice:

* ``clean_stream``: ``foreachBatch`` keeps each impression's earliest
  delivery, drops impressions already written by earlier batches and appends
  the cleaned rows under the batch id (a replayed batch rewrites only its own
  folder).
* ``growing_encoder_stream``: ``foreachBatch`` grows the category map with a
  batch's new values, stores the map version under the batch id (a replayed
  batch reuses it) and writes the encoded batch once.
* ``partial_fit_stream``: ``foreachBatch`` stages first deliveries by arrival
  day (same rule as the cleaning stream); each day is fitted once when a later day has arrived (and at the end).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.exprs import utc_day
from vitrine.functions.text import strip_blanks
from vitrine.operators import models
from vitrine.sources import store
from vitrine.sources.tables import collect_bounded

IMPRESSION_SCHEMA = T.StructType(
    [
        T.StructField("impression_id", T.LongType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("banner_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("customer_age", T.LongType()),
        T.StructField("customer_segment", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("banner_size", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("clicked", T.IntegerType()),
    ]
)

def read_feed(spark: SparkSession, landing: str, pattern: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Stream of impression files in ``landing`` matching ``pattern`` (schema enforced).
    If ``pattern`` names a folder in ``landing``, the Parquet files in it are streamed."""
    if store.is_folder(spark, os.path.join(landing, pattern)):
        landing, pattern = os.path.join(landing, pattern), "*.parquet"
    reader = spark.readStream.schema(IMPRESSION_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(landing)


def clean_columns(df: DataFrame) -> DataFrame:
    """Null flag and imputation of age; trimmed, lower-cased segment and device."""
    def label(c):
        return F.coalesce(F.lower(strip_blanks(c)), F.lit("other/unknown"))

    return df.select(
        "impression_id",
        "event_ts",
        "customer_id",
        "banner_id",
        F.coalesce(F.col("customer_age"), F.lit(0).cast("long")).alias("customer_age"),
        F.col("customer_age").isNull().cast("int").alias("customer_age_isnull"),
        label("customer_segment").alias("customer_segment"),
        label("device_type").alias("device_type"),
        "clicked",
    )


def earliest_delivery(batch: DataFrame) -> DataFrame:
    """One row per impression_id: the delivery with the smallest ingest_ts.

    ``min`` over a struct led by ingest_ts is a plain hash aggregate with a
    map-side partial step; ties on ingest_ts fall to the remaining fields, so
    a replayed batch picks the same row.
    """
    rest = [c for c in batch.columns if c not in ("impression_id", "ingest_ts")]
    return (
        batch.groupBy("impression_id")
        .agg(F.min(F.struct("ingest_ts", *rest)).alias("r"))
        .select("impression_id", *[F.col(f"r.{c}").alias(c) for c in ["ingest_ts", *rest]])
    )


def append_first_deliveries(
    batch: DataFrame, batch_id: int, folder: str, prepare, partition_by: list[str] | None = None
) -> None:
    """Write ``prepare(first deliveries new to this batch)`` to ``folder/batch_id=<id>``.

    New means: the earliest delivery in the batch of an impression that no
    lower batch id has written. The earlier keys are read as one column,
    limited to the batch's id range, and anti-joined; rows are written sorted
    by id so that range prunes old files. A replay of batch N overwrites only
    its own folder.
    """
    spark = batch.sparkSession
    cached = earliest_delivery(batch).persist()
    firsts = cached
    try:
        if store.exists(spark, folder):
            lo, hi = firsts.agg(F.min("impression_id"), F.max("impression_id")).collect()[0]
            # Only earlier rows in this batch's id range can match; the range is
            # pushed to the scan, where per-file min/max statistics skip the rest.
            earlier = (
                spark.read.schema("impression_id bigint, batch_id bigint")  # a first batch may have stopped halfway
                .parquet(folder)
                .where((F.col("batch_id") < batch_id) & F.col("impression_id").between(lo, hi))
                .select("impression_id")
            )
            firsts = firsts.join(earlier, "impression_id", "left_anti")
        writer = prepare(firsts).sortWithinPartitions("impression_id").write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(os.path.join(folder, f"batch_id={batch_id}"))
    finally:
        cached.unpersist()


def clean_stream(
    spark: SparkSession, landing: str, out_dir: str, checkpoint: str, pattern: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Run the cleaning stream over everything available, then return the output table.

    Each micro-batch keeps the earliest delivery of every impression it holds,
    drops impressions written by earlier batches (later deliveries, however
    late) and writes its rows to ``out_dir/batch_id=<id>``. A batch replayed
    after a stop overwrites its own folder and compares only with lower batch
    ids, so the table ends with each impression exactly once.
    """
    cleaned_schema = clean_columns(spark.createDataFrame([], IMPRESSION_SCHEMA)).schema

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_first_deliveries(batch, batch_id, out_dir, clean_columns)

    q = (
        read_feed(spark, landing, pattern, files_per_batch)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(out_dir).select(*cleaned_schema.names)


MAP_SCHEMA = "value string, id int"
MAX_CATEGORIES = 1_000_000


def _latest_map(spark: SparkSession, map_dir: str, before: int, initial: list[tuple[str, int]]):
    versions = sorted(
        int(n.split("=")[1][: -len(".json")]) for n in store.list_names(spark, map_dir) if n.startswith("batch=")
    )
    earlier = [v for v in versions if v < before]
    if not earlier:
        return dict(initial)
    return {k: int(v) for k, v in store.read_json(spark, os.path.join(map_dir, f"batch={earlier[-1]}.json")).items()}


def growing_encoder_stream(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    checkpoint: str,
    initial: list[tuple[str, int]],
    column: str = "device_type",
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Encode ``column`` with a map that grows per micro-batch; each map version is
    stored as ``maps/batch=N.json`` and reused when batch N is replayed."""
    map_dir = os.path.join(out_dir, "maps")
    data_dir = os.path.join(out_dir, "encoded")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        version_path = os.path.join(map_dir, f"batch={batch_id}.json")
        if store.exists(spark, version_path):
            mapping = {k: int(v) for k, v in store.read_json(spark, version_path).items()}
        else:
            mapping = _latest_map(spark, map_dir, batch_id, initial)
            # Distinct values of one categorical column: its map is driver-side state.
            distinct = batch.select(column).where(F.col(column).isNotNull()).distinct()
            seen = [r[0] for r in collect_bounded(distinct, MAX_CATEGORIES, f"{column} values of a batch")]
            nxt = max(mapping.values(), default=-1) + 1
            for value in sorted(v for v in seen if v not in mapping):
                mapping[value] = nxt
                nxt += 1
            store.write_json(spark, version_path, mapping)
        target = os.path.join(data_dir, f"batch={batch_id}")
        if store.exists(spark, os.path.join(target, "_SUCCESS")):
            return
        lookup = batch.sparkSession.createDataFrame(sorted(mapping.items()), MAP_SCHEMA)
        encoded = batch.join(F.broadcast(lookup), batch[column] == lookup["value"], "left").select(
            "impression_id", "ingest_ts", column, F.col("id").alias(f"{column}_id")
        )
        encoded.write.mode("overwrite").parquet(target)

    q = (
        read_feed(spark, landing, pattern, files_per_batch)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    out = spark.read.parquet(data_dir)
    from vitrine.functions.windows import first_per_key

    return first_per_key(out, ["impression_id"], [F.col("ingest_ts").asc()]).select(
        "impression_id", column, f"{column}_id"
    )


def partial_fit_stream(
    spark: SparkSession,
    landing: str,
    work_dir: str,
    weights: DataFrame,
    features_of,
    features: list[str],
    label: str = "clicked",
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
    learning_rate: float = 1e-4,
) -> DataFrame:
    """Update a logistic model once per arrival day (UTC day of first ingest_ts).

    ``features_of`` adds the feature columns; ``weights`` has a ``weight`` for each
    combination of its other columns, which the rows then have too. Days are fitted and stored in order once a later day has arrived;
    the last day is fitted for the result when the stream has drained but not
    stored, so a restart that brings more of its rows fits it again."""
    stage = os.path.join(work_dir, "staged")
    theta_dir = os.path.join(work_dir, "theta")
    checkpoint = os.path.join(work_dir, "checkpoint")

    def staged_days():
        if not store.exists(spark, stage):
            return [], None
        data = spark.read.parquet(stage)
        return sorted(str(r["day"]) for r in data.select("day").distinct().collect()), data

    def prepare(firsts: DataFrame) -> DataFrame:
        rows = features_of(firsts)
        same = [rows[c].eqNullSafe(weights[c]) for c in weights.columns if c != "weight"]
        return rows.join(weights, same).select(
            rows["impression_id"], utc_day("ingest_ts").cast("string").alias("day"), *features, label, "weight"
        )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        append_first_deliveries(batch, batch_id, stage, prepare, ["day"])
        days, data = staged_days()
        if len(days) > 1:
            models.gradient_days(spark, data, days[:-1], features, label, "weight", theta_dir, learning_rate)

    q = (
        read_feed(spark, landing, pattern, files_per_batch)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    days, data = staged_days()
    # The last day stays open: a restart with more files may add rows to it.
    history = (
        models.gradient_days(spark, data, days, features, label, "weight", theta_dir, learning_rate, open_days=days[-1:])
        if days
        else []
    )
    return models.history_frame(spark, history)
