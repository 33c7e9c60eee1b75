"""Scale-and-encode state, frequency indexes, exports and deduplicated tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.exprs import utc_day
from vitrine.functions.rand import uniform, uniform_sql
from vitrine.operators import encode
from vitrine.plans.base import CUTOFF_SQL, SEED, cutoff_ts, firsts, table
from vitrine.session import run_dir
from vitrine.sources import export, inputs, store
from vitrine.sources.inputs import FIRST_DELIVERIES_SQL, IMPRESSION_COLUMNS, PROFILE_COLUMNS, with_ctes

NUMERIC = ["customer_age"]
CATEGORICAL = ["customer_segment", "device_type", "banner_size", "position"]
EXTENDABLE = ["device_type", "customer_segment", "position"]


def _fit_rows(spark, table_dir):
    return firsts(spark, table_dir).where(F.col("event_ts") < cutoff_ts())


def _later_rows(spark, table_dir):
    return firsts(spark, table_dir).where(F.col("event_ts") >= cutoff_ts())


def _fitted(spark, table_dir) -> encode.ScaleEncoder:
    return encode.ScaleEncoder(NUMERIC, CATEGORICAL, EXTENDABLE).fit(_fit_rows(spark, table_dir))


def scale_encode_fit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fit scaler and category state on impressions before the cutoff; the state
    is written as Parquet and returned as read back."""
    enc = _fitted(spark, table_dir)
    path = os.path.join(run_dir(spark, "scale_encode"), "state", "v=0")
    enc.save(path)
    return spark.read.schema(encode.STATE_SCHEMA).parquet(path)


_FIT_SQL = f"SELECT * FROM ({FIRST_DELIVERIES_SQL}) WHERE event_ts < {CUTOFF_SQL}"

SCALE_ENCODE_FIT_SQL = with_ctes(
    """
SELECT 'customer_age' AS col_name, 'scaler' AS kind, CAST(NULL AS VARCHAR) AS value, CAST(NULL AS INTEGER) AS id,
       CAST(NULL AS INTEGER) AS next_id, avg(customer_age) AS mean,
       CASE WHEN stddev_samp(customer_age) IS NULL OR stddev_samp(customer_age) = 0 THEN 1.0
            ELSE stddev_samp(customer_age) END AS stddev
FROM fit
UNION ALL
SELECT col_name, 'category', value,
       CAST(row_number() OVER (PARTITION BY col_name ORDER BY value) - 1 AS INTEGER),
       CAST(count(*) OVER (PARTITION BY col_name) AS INTEGER), NULL, NULL
FROM (SELECT DISTINCT col_name, value FROM (
  SELECT 'customer_segment' AS col_name, customer_segment AS value FROM fit UNION ALL
  SELECT 'device_type', device_type FROM fit UNION ALL
  SELECT 'banner_size', banner_size FROM fit UNION ALL
  SELECT 'position', position FROM fit) WHERE value IS NOT NULL)
""",
    fit=_FIT_SQL,
)


def scale_encode_transform(spark: SparkSession, table_dir: str) -> DataFrame:
    """Encode impressions from the cutoff on with the fitted state, growing the
    extendable maps; the grown state is saved as a new version first."""
    enc = _fitted(spark, table_dir)
    root = run_dir(spark, "scale_encode")
    fitted = os.path.join(root, "state", "v=0")
    enc.save(fitted)
    enc.state = spark.read.schema(encode.STATE_SCHEMA).parquet(fitted)
    later = _later_rows(spark, table_dir)
    grown = enc.extended_state(later)
    grown.write.mode("overwrite").parquet(os.path.join(root, "state", "v=1"))
    state = spark.read.schema(encode.STATE_SCHEMA).parquet(os.path.join(root, "state", "v=1"))
    enc.state = state
    out = enc.encode(later)
    return out.select(
        "impression_id",
        F.col("customer_age").cast("double").alias("customer_age"),
        *[F.col(c).cast("int").alias(c) for c in CATEGORICAL],
        "clicked",
    )


SCALE_ENCODE_TRANSFORM_SQL = with_ctes(
    """
SELECT l.impression_id, (l.customer_age - sc.mean) / sc.stddev AS customer_age,
       s.id AS customer_segment, d.id AS device_type, b.id AS banner_size, p.id AS position, l.clicked
FROM later l CROSS JOIN (SELECT mean, stddev FROM state WHERE kind = 'scaler') sc
LEFT JOIN grown s ON s.col_name = 'customer_segment' AND s.value = l.customer_segment
LEFT JOIN grown d ON d.col_name = 'device_type' AND d.value = l.device_type
LEFT JOIN grown b ON b.col_name = 'banner_size' AND b.value = l.banner_size
LEFT JOIN grown p ON p.col_name = 'position' AND p.value = l.position
""",
    fit=_FIT_SQL,
    later=f"SELECT * FROM ({FIRST_DELIVERIES_SQL}) WHERE event_ts >= {CUTOFF_SQL}",
    state=SCALE_ENCODE_FIT_SQL,
    newvals="""
SELECT DISTINCT col_name, value FROM (
  SELECT 'customer_segment' AS col_name, customer_segment AS value FROM later UNION ALL
  SELECT 'device_type', device_type FROM later UNION ALL
  SELECT 'position', position FROM later) v
WHERE value IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM state s WHERE s.kind = 'category' AND s.col_name = v.col_name AND s.value = v.value)""",
    grown="""
SELECT col_name, value, id FROM state WHERE kind = 'category'
UNION ALL
SELECT n.col_name, n.value,
  CAST(coalesce(m.nxt, 0) + row_number() OVER (PARTITION BY n.col_name ORDER BY n.value) - 1 AS INTEGER)
FROM newvals n LEFT JOIN (SELECT col_name, max(next_id) AS nxt FROM state WHERE kind = 'category'
                          GROUP BY col_name) m USING (col_name)""",
)


def encoder_state_save_load(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fit, save (twice to the same place: the second replaces the first), load back."""
    enc = _fitted(spark, table_dir)
    path = os.path.join(run_dir(spark, "encoder_state"), "state")
    enc.save(path)
    enc.save(path)
    loaded = encode.ScaleEncoder.load(spark, path, NUMERIC, CATEGORICAL, EXTENDABLE)
    return loaded.state.select(*encode.STATE_COLUMNS)


ENCODER_STATE_SAVE_LOAD_SQL = SCALE_ENCODE_FIT_SQL


def frequency_string_index(spark: SparkSession, table_dir: str) -> DataFrame:
    """Frequency index of customer_segment and device_type fitted before the cutoff."""
    return encode.frequency_index(_fit_rows(spark, table_dir), ["customer_segment", "device_type"])


FREQUENCY_STRING_INDEX_SQL = with_ctes(
    """
SELECT col_name, value, CAST(row_number() OVER (PARTITION BY col_name ORDER BY count DESC, value) - 1 AS INTEGER)
       AS idx, count
FROM counts WHERE value IS NOT NULL
UNION ALL
SELECT col_name, NULL, CAST((SELECT count(*) FROM counts c2 WHERE c2.col_name = c.col_name AND c2.value IS NOT NULL)
       AS INTEGER), coalesce(max(CASE WHEN value IS NULL THEN count END), 0)
FROM counts c GROUP BY col_name
""",
    fit=_FIT_SQL,
    counts="""
SELECT col_name, value, count(*) AS count FROM (
  SELECT 'customer_segment' AS col_name, customer_segment AS value FROM fit UNION ALL
  SELECT 'device_type', device_type FROM fit) GROUP BY col_name, value""",
)


def population_standard_scaling(spark: SparkSession, table_dir: str) -> DataFrame:
    """customer_age standardised with the population stddev (0 treated as 1)."""
    df = firsts(spark, table_dir).select("impression_id", "customer_age")
    return encode.standard_scale(df, "customer_age", "age_scaled", population=True).select(
        "impression_id", "age_scaled"
    )


POPULATION_STANDARD_SCALING_SQL = with_ctes(
    """
SELECT impression_id, (customer_age - s.m) / CASE WHEN s.sd IS NULL OR s.sd = 0 THEN 1.0 ELSE s.sd END AS age_scaled
FROM f CROSS JOIN (SELECT avg(customer_age) AS m, stddev_pop(customer_age) AS sd FROM f) s""",
    f=FIRST_DELIVERIES_SQL,
)


def new_category_detection(spark: SparkSession, table_dir: str) -> DataFrame:
    """Values of later impressions never seen before the cutoff, per column."""
    cols = ["customer_segment", "device_type", "banner_size", "position"]
    fitted = encode.category_rows(_fit_rows(spark, table_dir), cols)
    return encode.new_categories(_later_rows(spark, table_dir), fitted, cols)


NEW_CATEGORY_DETECTION_SQL = with_ctes(
    """
SELECT DISTINCT col_name, value FROM (
  SELECT 'customer_segment' AS col_name, customer_segment AS value FROM later UNION ALL
  SELECT 'device_type', device_type FROM later UNION ALL
  SELECT 'banner_size', banner_size FROM later UNION ALL
  SELECT 'position', position FROM later) v
WHERE value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (
  SELECT 'customer_segment' AS col_name, customer_segment AS value FROM fit UNION ALL
  SELECT 'device_type', device_type FROM fit UNION ALL
  SELECT 'banner_size', banner_size FROM fit UNION ALL
  SELECT 'position', position FROM fit) k WHERE k.col_name = v.col_name AND k.value = v.value)""",
    fit=_FIT_SQL,
    later=f"SELECT * FROM ({FIRST_DELIVERIES_SQL}) WHERE event_ts >= {CUTOFF_SQL}",
)


EXPORT_CATEGORICAL = ["customer_id", "banner_id", "product_id", "customer_segment", "device_type", "banner_size"]

TRAINING_SPEC = export.TrainingSpec(
    features=[
        export.Feature("customer_id_idx", "categorical", "customer"),
        export.Feature("banner_id_idx", "categorical", "item"),
        export.Feature("product_id_idx", "categorical", "item"),
        export.Feature("customer_segment_idx", "categorical", "customer"),
        export.Feature("device_type_idx", "categorical", "context"),
        export.Feature("banner_size_idx", "categorical", "item"),
        export.Feature("customer_age", "numeric", "customer"),
    ],
    target="clicked",
    weight="ips_weight",
)


def export_training_set(spark: SparkSession, impressions: DataFrame, out_dir: str, max_records_per_file: int = 1_000_000) -> str:
    """Index categoricals by frequency on ``impressions``, write the index and the
    typed export (zstd shards); return the export folder."""
    index = encode.frequency_index(impressions, EXPORT_CATEGORICAL)
    index_path = os.path.join(out_dir, "index")
    index.write.mode("overwrite").parquet(index_path)
    index = spark.read.parquet(index_path)
    typed = encode.apply_frequency_index(impressions, index, EXPORT_CATEGORICAL).select(
        "impression_id",
        *[f"{c}_idx" for c in EXPORT_CATEGORICAL],
        F.col("customer_age").cast("float").alias("customer_age"),
        F.col("clicked").cast("float").alias("clicked"),
    )
    data_path = os.path.join(out_dir, "data")
    export.write_shards(typed, data_path, max_records_per_file)
    return data_path


def training_export(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the typed training set and return it as stored."""
    path = export_training_set(spark, firsts(spark, table_dir), run_dir(spark, "training_export"))
    return spark.read.schema(TRAINING_SPEC.export_schema()).parquet(path)


def _export_index_sql(col: str) -> str:
    return f"""
LEFT JOIN (SELECT value, row_number() OVER (ORDER BY cnt DESC, value) - 1 AS i FROM (
  SELECT CAST({col} AS VARCHAR) AS value, count(*) AS cnt FROM f WHERE {col} IS NOT NULL GROUP BY 1)) i_{col}
  ON i_{col}.value = CAST(f.{col} AS VARCHAR)"""


TRAINING_EXPORT_SQL = with_ctes(
    "SELECT f.impression_id, "
    + ", ".join(
        f"CAST(coalesce(i_{c}.i, (SELECT count(DISTINCT {c}) FROM f)) AS BIGINT) AS {c}_idx" for c in EXPORT_CATEGORICAL
    )
    + ", CAST(f.customer_age AS FLOAT) AS customer_age, CAST(f.clicked AS FLOAT) AS clicked FROM f"
    + "".join(_export_index_sql(c) for c in EXPORT_CATEGORICAL),
    f=FIRST_DELIVERIES_SQL,
)


def training_readback(spark: SparkSession, table_dir: str) -> DataFrame:
    """Export, then read back by feature role with a unit weight."""
    path = export_training_set(spark, firsts(spark, table_dir), run_dir(spark, "training_export"))
    return export.read_training(spark, path, TRAINING_SPEC)


TRAINING_READBACK_SQL = with_ctes(
    """
SELECT impression_id, customer_id_idx, banner_id_idx, product_id_idx, customer_segment_idx, device_type_idx,
       banner_size_idx, CAST(coalesce(customer_age, 0.0) AS DOUBLE) AS customer_age, CAST(clicked AS DOUBLE) AS clicked,
       1.0 AS weight
FROM ex""",
    ex=TRAINING_EXPORT_SQL,
)


def impression_dedup(spark: SparkSession, table_dir: str) -> DataFrame:
    """First deliveries written partitioned by UTC event date; returned as stored."""
    path = os.path.join(run_dir(spark, "impression_dedup"), "impressions")
    firsts(spark, table_dir).withColumn("event_date", utc_day("event_ts")).write.mode("overwrite").partitionBy(
        "event_date"
    ).parquet(path)
    return spark.read.parquet(path).select(*IMPRESSION_COLUMNS)


IMPRESSION_DEDUP_SQL = with_ctes(f"SELECT {', '.join(IMPRESSION_COLUMNS)} FROM f", f=FIRST_DELIVERIES_SQL)


def sampled_training_read(spark: SparkSession, table_dir: str, fraction: float = 0.1, seed: int = SEED) -> DataFrame:
    """Seeded row sample of first deliveries, a pure function of (seed, impression_id)."""
    return firsts(spark, table_dir).where(uniform(f"{seed}:training sample", "impression_id") < F.lit(fraction)).select(
        "impression_id", "customer_id", "banner_id", "clicked"
    )


SAMPLED_TRAINING_READ_SQL = with_ctes(
    f"SELECT impression_id, customer_id, banner_id, clicked FROM f WHERE {uniform_sql(f'{SEED}:training sample', 'impression_id')} < 0.1",
    f=FIRST_DELIVERIES_SQL,
)


PROFILE_STATE_COLUMNS = list(PROFILE_COLUMNS) + ["is_deleted"]


def upsert_profiles(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge change rows into a stored table of winning rows (tombstones kept):
    per customer the latest updated_at wins. Order-free and idempotent."""
    both = current.select(*PROFILE_STATE_COLUMNS).unionByName(changes.select(*PROFILE_STATE_COLUMNS))
    return inputs.latest_profiles(both)


def current_customer_profiles(spark: SparkSession, table_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the change rows into the current table stored in ``state_dir`` (by default a
    new one), store the result as its next version and return the live customers. An
    interrupted version is skipped by the next run."""
    changes = table(spark, table_dir, "customer_profiles").select(*PROFILE_STATE_COLUMNS)
    state_dir = state_dir or run_dir(spark, "current_profiles")
    versions = [int(name[2:]) for name in store.list_names(spark, state_dir) if name.startswith("v=")]
    whole = [v for v in versions if store.exists(spark, os.path.join(state_dir, f"v={v}", "_SUCCESS"))]
    if whole:
        changes = upsert_profiles(spark.read.schema(changes.schema).parquet(os.path.join(state_dir, f"v={max(whole)}")), changes)
    else:
        changes = inputs.latest_profiles(changes)
    path = os.path.join(state_dir, f"v={max(versions, default=0) + 1}")
    changes.write.parquet(path)
    stored = spark.read.schema(changes.schema).parquet(path)
    return stored.where(~F.coalesce(F.col("is_deleted"), F.lit(False))).select(*PROFILE_COLUMNS)


CURRENT_CUSTOMER_PROFILES_SQL = inputs.CURRENT_PROFILES_SQL
