"""Typed training-set export and its read-back by feature role.

The export is zstd-compressed Parquet with a bounded number of records per
file, so shards stay near a target size however large the input grows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Feature:
    name: str
    kind: str  # 'categorical' or 'numeric'
    role: str = "context"  # 'customer', 'item' or 'context'


@dataclass
class TrainingSpec:
    features: Sequence[Feature]
    target: str
    weight: str | None = None
    key: str | None = "impression_id"
    required_item: str = "banner_id_idx"

    def __post_init__(self):
        if self.required_item not in self.categorical:
            raise ValueError(f"the categorical features must include {self.required_item}")

    @property
    def categorical(self) -> list[str]:
        return [f.name for f in self.features if f.kind == "categorical"]

    @property
    def numeric(self) -> list[str]:
        return [f.name for f in self.features if f.kind == "numeric"]

    def by_role(self, role: str) -> list[str]:
        return [f.name for f in self.features if f.role == role]

    def export_schema(self) -> T.StructType:
        fields = []
        if self.key:
            fields.append(T.StructField(self.key, T.LongType(), True))
        fields += [T.StructField(c, T.LongType(), True) for c in self.categorical]
        fields += [T.StructField(c, T.FloatType(), True) for c in self.numeric]
        fields.append(T.StructField(self.target, T.FloatType(), True))
        return T.StructType(fields)


def write_shards(df: DataFrame, path: str, max_records_per_file: int = 1_000_000) -> None:
    """zstd Parquet with at most ``max_records_per_file`` rows per file."""
    (
        df.write.mode("overwrite")
        .option("compression", "zstd")
        .option("maxRecordsPerFile", int(max_records_per_file))
        .parquet(path)
    )


def check_schema(spark: SparkSession, path: str, expected: T.StructType) -> None:
    """Raise if the stored files lack an expected column or store it with another type."""
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for f in expected.fields:
        if f.name not in stored:
            problems.append(f"missing column {f.name}")
        elif stored[f.name] != f.dataType:
            problems.append(f"{f.name} is {stored[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise ValueError("export schema mismatch: " + "; ".join(problems))


def read_training(spark: SparkSession, path: str, spec: TrainingSpec) -> DataFrame:
    """Read an export by feature role: categoricals as BIGINT, numerics (null -> 0.0),
    target and weight as DOUBLE; a missing weight column means weight 1.0."""
    expected = spec.export_schema()
    check_schema(spark, path, expected)
    stored_cols = set(spark.read.parquet(path).columns)
    schema = expected
    has_weight = spec.weight is not None and spec.weight in stored_cols
    if has_weight:
        schema = T.StructType(list(expected.fields) + [T.StructField(spec.weight, T.FloatType(), True)])
    df = spark.read.schema(schema).parquet(path)
    cols = []
    if spec.key:
        cols.append(F.col(spec.key))
    cols += [F.col(c).cast("long").alias(c) for c in spec.categorical]
    cols += [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in spec.numeric]
    cols.append(F.col(spec.target).cast("double").alias(spec.target))
    cols.append((F.col(spec.weight).cast("double") if has_weight else F.lit(1.0)).alias("weight"))
    return df.select(*cols)
