"""Stateful scale-and-encode, frequency indexing and population scaling.

State of ``ScaleEncoder`` is one small DataFrame with columns
``(col_name, kind, value, id, next_id, mean, stddev)``:

* kind ``scaler``: mean and sample stddev of a numeric column (a null or zero
  stddev is stored as 1.0);
* kind ``category``: one row per distinct non-null value, ``id`` the 0-based
  rank in binary string order, ``next_id`` the number of ids in use.

New values of an *extendable* column get ids ``next_id, next_id + 1, ...`` in
ascending string order. New values of a *strict* column raise ``ValueError``
before any state changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.windows import numbered
from vitrine.operators.clean import unpivot_text
from vitrine.session import checkpointed
from vitrine.sources.tables import collect_bounded

STATE_SCHEMA = "col_name string, kind string, value string, id int, next_id int, mean double, stddev double"
STATE_COLUMNS = ["col_name", "kind", "value", "id", "next_id", "mean", "stddev"]


def scaler_rows(df: DataFrame, numeric: Sequence[str], population: bool = False) -> DataFrame:
    """One ``scaler`` state row per numeric column, all from one aggregation."""
    sd = F.stddev_pop if population else F.stddev_samp
    stats = df.agg(
        *[F.mean(F.col(c).cast("double")).alias(f"m_{c}") for c in numeric],
        *[sd(F.col(c).cast("double")).alias(f"s_{c}") for c in numeric],
    )
    rows = [
        F.struct(
            F.lit(c).alias("col_name"),
            F.col(f"m_{c}").alias("mean"),
            F.when(F.col(f"s_{c}").isNull() | (F.col(f"s_{c}") == 0), F.lit(1.0)).otherwise(F.col(f"s_{c}")).alias("stddev"),
        )
        for c in numeric
    ]
    return stats.select(F.explode(F.array(*rows)).alias("r")).select(
        "r.col_name",
        F.lit("scaler").alias("kind"),
        F.lit(None).cast("string").alias("value"),
        F.lit(None).cast("int").alias("id"),
        F.lit(None).cast("int").alias("next_id"),
        "r.mean",
        "r.stddev",
    )


def category_rows(df: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """Dense sorted ids per categorical column: one ``category`` row per value."""
    values = unpivot_text(df, categorical).where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("col_name").orderBy("value")
    return values.select(
        "col_name",
        F.lit("category").alias("kind"),
        "value",
        (F.row_number().over(w) - 1).cast("int").alias("id"),
        F.count("*").over(Window.partitionBy("col_name")).cast("int").alias("next_id"),
        F.lit(None).cast("double").alias("mean"),
        F.lit(None).cast("double").alias("stddev"),
    )


def new_categories(df: DataFrame, state: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct non-null (col_name, value) of ``df`` absent from the state's categories."""
    known = state.where(F.col("kind") == "category").select("col_name", "value")
    seen = unpivot_text(df, cols).where(F.col("value").isNotNull()).distinct()
    return seen.join(known, ["col_name", "value"], "left_anti")


class ScaleEncoder:
    """Standard scaling of numeric columns and integer encoding of categoricals."""

    def __init__(self, numeric: Sequence[str], categorical: Sequence[str], extendable: Sequence[str] = ()):
        if not set(extendable) <= set(categorical):
            raise ValueError("extendable columns must be a subset of the categorical columns")
        self.numeric = list(numeric)
        self.categorical = list(categorical)
        self.extendable = list(extendable)
        self.state: DataFrame | None = None

    @property
    def strict(self) -> list[str]:
        return [c for c in self.categorical if c not in self.extendable]

    def fit(self, df: DataFrame) -> "ScaleEncoder":
        self.state = scaler_rows(df, self.numeric).unionByName(category_rows(df, self.categorical))
        return self

    def _require_state(self) -> DataFrame:
        if self.state is None:
            raise RuntimeError("the encoder has no fitted state; call fit or load first")
        return self.state

    def extended_state(self, df: DataFrame) -> DataFrame:
        """State grown by the new values of extendable columns in ``df``.

        Strict columns are checked first; a new strict value raises
        ``ValueError`` naming the column and values, and no state changes.
        """
        state = self._require_state()
        fresh = new_categories(df, state, self.categorical)
        if self.strict:
            refused = fresh.where(F.col("col_name").isin(self.strict))
            numbers = {r["col_name"]: r["count"] for r in refused.groupBy("col_name").count().orderBy("col_name").collect()}
            if numbers:
                shown = refused.orderBy("col_name", "value").limit(100).collect()
                listed = []
                for c, n in numbers.items():
                    values = [r["value"] for r in shown if r["col_name"] == c]
                    listed.append(f"'{c}': {values}" + (f" and {n - len(values)} more" if n > len(values) else ""))
                raise ValueError(f"Found unexpected new categories in 'strict' column {'; '.join(listed)}")
        cats = state.where(F.col("kind") == "category")
        nxt = cats.groupBy("col_name").agg(F.max("next_id").alias("_next"))
        w = Window.partitionBy("col_name").orderBy("value")
        added = (
            fresh.where(F.col("col_name").isin(self.extendable))
            .join(nxt, "col_name", "left")
            .select(
                "col_name",
                "value",
                (F.coalesce(F.col("_next"), F.lit(0)) + F.row_number().over(w) - 1).cast("int").alias("id"),
            )
        )
        grown = added.groupBy("col_name").agg(F.count("*").alias("_added"))
        new_rows = added.select(
            "col_name",
            F.lit("category").alias("kind"),
            "value",
            "id",
            F.lit(None).cast("int").alias("next_id"),
            F.lit(None).cast("double").alias("mean"),
            F.lit(None).cast("double").alias("stddev"),
        )
        cat_all = cats.unionByName(new_rows).join(grown, "col_name", "left").join(nxt, "col_name", "left")
        cat_all = cat_all.withColumn(
            "next_id",
            (F.coalesce(F.col("_next"), F.lit(0)) + F.coalesce(F.col("_added"), F.lit(0))).cast("int"),
        ).select(*STATE_COLUMNS)
        return state.where(F.col("kind") == "scaler").select(*STATE_COLUMNS).unionByName(cat_all)

    def encode(self, df: DataFrame, state: DataFrame | None = None) -> DataFrame:
        """Scale numerics, replace categoricals by ids (unknown or null -> null)."""
        state = state if state is not None else self._require_state()
        scalers = {
            r["col_name"]: (r["mean"], r["stddev"])
            for r in state.where(F.col("kind") == "scaler").collect()
        }
        out = df
        for c in self.numeric:
            mean, sd = scalers[c]
            out = out.withColumn(c, (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd))
        for c in self.categorical:
            ids = state.where((F.col("kind") == "category") & (F.col("col_name") == c)).select(
                F.col("value").alias("_v"), F.col("id").alias("_id")
            )
            out = out.join(ids, F.col(c).cast("string") == F.col("_v"), "left").withColumn(c, F.col("_id")).drop(
                "_v", "_id"
            )
        return out.select(*df.columns)

    def transform(self, df: DataFrame) -> DataFrame:
        """Grow the state with ``df``'s new extendable values, then encode ``df``."""
        self.state = self.extended_state(df)
        return self.encode(df)

    def save(self, path: str) -> None:
        """Write the state as Parquet, replacing an earlier copy at ``path``."""
        self._require_state().select(*STATE_COLUMNS).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark, path: str, numeric, categorical, extendable=()) -> "ScaleEncoder":
        enc = cls(numeric, categorical, extendable)
        enc.state = spark.read.schema(STATE_SCHEMA).parquet(path)
        return enc


def frequency_index(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(col_name, value, idx, count): values by descending count, ties by string;
    plus a null row per column whose idx (= number of distinct values) also
    stands for any unseen value; its count is the number of null rows."""
    counts = checkpointed(unpivot_text(df, cols).groupBy("col_name", "value").agg(F.count("*").alias("count")))
    placed = numbered(counts.where(F.col("value").isNotNull()), [F.col("col_name"), F.col("count").desc(), F.col("value")], "_at")
    sizes = placed.groupBy("col_name").agg(F.min("_at").alias("_first"), F.count("*").cast("int").alias("idx"))
    known = placed.join(F.broadcast(sizes.drop("idx")), "col_name").select(
        "col_name", "value", (F.col("_at") - F.col("_first")).cast("int").alias("idx"), "count"
    )
    nulls = counts.groupBy("col_name").agg(F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0)).alias("count"))
    null_rows = nulls.join(sizes, "col_name", "left").select(
        "col_name", F.lit(None).cast("string").alias("value"), F.coalesce("idx", F.lit(0)).cast("int").alias("idx"), "count"
    )
    return known.unionByName(null_rows)


def apply_frequency_index(df: DataFrame, index: DataFrame, cols: Sequence[str], suffix: str = "_idx") -> DataFrame:
    """Add ``{c}{suffix}`` (BIGINT) for each column; null and unseen -> the null row's idx."""
    out = df
    for c in cols:
        ix = index.where(F.col("col_name") == c)
        known = ix.where(F.col("value").isNotNull()).select(F.col("value").alias("_v"), F.col("idx").alias("_i"))
        # The index of null and unseen values: one row per column at most.
        unseen = collect_bounded(ix.where(F.col("value").isNull()).select("idx"), 1, f"null index of {c}")
        fallback = F.lit(unseen[0][0] if unseen else None).cast("long")
        out = (
            out.join(known, F.col(c).cast("string") == F.col("_v"), "left")
            .withColumn(f"{c}{suffix}", F.coalesce(F.col("_i").cast("long"), fallback))
            .drop("_v", "_i")
        )
    return out


def standard_scale(df: DataFrame, col: str, out_col: str, population: bool = True) -> DataFrame:
    """(x - mean) / stddev with a stddev of 0 (or undefined) treated as 1."""
    sd = F.stddev_pop if population else F.stddev_samp
    stats = df.agg(F.mean(F.col(col).cast("double")).alias("_m"), sd(F.col(col).cast("double")).alias("_s"))
    return df.crossJoin(stats).withColumn(
        out_col,
        (F.col(col) - F.col("_m")) / F.when(F.col("_s").isNull() | (F.col("_s") == 0), F.lit(1.0)).otherwise(F.col("_s")),
    ).drop("_m", "_s")
