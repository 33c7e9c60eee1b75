"""Table profiling and mock data that follows a profile.

``summarize`` returns one long table ``(section, col_name, key, value)``
computed with one aggregation for numeric statistics and one grouped count
over an unpivoted view for binary and categorical columns.

``mock_from_summary`` draws each column from its own seed (which holds the
column's name) with hash-uniforms over ``spark.range(n)`` ids, so the result
depends only on the seed, never on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.rand import normal, uniform
from vitrine.operators.clean import unpivot_text

SUMMARY_SCHEMA = "section string, col_name string, key string, value double"


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(col_name, value, count) with null counted as its own value."""
    return unpivot_text(df, cols).groupBy("col_name", "value").agg(F.count("*").alias("count"))


def binary_ratios(counts: DataFrame, n_col=None) -> DataFrame:
    """From value counts: columns with exactly two values (null counted) give
    (col_name, value = the larger as text, ratio = its share of rows)."""
    w_all = Window.partitionBy("col_name")
    w_ord = Window.partitionBy("col_name").orderBy(F.col("value").asc_nulls_first())
    ranked = counts.select(
        "*",
        F.count("*").over(w_all).alias("_k"),
        F.sum("count").over(w_all).alias("_rows"),
        F.row_number().over(w_ord).alias("_pos"),
    )
    return ranked.where((F.col("_k") == 2) & (F.col("_pos") == 2)).select(
        "col_name", "value", (F.col("count") / F.col("_rows")).alias("ratio")
    )


def numeric_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(col_name, n_rows, n_nonnull, mean, stddev, min, max) in one aggregation."""
    aggs = [F.count("*").alias("_rows")]
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"nn_{c}"),
            F.mean(x).alias(f"mean_{c}"),
            F.stddev_samp(x).alias(f"sd_{c}"),
            F.min(x).alias(f"min_{c}"),
            F.max(x).alias(f"max_{c}"),
        ]
    stats = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("col_name"),
            F.col("_rows").alias("n_rows"),
            F.col(f"nn_{c}").alias("n_nonnull"),
            F.col(f"mean_{c}").alias("mean"),
            F.col(f"sd_{c}").alias("stddev"),
            F.col(f"min_{c}").alias("min"),
            F.col(f"max_{c}").alias("max"),
        )
        for c in cols
    ]
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def summarize(df: DataFrame, binary: Sequence[str], categorical: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """Long summary: count, schema, binary ratios, category shares, numeric stats."""
    spark = df.sparkSession
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    summarised = [c for c in list(binary) + list(categorical) + list(numeric) if c in types]
    schema_rows = spark.createDataFrame(
        [("schema", c, types[c], None) for c in summarised], SUMMARY_SCHEMA
    )
    count_row = df.agg(F.count("*").cast("double").alias("value")).select(
        F.lit("count").alias("section"), F.lit("").alias("col_name"), F.lit("").alias("key"), "value"
    )
    parts = [count_row, schema_rows]
    level_cols = [c for c in list(binary) + list(categorical) if c in types]
    if level_cols:
        counts = value_counts(df, level_cols)
        bins = [c for c in binary if c in types]
        if bins:
            parts.append(
                binary_ratios(counts.where(F.col("col_name").isin(bins))).select(
                    F.lit("binary").alias("section"), "col_name", F.col("value").alias("key"), F.col("ratio").alias("value")
                )
            )
        cats = [c for c in categorical if c in types]
        if cats:
            shares = counts.where(F.col("col_name").isin(cats)).withColumn(
                "_rows", F.sum("count").over(Window.partitionBy("col_name"))
            )
            parts.append(
                shares.select(
                    F.lit("categorical").alias("section"),
                    "col_name",
                    F.coalesce(F.col("value"), F.lit("null")).alias("key"),
                    (F.col("count") / F.col("_rows")).alias("value"),
                )
            )
    nums = [c for c in numeric if c in types]
    if nums:
        stats = numeric_stats(df, nums)
        parts.append(
            stats.select(
                "col_name",
                F.explode(
                    F.array(
                        *[F.struct(F.lit(s).alias("key"), F.col(s).alias("value")) for s in ("mean", "stddev", "min", "max")]
                    )
                ).alias("kv"),
            ).select(F.lit("numeric").alias("section"), "col_name", "kv.key", "kv.value")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mock_from_summary(spark: SparkSession, summary_rows: Sequence, n: int, seed: int = 0) -> DataFrame:
    """Mock table of ``n`` rows following a collected summary (rows of
    section, col_name, key, value). Columns sorted by name, original types.

    Binary and categorical columns share one way: a uniform draw is looked up in the
    column's cumulative shares. Numeric columns are normal draws within the range seen.
    """
    told: dict[str, dict[str, dict]] = {}
    for r in summary_rows:
        told.setdefault(r["section"], {}).setdefault(r["col_name"], {})[r["key"]] = r["value"]
    levels = dict(told.get("categorical", {}))
    for name, larger in told.get("binary", {}).items():
        ((value, share),) = larger.items()
        levels[name] = {value: share, "false" if value in ("true", "false") else "0": 1.0 - share}
    types = {name: next(iter(kind)) for name, kind in told.get("schema", {}).items()}

    def drawn(name: str) -> Column:
        draw = f"{seed}:mock table:{name}"
        if name in levels:
            values = sorted(levels[name])
            reached = F.lit([float(s) for s in accumulate(levels[name][v] for v in values)][:-1] or [2.0])
            place = F.size(F.filter(reached, lambda share: share <= uniform(draw, "id")))
            return F.nullif(F.get(F.lit(values), place), F.lit("null"))
        stats = {k: v or 0.0 for k, v in told["numeric"][name].items()}
        value = normal(draw, "id") * stats["stddev"] + stats["mean"]
        return F.least(F.greatest(value, F.lit(stats["min"])), F.lit(stats["max"]))

    names = sorted({*levels, *told.get("numeric", {})})
    return spark.range(max(int(n), 0)).select(*[drawn(c).cast(types[c]).alias(c) for c in names])


INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")


def correlation_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(col_a, col_b, corr) for every ordered pair, diagonal included; null when
    either column is constant (or all null).

    One aggregation of plain sums: per column its count, sum and sum of
    squares; per pair the same over rows where both are present, plus the sum
    of products. Integer columns are summed as longs and combined in decimal,
    so the centred moments are exact; other columns use doubles.
    """
    cols = list(cols)
    types = dict(df.dtypes)
    exact = all(types[c] in INTEGRAL_TYPES for c in cols)
    kind = "long" if exact else "double"
    wide = "decimal(38,0)" if exact else "double"
    x = [F.col(c).cast(kind) for c in cols]

    def both(i, j, v):
        return F.when(x[i].isNotNull() & x[j].isNotNull(), v)

    aggs = []
    for i in range(len(cols)):
        aggs += [F.count(x[i]).alias(f"n_{i}"), F.sum(x[i]).alias(f"s_{i}"), F.sum(x[i] * x[i]).alias(f"q_{i}")]
    pairs = [(i, j) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    for i, j in pairs:
        aggs += [
            F.count(both(i, j, F.lit(1))).alias(f"n_{i}_{j}"),
            F.sum(both(i, j, x[i])).alias(f"a_{i}_{j}"),
            F.sum(both(i, j, x[j])).alias(f"b_{i}_{j}"),
            F.sum(both(i, j, x[i] * x[i])).alias(f"aa_{i}_{j}"),
            F.sum(both(i, j, x[j] * x[j])).alias(f"bb_{i}_{j}"),
            F.sum(x[i] * x[j]).alias(f"ab_{i}_{j}"),
        ]
    stats = df.agg(*aggs)

    # One long row per ordered pair holding its raw sums (``stack`` over plain
    # column references), then a single correlation expression over them.
    fields = ["n", "sa", "sb", "saa", "sbb", "sab", "na", "s1a", "q1a", "nb", "s1b", "q1b"]

    def pair(i, j):
        lo, hi = min(i, j), max(i, j)
        if i == j:
            raw = [f"n_{i}", f"s_{i}", f"s_{i}", f"q_{i}", f"q_{i}", f"q_{i}"]
        else:
            first, second = (("a", "aa"), ("b", "bb")) if i == lo else (("b", "bb"), ("a", "aa"))
            raw = [f"n_{lo}_{hi}", f"{first[0]}_{lo}_{hi}", f"{second[0]}_{lo}_{hi}",
                   f"{first[1]}_{lo}_{hi}", f"{second[1]}_{lo}_{hi}", f"ab_{lo}_{hi}"]
        raw += [f"n_{i}", f"s_{i}", f"q_{i}", f"n_{j}", f"s_{j}", f"q_{j}"]
        quoted = [f"'{cols[i]}'", f"'{cols[j]}'"] + [f"CAST({r} AS {wide})" for r in raw]
        return ", ".join(quoted)

    entries = ", ".join(pair(i, j) for i in range(len(cols)) for j in range(len(cols)))
    long = stats.selectExpr(f"stack({len(cols) ** 2}, {entries}) AS (col_a, col_b, {', '.join(fields)})")

    def centred(n, s1, s2, s12):
        # n * sum(xy) - sum(x) * sum(y): n^2 times the population covariance
        return f"({n} * {s12} - {s1} * {s2})"

    own_a, own_b = centred("na", "s1a", "s1a", "q1a"), centred("nb", "s1b", "s1b", "q1b")
    cov, va, vb = centred("n", "sa", "sb", "sab"), centred("n", "sa", "sa", "saa"), centred("n", "sb", "sb", "sbb")
    value = (
        f"CASE WHEN {own_a} > 0 AND {own_b} > 0 AND {va} > 0 AND {vb} > 0 "
        f"THEN CAST({cov} AS DOUBLE) / sqrt(CAST({va} AS DOUBLE) * CAST({vb} AS DOUBLE)) END AS corr"
    )
    return long.selectExpr("col_a", "col_b", value)
