"""Configurable cleaning: null flags, imputation, category merging, whitelists,
frequency capping, rare-row removal, target columns and decimal conversion.

Every step is one ``select`` over the input; level counts for several columns
are one aggregation over an unpivoted (col_name, value) view instead of one
job per column.

Null rule: a null level is never rare. Capping leaves nulls alone and rare-row
removal keeps rows whose value is null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.session import small_or_shuffled

UNKNOWN = "Other/Unknown"


def present(df: DataFrame, cols: Sequence[str]) -> list[str]:
    """Configured columns that exist in ``df`` (absent ones are skipped)."""
    have = set(df.columns)
    return [c for c in cols if c in have]


def add_null_flags(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``{c}_isnull`` = 1 when c is null, else 0 (computed before any filling)."""
    flags = []
    for c in present(df, cols):
        flags.append(F.when(F.col(c).isNull(), 1).otherwise(0).cast("int").alias(f"{c}_isnull"))
    return df.select("*", *flags)


def impute(df: DataFrame, numeric: Sequence[str] = (), categorical: Sequence[str] = (), fill: str = UNKNOWN) -> DataFrame:
    """Numeric nulls (and NaN) -> 0 in the column's own type; text nulls -> ``fill``."""
    num, cat = set(present(df, numeric)), set(present(df, categorical))
    types = dict(df.dtypes)
    out = []
    for c in df.columns:
        if c in num:
            val = F.col(c)
            if types[c] in ("double", "float"):
                val = F.when(F.isnan(c), None).otherwise(val)
            out.append(F.coalesce(val, F.lit(0).cast(types[c])).alias(c))
        elif c in cat:
            out.append(F.coalesce(F.col(c), F.lit(fill)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def merge_expr(col: str, groups: Mapping[str, Sequence[str]]) -> Column | None:
    """First matching group wins; other values (null included) unchanged."""
    expr = None
    for target, sources in groups.items():
        cond = F.col(col).isin(list(sources))
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return None if expr is None else expr.otherwise(F.col(col))


def merge_categories(df: DataFrame, merges: Mapping[str, Mapping[str, Sequence[str]]]) -> DataFrame:
    """Apply ``{col: {target: [sources]}}``; an empty map leaves the column unchanged."""
    exprs = {c: merge_expr(c, g) for c, g in merges.items() if c in df.columns}
    return df.select(*[(exprs[c].alias(c) if exprs.get(c) is not None else F.col(c)) for c in df.columns])


def apply_whitelist(df: DataFrame, whitelists: Mapping[str, tuple[str, Sequence[str]]]) -> DataFrame:
    """``{col: (target, labels)}``: listed labels kept, everything else (null too) -> target."""
    out = []
    for c in df.columns:
        if c in whitelists:
            target, labels = whitelists[c]
            out.append(F.when(F.col(c).isin(list(labels)), F.col(c)).otherwise(F.lit(target)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def add_targets(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """``target_{value lower, blanks as _}`` = 1 when col equals value exactly, else 0 (null too)."""
    from vitrine.functions.text import column_name_for

    return df.select(
        "*", *[F.when(F.col(col) == F.lit(v), 1).otherwise(0).cast("int").alias(column_name_for(v)) for v in values]
    )


def decimals_to_double(df: DataFrame) -> DataFrame:
    """Every DecimalType column becomes DOUBLE; the rest keep type and value."""
    return df.select(
        *[
            F.col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, T.DecimalType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def unpivot_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(col_name, value) rows, value cast to text, one per input row and column."""
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("col_name"), F.col(c).cast("string").alias("value")) for c in cols])
        ).alias("_kv")
    ).select("_kv.col_name", "_kv.value")


def level_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(col_name, value, count) for non-null levels of several columns, one pass."""
    return (
        unpivot_text(df, present(df, cols)).where(F.col("value").isNotNull()).groupBy("col_name", "value").count()
    )


def rare_levels(df: DataFrame, thresholds: Mapping[str, Column | int | float]) -> DataFrame:
    """(col_name, value, count) of non-null levels with count < threshold of their column.

    A threshold may be a Column computed from the same data (e.g. a share of the
    row count); it is evaluated inside the plan.
    """
    counts = level_counts(df, list(thresholds))
    cond = None
    for c, t in thresholds.items():
        t = t if isinstance(t, Column) else F.lit(t)
        term = (F.col("col_name") == F.lit(c)) & (F.col("count") < t)
        cond = term if cond is None else cond | term
    return counts.where(cond)


def _rare_for(rare: DataFrame, col: str) -> DataFrame:
    return rare.where(F.col("col_name") == F.lit(col)).select(F.col("value").alias("_rare_value")).distinct()


def cap_levels(df: DataFrame, rare: DataFrame, cols: Sequence[str], replacement: str = UNKNOWN) -> DataFrame:
    """Replace rare levels (from ``rare``: col_name, value) by ``replacement``; nulls stay."""
    out = df
    for c in present(df, cols):
        r = _rare_for(rare, c).withColumn("_is_rare", F.lit(True))
        out = (
            out.join(r, F.col(c).cast("string") == F.col("_rare_value"), "left")
            .withColumn(c, F.when(F.col("_is_rare"), F.lit(replacement)).otherwise(F.col(c)))
            .drop("_rare_value", "_is_rare")
        )
    return out.select(*df.columns)


def drop_rare_rows(df: DataFrame, rare: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows whose value is rare in any of ``cols``; null values are kept."""
    out = df
    for c in present(df, cols):
        out = out.join(_rare_for(rare, c), F.col(c).cast("string") == F.col("_rare_value"), "left_anti")
    return out


def share_threshold(n: Column, share: float, minimum: float | None = 2, round_down: bool = True) -> Column:
    """``max(minimum, floor(share * n))`` (or without floor) as a Column."""
    t = F.lit(float(share)) * n
    if round_down:
        t = F.floor(t)
    if minimum is not None:
        t = F.greatest(F.lit(minimum), t)
    return t


def with_row_count(df: DataFrame, name: str = "_n") -> DataFrame:
    """Attach the total row count as a column (one-row aggregate cross-joined back)."""
    return df.crossJoin(df.agg(F.count("*").alias(name)))


@dataclass
class CleaningConfig:
    """Steps of the cleaning preprocessor, applied in this order."""

    null_flags: Sequence[str] = ()
    impute_numeric: Sequence[str] = ()
    impute_categorical: Sequence[str] = ()
    merges: Mapping[str, Mapping[str, Sequence[str]]] = field(default_factory=dict)
    whitelists: Mapping[str, tuple[str, Sequence[str]]] = field(default_factory=dict)
    # column -> (share of rows, minimum count); levels below are capped / removed
    cap: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    cleanup: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    targets: Mapping[str, Sequence[str]] = field(default_factory=dict)
    decimals_to_double: bool = True


class CleaningPreprocessor:
    """Config-driven cleaning with fitted rare-level state.

    ``counts_on='stage'`` (default) counts levels on the data as it stands when
    each step runs: cap levels after imputation/merge/whitelist, cleanup levels
    after capping. ``counts_on='raw'`` counts both on the unmodified input.
    The fitted state is a DataFrame ``(col_name, value, kind)`` with kind
    ``cap`` or ``cleanup``.
    """

    def __init__(self, config: CleaningConfig, counts_on: str = "stage"):
        if counts_on not in ("stage", "raw"):
            raise ValueError("counts_on must be 'stage' or 'raw'")
        self.config = config
        self.counts_on = counts_on
        self.state: DataFrame | None = None

    def _row_local(self, df: DataFrame) -> DataFrame:
        c = self.config
        out = add_null_flags(df, c.null_flags)
        out = impute(out, c.impute_numeric, c.impute_categorical)
        out = merge_categories(out, c.merges)
        return apply_whitelist(out, c.whitelists)

    @staticmethod
    def _rare(df: DataFrame, spec: Mapping[str, tuple[float, float]], kind: str) -> DataFrame:
        cols = present(df, list(spec))
        if not cols:
            return df.sparkSession.createDataFrame([], "col_name string, value string, kind string")
        n = df.agg(F.count("*").alias("_n"))
        thresholds = {c: share_threshold(F.col("_n"), s, m) for c, (s, m) in spec.items() if c in cols}
        counts = level_counts(df, cols).crossJoin(n)
        cond = None
        for c, t in thresholds.items():
            term = (F.col("col_name") == F.lit(c)) & (F.col("count") < t)
            cond = term if cond is None else cond | term
        return counts.where(cond).select("col_name", "value", F.lit(kind).alias("kind"))

    def fit(self, df: DataFrame) -> "CleaningPreprocessor":
        c = self.config
        if self.counts_on == "raw":
            cap = self._rare(df, c.cap, "cap")
            cleanup = self._rare(df, c.cleanup, "cleanup")
        else:
            staged = self._row_local(df)
            cap = self._rare(staged, c.cap, "cap")
            capped = cap_levels(staged, cap, list(c.cap))
            cleanup = self._rare(capped, c.cleanup, "cleanup")
        self.state = cap.unionByName(cleanup)
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        if self.state is None:
            raise RuntimeError("fit must run before transform")
        c = self.config
        out = self._row_local(df)
        out = cap_levels(out, self.state.where(F.col("kind") == "cap"), list(c.cap))
        out = drop_rare_rows(out, self.state.where(F.col("kind") == "cleanup"), list(c.cleanup))
        for col, values in c.targets.items():
            if col in out.columns:
                out = add_targets(out, col, values)
        if c.decimals_to_double:
            out = decimals_to_double(out)
        return out

    def fit_transform(self, df: DataFrame) -> DataFrame:
        return self.fit(df).transform(df)


def stateless_cleaning(
    df: DataFrame,
    impute_numeric: Sequence[str] = (),
    impute_categorical: Sequence[str] = (),
    merges: Mapping[str, Mapping[str, Sequence[str]]] | None = None,
    cap: Mapping[str, Column | float] | None = None,
    cleanup: Mapping[str, Column | float] | None = None,
) -> DataFrame:
    """Impute -> merge -> cap -> cleanup, counting levels on the data produced by
    the previous step. ``cap``/``cleanup`` map a column to its count threshold,
    a number or a Column over a ``_n`` row-count column that is provided here."""
    out = add_null_flags(df, list(impute_numeric) + list(impute_categorical))
    out = impute(out, impute_numeric, impute_categorical)
    out = merge_categories(out, merges or {})
    if cap:
        out = cap_to_frequent(out, cap)
    if cleanup:
        out = keep_frequent_rows(out, cleanup)
    return out


def _with_frequent(df: DataFrame, thresholds: Mapping[str, Column | float]) -> DataFrame:
    """``df`` with ``_often_{c}`` per column: true where its value occurs at least as often
    as its threshold. Frequent levels are few where rare ones can be as many as rows, so
    it is the frequent ones that are joined."""
    counts = level_counts(df, list(thresholds)).crossJoin(df.agg(F.count("*").alias("_n")))
    enough = F.lit(False)
    for c, t in thresholds.items():
        enough = enough | ((F.col("col_name") == c) & (F.col("count") >= (t if isinstance(t, Column) else F.lit(t))))
    frequent = small_or_shuffled(counts.where(enough).select("col_name", "value"))
    out = df
    for c in thresholds:
        levels = frequent.where(F.col("col_name") == c).select(F.col("value").alias("_value"), F.lit(True).alias(f"_often_{c}"))
        out = out.join(levels, F.col(c).cast("string") == F.col("_value"), "left").drop("_value")
    return out


def cap_to_frequent(df: DataFrame, thresholds: Mapping[str, Column | float], replacement: str = UNKNOWN) -> DataFrame:
    """Replaces levels with fewer rows than their column's threshold (a number or a Column
    over ``_n``, the row count) by ``replacement``; nulls stay."""
    thresholds = {c: thresholds[c] for c in present(df, list(thresholds))}
    capped = {c: F.when(F.col(c).isNull() | F.col(f"_often_{c}"), F.col(c)).otherwise(replacement) for c in thresholds}
    return _with_frequent(df, thresholds).withColumns(capped).select(*df.columns)


def keep_frequent_rows(df: DataFrame, thresholds: Mapping[str, Column | float]) -> DataFrame:
    """Drops rows whose value has fewer rows than the threshold in any of the columns; null
    values are kept. Thresholds as in ``cap_to_frequent``."""
    thresholds = {c: thresholds[c] for c in present(df, list(thresholds))}
    out = _with_frequent(df, thresholds)
    for c in thresholds:
        out = out.where(F.col(c).isNull() | F.col(f"_often_{c}"))
    return out.select(*df.columns)
