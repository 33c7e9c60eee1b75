"""Customer and campaign features: one-hot levels, interactions, scorecard
logits, Bernoulli outcomes, rewards, arg-max columns and ownership state.

All of these are row-local ``select``s except ownership, which is a running
sum over each customer's steps.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.exprs import row_sum, sigmoid
from vitrine.functions.rand import uniform
from vitrine.functions.text import canonical_level

CUSTOMER_TYPES = ["type_A", "type_B", "type_C"]
REGIONS = ["north", "south", "east", "west"]
ONE_HOT_COLUMNS = ["customer_type_B", "customer_type_C", "region_east", "region_south", "region_west"]
CUSTOMER_FEATURES = ONE_HOT_COLUMNS + ["is_prime_member", "age"]


def one_hot(
    df: DataFrame, col: str, levels: Sequence[str], dropped: str, matched: Column | None = None, label=None
) -> list[Column]:
    """``{col}_{label(level)}`` 0/1 columns for every level except ``dropped``; a
    null or unmatched value gives all zeros. ``label`` defaults to the level."""
    value = matched if matched is not None else F.col(col)
    label = label or (lambda level: level)
    return [
        F.when(value == F.lit(level), 1).otherwise(0).cast("int").alias(f"{col}_{label(level)}")
        for level in levels
        if level != dropped
    ]


def customer_one_hot(profiles: DataFrame) -> DataFrame:
    """customer_id with one-hot customer type (drop type_A) and region (drop north),
    values stripped of blanks and matched case-insensitively."""
    t = canonical_level("customer_type", CUSTOMER_TYPES)
    r = canonical_level("region", REGIONS)
    # Customer types are named by their letter: customer_type_B for type_B.
    cols = one_hot(profiles, "customer_type", CUSTOMER_TYPES, "type_A", t, lambda lv: lv.split("_")[-1])
    cols += one_hot(profiles, "region", REGIONS, "north", r)
    out = profiles.select("customer_id", *cols)
    return out.select("customer_id", *ONE_HOT_COLUMNS)


def customer_features(profiles: DataFrame) -> DataFrame:
    """customer_id + the seven model features (nulls as 0)."""
    oh = customer_one_hot(profiles)
    extra = profiles.select(
        "customer_id",
        F.coalesce(F.col("is_prime_member").cast("double"), F.lit(0.0)).alias("is_prime_member"),
        F.coalesce(F.col("age").cast("double"), F.lit(0.0)).alias("age"),
    )
    return oh.join(extra, "customer_id")


def attach_features(rows: DataFrame, features: DataFrame) -> DataFrame:
    """Left-join customer features; customers without a live profile get zeros."""
    out = rows.join(features, "customer_id", "left")
    return out.select(
        *rows.columns, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in CUSTOMER_FEATURES]
    )


def interaction_name(node: str, feature: str) -> str:
    return f"{node}_x_{feature}"


def interactions_long(df: DataFrame, keys: Sequence[str], nodes: Sequence[str], features: Sequence[str]) -> DataFrame:
    """(keys..., name, value) with value = node indicator * feature for every pair."""
    pairs = [
        F.struct(F.lit(interaction_name(n, f)).alias("name"), (F.col(n) * F.col(f)).cast("double").alias("value"))
        for n in nodes
        for f in features
    ]
    return df.select(*keys, F.explode(F.array(*pairs)).alias("kv")).select(*keys, "kv.name", "kv.value")


class Scorecard:
    """Logit per target = intercept + feature terms + action terms + interaction terms.

    ``rows`` are collected scorecard_weights rows (target, term, action, feature,
    weight). Terms naming an unknown feature or action are skipped.
    """

    def __init__(self, rows: Sequence, features: Sequence[str], actions: Sequence[str]):
        self.features = set(features)
        self.actions = set(actions)
        self.terms: dict[str, list] = {}
        for r in rows:
            self.terms.setdefault(r["target"], []).append(r)
        self.targets = sorted(self.terms)

    def logit(self, target: str, indicator=None) -> Column:
        """``indicator(node)`` gives the node column to use (default: column named node)."""
        ind = indicator or (lambda n: F.col(n))
        parts = []
        for r in self.terms[target]:
            w = F.lit(float(r["weight"]))
            term, action, feature = r["term"], r["action"], r["feature"]
            if term == "intercept":
                parts.append(w)
            elif term == "feature" and feature in self.features:
                parts.append(w * F.col(feature))
            elif term == "action" and action in self.actions:
                parts.append(w * ind(action))
            elif term == "interaction" and action in self.actions and feature in self.features:
                parts.append(w * ind(action) * F.col(feature))
        return row_sum(parts, null_as_zero=False).cast("double") if parts else F.lit(0.0)

    def long_logits(self, df: DataFrame, keys: Sequence[str], indicator=None) -> DataFrame:
        """(keys..., target, logit, probability) for every target."""
        cells = [F.struct(F.lit(t).alias("target"), self.logit(t, indicator).alias("logit")) for t in self.targets]
        out = df.select(*keys, F.explode(F.array(*cells)).alias("c")).select(*keys, "c.target", "c.logit")
        return out.withColumn("probability", sigmoid("logit"))


def bernoulli(df: DataFrame, prob_col: str, keys: Sequence[str], seed: int, out_col: str = "outcome") -> DataFrame:
    """outcome = 1 when a seeded uniform of (seed, keys) is below the probability."""
    return df.withColumn(out_col, (uniform(f"{seed}:outcome", *keys) < F.col(prob_col)).cast("int"))


def weighted_row_sum(weights: Mapping[str, float]) -> Column:
    """sum(column * weight) over the mapping; absent weights count 0."""
    return row_sum([F.col(c) * F.lit(float(w)) for c, w in weights.items()]) if weights else F.lit(0.0)


def ownership(steps: DataFrame, products: Sequence[str]) -> DataFrame:
    """(customer_id, step, product, owned_t, owned_t_minus_1, y, single_t) with
    owned_t the running sum of purchases up to and including the step."""
    upto = Window.partitionBy("customer_id").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = steps.select(
        "customer_id",
        "step",
        *[F.col(f"purchased_{p}").cast("long").alias(f"_y_{p}") for p in products],
        *[F.sum(F.col(f"purchased_{p}").cast("long")).over(upto).alias(f"_o_{p}") for p in products],
    )
    cells = [
        F.struct(F.lit(p).alias("product"), F.col(f"_o_{p}").alias("owned_t"), F.col(f"_y_{p}").alias("y"))
        for p in products
    ]
    out = running.select("customer_id", "step", F.explode(F.array(*cells)).alias("c")).select(
        "customer_id", "step", "c.product", "c.owned_t", "c.y"
    )
    return out.select(
        "customer_id",
        "step",
        "product",
        "owned_t",
        (F.col("owned_t") - F.col("y")).alias("owned_t_minus_1"),
        "y",
        F.least(F.col("owned_t"), F.lit(1).cast("long")).alias("single_t"),
    )


def pick_uniform(choices: Sequence[str], u: Column) -> Column:
    """One of ``choices`` with equal probability from a uniform in [0, 1)."""
    idx = F.least(F.floor(u * F.lit(len(choices))).cast("int"), F.lit(len(choices) - 1)) + 1
    return F.element_at(F.array(*[F.lit(c) for c in choices]), idx)
