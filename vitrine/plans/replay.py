"""The campaign log replayed step by step: what a policy that learns as it goes would have chosen."""

from __future__ import annotations

import os
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.exprs import row_sum
from vitrine.functions.rand import uniform
from vitrine.operators import features as feat
from vitrine.operators import weights
from vitrine.operators.logistic_updates import LogisticModels
from vitrine.plans.base import SEED, live_profiles
from vitrine.plans.campaign import eligible_rewards, expected_rewards, product_rewards
from vitrine.plans.hierarchies import action_tree
from vitrine.plans.learning import design_columns, logit_under
from vitrine.plans.weighting import stratified_steps
from vitrine.session import checkpointed, run_dir
from vitrine.sources import store
from vitrine.sources.inputs import ACTIONS, ELIGIBILITY_COLUMNS, PRODUCTS, PURCHASE_COLUMNS

EXPLORED = 0.1


def weighted_by_step(rows: DataFrame, lower: float = 0.01, upper: float = 0.85) -> DataFrame:
    """``rows`` with the truncated inverse propensity weight of the action taken, from the rows
    of the same step alone."""
    # A stratum of one step is a stratum of its own.
    own = rows.withColumn("_cell", F.concat_ws(":", "step", "stratum"))
    wide = weights.wide_propensities(weights.stratum_shares(own, "_cell", "action"), "_cell", "action", ACTIONS)
    allowed = [F.col(f"_p{i}") * F.col(e) for i, e in enumerate(ELIGIBILITY_COLUMNS)]
    taken = F.coalesce(*[F.when(F.col("action") == a, allowed[i]) for i, a in enumerate(ACTIONS)], F.lit(0.0))
    counts = rows.groupBy("step", "action").agg(F.count("*").alias("_n"))
    shares = counts.select("step", "action", (F.col("_n") / F.sum("_n").over(Window.partitionBy("step"))).alias("_share"))
    raw = F.when(taken > 0, F.col("_share") * row_sum(allowed) / taken).otherwise(1e6)
    joined = own.join(wide, "_cell").join(shares, ["step", "action"]).withColumn("_raw", raw)
    return weights.clip_to_quantiles(checkpointed(joined.select(*rows.columns, "_raw")), "_raw", "weight", lower, upper, ["step"]).drop("_raw")


def causal_bandit_replay(spark: SparkSession, table_dir: str, state_dir: str | None = None, seed: int = SEED) -> DataFrame:
    """For every step row after the first step, the promotion that purchase models of the
    earlier steps choose, or with probability 0.1 a random eligible one.

    Models are stored as ``state_dir/step=....json`` after each step; a run with the
    ``state_dir`` of an earlier one takes them from there."""
    work = state_dir or run_dir(spark, "bandit_replay")
    tree = action_tree(spark, table_dir)
    nodes, people = tree.node_columns, list(feat.CUSTOMER_FEATURES)
    rows = feat.attach_features(weighted_by_step(stratified_steps(spark, table_dir)), feat.customer_features(live_profiles(spark, table_dir)))
    bought = [(F.col(c) > 0).cast("double").alias(c) for c in PURCHASE_COLUMNS]
    wide = tree.expand(rows).select("customer_id", "step", "weight", *people, *nodes, *ELIGIBILITY_COLUMNS, *bought)
    path = os.path.join(run_dir(spark, "bandit_rows"), "rows")
    wide.hint("rebalance", "step").write.partitionBy("step").parquet(path)
    data = spark.read.parquet(path)

    def design(arrays: list[np.ndarray]) -> np.ndarray:
        """An intercept, then ``design_columns``."""
        person, active = np.column_stack(arrays[: len(people)]).astype(float), np.column_stack(arrays[len(people) :]).astype(float)
        both = (active[:, :, None] * person[:, None, :]).reshape(len(person), -1)
        return np.column_stack([np.ones(len(person)), person, active, both])

    names = ["intercept", *design_columns(nodes)]
    sizes = [50.0 if name == "age" or name.endswith("_x_age") else 1.0 for name in names]
    rewards = {column.removeprefix("purchased_"): r for column, r in product_rewards(spark, table_dir).items()}
    models, parts = LogisticModels.unfitted(len(PRODUCTS), sizes), []
    order = [r["step"] for r in data.select("step").distinct().orderBy("step").collect()]
    for step, following in zip(order, order[1:], strict=False):
        stored = os.path.join(work, f"step={step}.json")
        if store.exists(spark, stored):
            models = LogisticModels.from_json(store.read_json(spark, stored))
        else:
            models = models.updated(data.where(F.col("step") == step), [*people, *nodes], PURCHASE_COLUMNS, "weight", design)
            store.write_json(spark, stored, models.to_json())
        coefs = {p: dict(zip(names, theta, strict=True)) for p, theta in zip(PRODUCTS, models.theta.tolist(), strict=True)}
        expected = expected_rewards(tree, lambda action, c=coefs: {p: logit_under(c[p], tree.active_nodes(action)) for p in PRODUCTS}, rewards)
        parts.append(data.where(F.col("step") == following).select("customer_id", "step", eligible_rewards(expected).alias("options")))
    if not parts:
        return spark.createDataFrame([], "customer_id bigint, step int, action string, explored boolean, expected_reward double")
    options = reduce(DataFrame.unionByName, parts).where(F.size("options") > 0)
    drawn = F.floor(uniform(f"{seed}:replayed choice", "customer_id", "step") * F.size("options")).cast("int")
    explored = uniform(f"{seed}:replayed exploration", "customer_id", "step") < EXPLORED
    chosen = F.when(explored, F.get("options", drawn)).otherwise(F.array_min("options"))
    found = options.select("customer_id", "step", chosen.alias("_c"), explored.alias("explored"))
    return found.select("customer_id", "step", "_c.action", "explored", (-F.col("_c.loss")).alias("expected_reward"))
