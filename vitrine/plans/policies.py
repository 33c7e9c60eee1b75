"""What promotion policies earn and do, estimated from the campaign log: the value of
policies that were not followed, the uplift of each promotion, and whether the
weights behind such estimates balance the customers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.exprs import row_sum
from vitrine.operators.features import CUSTOMER_FEATURES
from vitrine.plans.base import steps
from vitrine.plans.campaign import FEATURES_SQL, STEP_REWARDS_SQL, eligible_rewards, featured_steps, scorecard_rewards, step_rewards
from vitrine.plans.hierarchies import ACTIONABLE_CLOSURE_SQL, NODE_COLUMNS, action_tree
from vitrine.plans.learning import modelled_rewards
from vitrine.plans.weighting import (
    ELIGIBILITY_RENORMALISED_PROPENSITY_SQL,
    TRUNCATED_IPW_OBSERVED_SQL,
    eligibility_renormalised_propensity,
    observed_weights,
)
from vitrine.session import checkpointed
from vitrine.sources.inputs import ACTIONS, ELIGIBILITY_COLUMNS, PRODUCTS, STEP_ROWS_SQL, with_ctes

STEP = ["customer_id", "step"]


def _logged_eligible(rows: DataFrame) -> DataFrame:
    """The step rows whose logged action is one of the six and was eligible."""
    own = reduce(lambda c, a: c.when(F.col("action") == a[0], F.col(a[1])), zip(ACTIONS, ELIGIBILITY_COLUMNS, strict=True), F.when(F.lit(False), 0))
    return rows.where(own == 1)


def logged_decisions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Step rows with an eligible logged action: customer features, eligibility, the reward
    ``r``, the action's propensity ``p``, and ``best``, the scorecard's choice."""
    tree = action_tree(spark, table_dir)
    best = F.array_min(eligible_rewards(scorecard_rewards(spark, table_dir, tree)))["action"]
    rows = _logged_eligible(featured_steps(spark, table_dir)).withColumn("best", best)
    rewards = step_rewards(spark, table_dir).select(*STEP, F.col("net_reward").alias("r"))
    shares = eligibility_renormalised_propensity(spark, table_dir).withColumnRenamed("p_adjusted", "p")
    return checkpointed(rows.join(rewards, STEP).join(shares, [*STEP, "action"]))


def _chances() -> dict[str, Column]:
    """The probability with which each policy takes the logged action of a row."""
    return {
        "optimal_scorecard": (F.col("best") == F.col("action")).cast("double"),
        "uniform_random": 1 / row_sum(ELIGIBILITY_COLUMNS),
        "logged": F.col("p"),
    }


def off_policy_value(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean reward a step that always taking the scorecard's best action, a random eligible
    action, or the logged actions would earn, by inverse propensity weights."""
    weights = F.array(*[F.struct(F.lit(name).alias("policy"), (chance / F.col("p")).alias("w")) for name, chance in _chances().items()])
    each = logged_decisions(spark, table_dir).select("r", F.explode(weights).alias("c")).select("c.policy", "c.w", (F.col("c.w") * F.col("r")).alias("wr"))
    return each.groupBy("policy").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("w") > 0).alias("matched"),
        (F.sum("wr") / F.count("*")).alias("value"),
        F.try_divide(F.sum("wr"), F.sum("w")).alias("normalised_value"),
        (F.stddev_samp("wr") / F.sqrt(F.count("*"))).alias("standard_error"),
    )


_CHOSEN = "CASE d.action " + " ".join(f"WHEN '{a}' THEN d.{e}" for a, e in zip(ACTIONS, ELIGIBILITY_COLUMNS, strict=True)) + " END = 1"
_FEATURE_VALUE = "CASE w.feature " + " ".join(f"WHEN '{f}' THEN o.{f}" for f in CUSTOMER_FEATURES) + " END"

OFF_POLICY_VALUE_SQL = with_ctes(
    f"""
SELECT policy, count(*) AS n, count(*) FILTER (w > 0) AS matched, sum(w * r) / count(*) AS value,
  sum(w * r) / nullif(sum(w), 0) AS normalised_value, stddev_samp(w * r) / sqrt(count(*)) AS standard_error
FROM (
  SELECT 'optimal_scorecard' AS policy, r, CASE WHEN best = action THEN 1 / p ELSE 0 END AS w FROM d
  UNION ALL SELECT 'uniform_random', r, 1.0 / ({' + '.join(ELIGIBILITY_COLUMNS)}) / p FROM d
  UNION ALL SELECT 'logged', r, 1.0 FROM d) GROUP BY policy""",
    s=STEP_ROWS_SQL,
    fe=FEATURES_SQL,
    ac=ACTIONABLE_CLOSURE_SQL,
    rw=STEP_REWARDS_SQL,
    rp=ELIGIBILITY_RENORMALISED_PROPENSITY_SQL,
    o="\nUNION ALL\n".join(
        f"SELECT s.customer_id, s.step, '{a}' AS option, {', '.join(f'coalesce(fe.{f}, 0) AS {f}' for f in CUSTOMER_FEATURES)} "
        f"FROM s LEFT JOIN fe USING (customer_id) WHERE s.{e} = 1"
        for a, e in zip(ACTIONS, ELIGIBILITY_COLUMNS, strict=True)
    ),
    lg=f"""
SELECT o.customer_id, o.step, o.option, w.target, sum(w.weight
    * CASE WHEN w.term IN ('feature', 'interaction') THEN {_FEATURE_VALUE} ELSE 1 END
    * CASE WHEN w.term IN ('action', 'interaction') THEN CAST(ac.node IS NOT NULL AS INTEGER) ELSE 1 END) AS logit
FROM o CROSS JOIN scorecard_weights w
LEFT JOIN (SELECT DISTINCT node, ancestor FROM ac WHERE ancestor IN ({', '.join(f"'{n}'" for n in NODE_COLUMNS)})) ac
  ON ac.node = o.option AND ac.ancestor = w.action
GROUP BY ALL""",
    ex="""
SELECT customer_id, step, option, sum(coalesce(h.value, 0) / (1 + exp(-logit)))
    - coalesce((SELECT max(value) FROM hierarchy_values c WHERE c.tree = 'action' AND c.kind = 'cost' AND c.node = option), 0) AS reward
FROM lg LEFT JOIN (SELECT DISTINCT node, value FROM hierarchy_values WHERE tree = 'product' AND kind = 'reward') h ON h.node = target
GROUP BY customer_id, step, option""",
    be="SELECT customer_id, step, first(option ORDER BY reward DESC, option) AS best FROM ex GROUP BY customer_id, step",
    d=f"""
SELECT d.*, rw.net_reward AS r, rp.p_adjusted AS p, be.best FROM s d JOIN rw USING (customer_id, step)
JOIN rp ON rp.customer_id = d.customer_id AND rp.step = d.step AND rp.action = d.action
JOIN be ON be.customer_id = d.customer_id AND be.step = d.step WHERE {_CHOSEN}""",
)


def doubly_robust_value(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean reward a step under the scorecard's best and under random eligible actions:
    what the purchase models expect, corrected by the weighted error that these models
    make on the logged actions."""
    expected = modelled_rewards(spark, table_dir, action_tree(spark, table_dir))
    rows = logged_decisions(spark, table_dir).withColumns({f"_q_{a}": q for a, q in expected.items()})

    def mean_over(chance: dict[str, Column]) -> Column:
        return row_sum([chance[a] * F.col(f"_q_{a}") for a in ACTIONS])

    eligible = dict(zip(ACTIONS, map(F.col, ELIGIBILITY_COLUMNS), strict=True))
    direct = {
        "optimal_scorecard": mean_over({a: (F.col("best") == a).cast("double") for a in ACTIONS}),
        "uniform_random": mean_over(eligible) / row_sum(ELIGIBILITY_COLUMNS),
    }
    error = F.col("r") - mean_over({a: (F.col("action") == a).cast("double") for a in ACTIONS})
    cells = [
        F.struct(F.lit(name).alias("policy"), value.alias("direct"), (_chances()[name] / F.col("p") * error).alias("residual"))
        for name, value in direct.items()
    ]
    return rows.select(F.explode(F.array(*cells)).alias("c")).select("c.*").groupBy("policy").agg(
        F.count("*").alias("n"),
        F.avg("direct").alias("direct_value"),
        F.avg("residual").alias("correction"),
        (F.avg("direct") + F.avg("residual")).alias("value"),
        (F.stddev_samp(F.col("direct") + F.col("residual")) / F.sqrt(F.count("*"))).alias("standard_error"),
    )


def promotion_uplift(spark: SparkSession, table_dir: str) -> DataFrame:
    """How much each promotion raises the share of steps with a purchase of each product over
    no action, among steps eligible for both, weighted against the choice of customers."""
    shares = eligibility_renormalised_propensity(spark, table_dir).withColumnRenamed("p_adjusted", "p")
    rows = _logged_eligible(steps(spark, table_dir)).where("eligibility_noaction = 1").join(shares, [*STEP, "action"])
    compared = [
        F.when((F.col(e) == 1) & F.col("action").isin(a, "NoAction"), F.lit(a))
        for a, e in zip(ACTIONS, ELIGIBILITY_COLUMNS, strict=True)
        if a != "NoAction"
    ]
    each = rows.withColumn("_promotion", F.explode(F.array_compact(F.array(*compared)))).withColumn("_treated", F.col("action") != "NoAction")

    def rate(product: str, treated: bool) -> Column:
        weight = F.when(F.col("_treated") == treated, 1 / F.col("p"))
        return F.try_divide(F.sum(F.when(F.col(f"purchased_{product}") > 0, weight).otherwise(weight * 0)), F.sum(weight))

    cells = [F.struct(F.lit(p).alias("product"), rate(p, True).alias("treated_rate"), rate(p, False).alias("control_rate")) for p in PRODUCTS]
    found = each.groupBy("_promotion").agg(
        F.count_if("_treated").alias("n_treated"), F.count_if(~F.col("_treated")).alias("n_control"), F.array(*cells).alias("_rates")
    )
    found = found.select("*", F.explode("_rates").alias("_r")).select(F.col("_promotion").alias("action"), "n_treated", "n_control", "_r.*")
    wanted = spark.createDataFrame([(a, p) for a in ACTIONS if a != "NoAction" for p in PRODUCTS], "action string, product string")
    return wanted.join(found, ["action", "product"], "left").fillna(0, ["n_treated", "n_control"]).select(
        "action", "product", "n_treated", "n_control", "treated_rate", "control_rate", (F.col("treated_rate") - F.col("control_rate")).alias("uplift")
    )


PROMOTION_UPLIFT_SQL = with_ctes(
    """
SELECT g.action, g.product, count(*) FILTER (c.treated) AS n_treated, count(*) FILTER (NOT c.treated) AS n_control,
  sum(c.y / c.p) FILTER (c.treated) / sum(1 / c.p) FILTER (c.treated) AS treated_rate,
  sum(c.y / c.p) FILTER (NOT c.treated) / sum(1 / c.p) FILTER (NOT c.treated) AS control_rate,
  treated_rate - control_rate AS uplift
FROM g LEFT JOIN c ON c.promotion = g.action AND c.product = g.product GROUP BY g.action, g.product""",
    s=STEP_ROWS_SQL,
    rp=ELIGIBILITY_RENORMALISED_PROPENSITY_SQL,
    g=" UNION ALL ".join(f"SELECT '{a}' AS action, '{p}' AS product" for a in ACTIONS if a != "NoAction" for p in PRODUCTS),
    c="\nUNION ALL\n".join(
        f"SELECT '{a}' AS promotion, '{p}' AS product, s.action = '{a}' AS treated, CAST(s.purchased_{p} > 0 AS INTEGER) AS y, rp.p_adjusted AS p "
        f"FROM s JOIN rp USING (customer_id, step, action) WHERE s.{e} = 1 AND s.eligibility_noaction = 1 AND s.action IN ('{a}', 'NoAction')"
        for a, e in zip(ACTIONS, ELIGIBILITY_COLUMNS, strict=True)
        if a != "NoAction"
        for p in PRODUCTS
    ),
)


def covariate_balance(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per action taken and customer feature: its mean over all steps, over the action's, and
    over these under the truncated weights, and both gaps in standard deviations."""
    rows = checkpointed(featured_steps(spark, table_dir).join(observed_weights(spark, table_dir).select(*STEP, "weight"), STEP))
    overall = rows.agg(*[x for f in CUSTOMER_FEATURES for x in (F.avg(f).alias(f"_all_{f}"), F.stddev_pop(f).alias(f"_sd_{f}"))])
    cells = [
        F.struct(F.lit(f).alias("feature"), F.avg(f).alias("raw"), (F.sum(F.col("weight") * F.col(f)) / F.sum("weight")).alias("weighted"))
        for f in CUSTOMER_FEATURES
    ]
    means = rows.groupBy("action").agg(F.count("*").alias("n"), F.array(*cells).alias("_means")).crossJoin(overall)
    spread = F.array(*[F.struct(F.col(f"_all_{f}").alias("mean"), F.nullif(F.col(f"_sd_{f}"), F.lit(0.0)).alias("sd")) for f in CUSTOMER_FEATURES])
    each = means.select("action", "n", F.explode(F.arrays_zip(F.col("_means").alias("own"), spread.alias("all"))).alias("c"))
    return each.select(
        "action",
        "c.own.feature",
        "n",
        F.col("c.all.mean").alias("mean_all"),
        F.col("c.own.raw").alias("mean_raw"),
        F.col("c.own.weighted").alias("mean_weighted"),
        ((F.col("c.own.raw") - F.col("c.all.mean")) / F.col("c.all.sd")).alias("gap_raw"),
        ((F.col("c.own.weighted") - F.col("c.all.mean")) / F.col("c.all.sd")).alias("gap_weighted"),
    )


COVARIATE_BALANCE_SQL = with_ctes(
    """
SELECT x.action, x.feature, count(*) AS n, a.mean AS mean_all, avg(x.value) AS mean_raw,
  sum(x.weight * x.value) / sum(x.weight) AS mean_weighted,
  (avg(x.value) - a.mean) / nullif(a.sd, 0) AS gap_raw,
  (sum(x.weight * x.value) / sum(x.weight) - a.mean) / nullif(a.sd, 0) AS gap_weighted
FROM x JOIN (SELECT feature, avg(value) AS mean, stddev_pop(value) AS sd FROM x GROUP BY feature) a USING (feature)
GROUP BY x.action, x.feature, a.mean, a.sd""",
    w=TRUNCATED_IPW_OBSERVED_SQL,
    fe=FEATURES_SQL,
    x="\nUNION ALL\n".join(
        f"SELECT w.action, w.weight, '{f}' AS feature, CAST(coalesce(fe.{f}, 0) AS DOUBLE) AS value FROM w LEFT JOIN fe USING (customer_id)"
        for f in CUSTOMER_FEATURES
    ),
)
