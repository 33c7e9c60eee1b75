"""Campaign-step jobs: customer features, scorecard outcomes, rewards and the
static policies (optimal under the scorecard, uniform random)."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.exprs import arg_max_name, row_sum, sigmoid
from vitrine.functions.rand import normal, uniform, uniform_sql
from vitrine.functions.text import STRIP_SQL
from vitrine.functions.windows import first_per_key
from vitrine.operators import features as feat
from vitrine.operators.hierarchy import ActionTree
from vitrine.plans.base import SEED, live_profiles, steps, table
from vitrine.plans.hierarchies import ACTIONABLE_CLOSURE_SQL, NODE_COLUMNS, action_tree, expanded_steps
from vitrine.sources.inputs import (
    ACTIONS,
    CURRENT_PROFILES_SQL,
    ELIGIBILITY_COLUMNS,
    PRODUCTS,
    PURCHASE_COLUMNS,
    STEP_ROWS_SQL,
    with_ctes,
)
from vitrine.sources.tables import collect_bounded

MAX_SCORECARD_ROWS = 100_000


def one_hot_customer_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """One-hot customer type (drop type_A) and region (drop north) of live customers."""
    return feat.customer_one_hot(live_profiles(spark, table_dir))


def _level_sql(col, levels):
    key = f"lower({STRIP_SQL.format(c=col)})"
    return "CASE " + " ".join(f"WHEN {key} = '{lv.lower()}' THEN '{lv}'" for lv in levels) + " END"


FEATURES_SQL = f"""
SELECT customer_id,
  CAST(coalesce(t = 'type_B', false) AS INTEGER) AS customer_type_B,
  CAST(coalesce(t = 'type_C', false) AS INTEGER) AS customer_type_C,
  CAST(coalesce(r = 'east', false) AS INTEGER) AS region_east,
  CAST(coalesce(r = 'south', false) AS INTEGER) AS region_south,
  CAST(coalesce(r = 'west', false) AS INTEGER) AS region_west,
  coalesce(CAST(is_prime_member AS DOUBLE), 0.0) AS is_prime_member,
  coalesce(CAST(age AS DOUBLE), 0.0) AS age
FROM (SELECT *, {_level_sql('customer_type', feat.CUSTOMER_TYPES)} AS t, {_level_sql('region', feat.REGIONS)} AS r
      FROM ({CURRENT_PROFILES_SQL}))"""

ONE_HOT_CUSTOMER_FEATURES_SQL = with_ctes(
    "SELECT customer_id, customer_type_B, customer_type_C, region_east, region_south, region_west FROM fe",
    fe=FEATURES_SQL,
)

# Step rows with the seven features (zeros without a live profile) and node indicators.
STEP_FEATURE_ROWS_SQL = with_ctes(
    "SELECT s.customer_id, s.step, s.action, "
    + ", ".join(f"coalesce(CAST(fe.{c} AS DOUBLE), 0.0) AS {c}" for c in feat.CUSTOMER_FEATURES)
    + ", "
    + ", ".join(
        f"CAST(EXISTS (SELECT 1 FROM ac WHERE ac.node = s.action AND ac.ancestor = '{n}') AS INTEGER) AS {n}"
        for n in NODE_COLUMNS
    )
    + " FROM s LEFT JOIN fe USING (customer_id)",
    s=STEP_ROWS_SQL,
    fe=FEATURES_SQL,
    ac=ACTIONABLE_CLOSURE_SQL,
)


def step_features(spark: SparkSession, table_dir: str, tree: ActionTree | None = None) -> DataFrame:
    """Step rows (customer_id, step, action) + node indicators + customer features."""
    tree = tree or action_tree(spark, table_dir)
    rows = expanded_steps(spark, table_dir, tree)
    return feat.attach_features(rows, feat.customer_features(live_profiles(spark, table_dir)))


def interaction_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every node indicator times every customer feature, long form."""
    tree = action_tree(spark, table_dir)
    df = step_features(spark, table_dir, tree)
    return feat.interactions_long(df, ["customer_id", "step"], tree.node_columns, feat.CUSTOMER_FEATURES)


INTERACTION_FEATURES_SQL = with_ctes(
    "\nUNION ALL\n".join(
        f"SELECT customer_id, step, '{n}_x_{f}' AS name, CAST({n} * {f} AS DOUBLE) AS value FROM sf"
        for n in NODE_COLUMNS
        for f in feat.CUSTOMER_FEATURES
    ),
    sf=STEP_FEATURE_ROWS_SQL,
)


def scorecard(spark: SparkSession, table_dir: str, tree: ActionTree) -> feat.Scorecard:
    rows = collect_bounded(table(spark, table_dir, "scorecard_weights"), MAX_SCORECARD_ROWS, "scorecard_weights")
    return feat.Scorecard(rows, feat.CUSTOMER_FEATURES, tree.node_columns)


def scorecard_logits(spark: SparkSession, table_dir: str) -> DataFrame:
    """Purchase logit and probability per step row and target product."""
    tree = action_tree(spark, table_dir)
    card = scorecard(spark, table_dir, tree)
    return card.long_logits(step_features(spark, table_dir, tree), ["customer_id", "step"])


def _long_features_sql(source: str) -> str:
    feats = "\nUNION ALL\n".join(
        f"SELECT customer_id, step, '{f}' AS feature, {f} AS value FROM {source}" for f in feat.CUSTOMER_FEATURES
    )
    inds = "\nUNION ALL\n".join(
        f"SELECT customer_id, step, '{n}' AS node, CAST({n} AS DOUBLE) AS ind FROM {source}" for n in NODE_COLUMNS
    )
    return feats, inds


_FL, _IL = _long_features_sql("sf")

SCORECARD_LOGITS_SQL = with_ctes(
    """
SELECT customer_id, step, target, logit, 1.0 / (1.0 + exp(-logit)) AS probability FROM (
  SELECT k.customer_id, k.step, k.target, sum(t.v) AS logit
  FROM (SELECT DISTINCT sf.customer_id, sf.step, w.target FROM sf CROSS JOIN scorecard_weights w) k
  LEFT JOIN terms t USING (customer_id, step, target)
  GROUP BY k.customer_id, k.step, k.target)""",
    sf=STEP_FEATURE_ROWS_SQL,
    fl=_FL,
    il=_IL,
    terms="""
SELECT sf.customer_id, sf.step, w.target,
  w.weight * CASE w.term WHEN 'intercept' THEN 1.0 WHEN 'feature' THEN f.value WHEN 'action' THEN i.ind
                         WHEN 'interaction' THEN i.ind * f.value END AS v
FROM sf CROSS JOIN scorecard_weights w
LEFT JOIN fl f ON f.customer_id = sf.customer_id AND f.step = sf.step AND f.feature = w.feature
LEFT JOIN il i ON i.customer_id = sf.customer_id AND i.step = sf.step AND i.node = w.action""",
)


def bernoulli_outcomes(spark: SparkSession, table_dir: str, seed: int = SEED) -> DataFrame:
    """Seeded purchase outcomes from the scorecard probabilities."""
    logits = scorecard_logits(spark, table_dir)
    return feat.bernoulli(logits, "probability", ["customer_id", "step", "target"], seed).select(
        "customer_id", "step", "target", "outcome"
    )


BERNOULLI_OUTCOMES_SQL = with_ctes(
    f"""SELECT customer_id, step, target,
  CAST({uniform_sql(f'{SEED}:outcome', 'customer_id', 'step', 'target')} < probability AS INTEGER) AS outcome FROM lg""",
    lg=SCORECARD_LOGITS_SQL,
)


def _values(spark, table_dir, tree: str, kind: str) -> dict[str, float]:
    v = table(spark, table_dir, "hierarchy_values").where((F.col("tree") == tree) & (F.col("kind") == kind))
    return {r["node"]: float(r["value"]) for r in collect_bounded(v.select("node", "value").distinct(), 100_000, "hierarchy_values")}


def product_rewards(spark, table_dir) -> dict[str, float]:
    """Reward per purchased_* column, matched on the lower-cased product node name."""
    rewards = {k.lower(): v for k, v in _values(spark, table_dir, "product", "reward").items()}
    return {f"purchased_{p}": rewards.get(p, 0.0) for p in PRODUCTS}


def step_rewards(spark: SparkSession, table_dir: str) -> DataFrame:
    """Units bought times product reward, minus the action's cost once."""
    rewards = product_rewards(spark, table_dir)
    costs = table(spark, table_dir, "hierarchy_values").where((F.col("tree") == "action") & (F.col("kind") == "cost"))
    costs = costs.select(F.col("node").alias("action"), F.col("value").alias("_cost")).dropDuplicates(["action"])
    s = steps(spark, table_dir).join(costs, "action", "left")
    reward = feat.weighted_row_sum(rewards).cast("double")
    cost = F.coalesce(F.col("_cost"), F.lit(0.0))
    return s.select("customer_id", "step", "action", reward.alias("reward"), cost.alias("cost"), (reward - cost).alias("net_reward"))


STEP_REWARDS_SQL = with_ctes(
    """
SELECT customer_id, step, action, reward, cost, reward - cost AS net_reward FROM (
  SELECT s.customer_id, s.step, s.action,
    """
    + " + ".join(
        f"s.purchased_{p} * coalesce((SELECT max(value) FROM hierarchy_values WHERE tree = 'product' AND kind = 'reward' "
        f"AND lower(node) = '{p}'), 0.0)"
        for p in PRODUCTS
    )
    + """ AS reward,
    coalesce((SELECT max(value) FROM hierarchy_values h WHERE h.tree = 'action' AND h.kind = 'cost'
              AND h.node = s.action), 0.0) AS cost
  FROM s s)""",
    s=STEP_ROWS_SQL,
)


def top_purchase_column(spark: SparkSession, table_dir: str) -> DataFrame:
    """Name of the purchased_* column with the most units; first listed on ties."""
    return steps(spark, table_dir).select("customer_id", "step", arg_max_name(list(PURCHASE_COLUMNS)).alias("top_column"))


TOP_PURCHASE_COLUMN_SQL = with_ctes(
    "SELECT customer_id, step, CASE "
    + " ".join(f"WHEN {c} = greatest({', '.join(PURCHASE_COLUMNS)}) THEN '{c}'" for c in PURCHASE_COLUMNS)
    + " END AS top_column FROM s",
    s=STEP_ROWS_SQL,
)


def ownership_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """Products owned after and before each step, their change and single ownership."""
    return feat.ownership(steps(spark, table_dir), PRODUCTS)


OWNERSHIP_STATE_SQL = with_ctes(
    """
SELECT customer_id, step, product, owned_t, owned_t - y AS owned_t_minus_1, y, least(owned_t, 1) AS single_t FROM (
  SELECT customer_id, step, product, CAST(y AS BIGINT) AS y,
    CAST(sum(y) OVER (PARTITION BY customer_id, product ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS BIGINT) AS owned_t
  FROM (SELECT customer_id, step, """
    + ", ".join(f"purchased_{p} AS {p}" for p in PRODUCTS)
    + f""" FROM s) UNPIVOT (y FOR product IN ({', '.join(PRODUCTS)})))""",
    s=STEP_ROWS_SQL,
)

RANDOM_ACTIONS = sorted(ACTIONS)


def random_action_assignment(spark: SparkSession, table_dir: str, seed: int = SEED) -> DataFrame:
    """One uniformly random action per live customer, a pure function of (seed, customer_id)."""
    live = live_profiles(spark, table_dir).select("customer_id")
    return live.select("customer_id", feat.pick_uniform(RANDOM_ACTIONS, uniform(f"{seed}:random action", "customer_id")).alias("action"))


RANDOM_ACTION_ASSIGNMENT_SQL = with_ctes(
    f"""SELECT customer_id, list_extract([{', '.join(f"'{a}'" for a in RANDOM_ACTIONS)}],
       CAST(least(floor({uniform_sql(f'{SEED}:random action', 'customer_id')} * {len(RANDOM_ACTIONS)}), {len(RANDOM_ACTIONS) - 1}) AS INTEGER) + 1)
       AS action FROM cur""",
    cur=CURRENT_PROFILES_SQL,
)


def customer_generator(spark: SparkSession, table_dir: str, seed: int = SEED) -> DataFrame:
    """Synthetic population sized like the campaign log: normal age and income,
    fair-coin prime flag, uniform type and region, Bernoulli eligibility with the
    log's observed shares, no action yet, intercept 1."""
    s = steps(spark, table_dir)
    stats = s.agg(
        F.countDistinct("customer_id").alias("n"), *[F.avg(F.col(c).cast("double")).alias(c) for c in ELIGIBILITY_COLUMNS]
    ).collect()[0]
    ids = spark.range(int(stats["n"])).withColumnRenamed("id", "customer_key")

    def u(name):
        return uniform(f"{seed}:generated {name}", "customer_key")

    cols = [
        F.col("customer_key"),
        normal(f"{seed}:generated age", "customer_key").alias("age"),
        normal(f"{seed}:generated income", "customer_key").alias("income"),
        (u("is_prime_member") < 0.5).cast("int").alias("is_prime_member"),
        feat.pick_uniform(feat.CUSTOMER_TYPES, u("customer_type")).alias("customer_type"),
        feat.pick_uniform(feat.REGIONS, u("region")).alias("region"),
    ]
    cols += [(u(c) < F.lit(float(stats[c] or 0.0))).cast("int").alias(c) for c in ELIGIBILITY_COLUMNS]
    cols += [F.lit("NoAction").alias("A_t"), F.lit(1).alias("intercept")]
    return ids.select(*cols)


def expected_rewards(tree: ActionTree, logits: Callable[[str], Mapping[str, Column]], rewards: Mapping[str, float]) -> dict[str, Column]:
    """Per action, the expected reward of taking it on a row that has the customer features:
    purchase probability times reward, summed over products, minus the action's cost once.
    ``logits(action)`` gives the purchase logit of each product under the action."""
    return {
        a: row_sum([sigmoid(x) * F.lit(rewards.get(p, 0.0)) for p, x in logits(a).items()], null_as_zero=False) - F.lit(tree.costs.get(a, 0.0))
        for a in ACTIONS
    }


def eligible_rewards(expected: Mapping[str, Column]) -> Column:
    """The eligible actions of a step row as an array of (``loss``, ``action``), where ``loss``
    is minus the expected reward: the smallest element is the best action, the
    alphabetically first on ties."""
    cells = [F.when(F.col(e) == 1, F.struct((-expected[a]).alias("loss"), F.lit(a).alias("action"))) for a, e in zip(ACTIONS, ELIGIBILITY_COLUMNS, strict=True)]
    return F.array_compact(F.array(*cells))


def scorecard_rewards(spark: SparkSession, table_dir: str, tree: ActionTree) -> dict[str, Column]:
    """``expected_rewards`` under the scorecard."""
    card = scorecard(spark, table_dir, tree)

    def logits(action: str) -> dict[str, Column]:
        active = tree.active_nodes(action)
        return {t: card.logit(t, lambda node: F.lit(int(node in active))) for t in card.targets}

    return expected_rewards(tree, logits, _values(spark, table_dir, "product", "reward"))


def featured_steps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Step rows with customer features and eligibility."""
    rows = steps(spark, table_dir).select("customer_id", "step", "action", *ELIGIBILITY_COLUMNS)
    return feat.attach_features(rows, feat.customer_features(live_profiles(spark, table_dir)))


def latest_steps(rows: DataFrame) -> DataFrame:
    """Each customer's latest step row."""
    return first_per_key(rows, ["customer_id"], [F.col("step").desc()])


def optimal_action_scorecard(spark: SparkSession, table_dir: str) -> DataFrame:
    """At each customer's latest step, the eligible action with the highest
    expected reward under the scorecard (ties: alphabetically first)."""
    tree = action_tree(spark, table_dir)
    options = eligible_rewards(scorecard_rewards(spark, table_dir, tree))
    best = latest_steps(featured_steps(spark, table_dir)).select("customer_id", "step", F.array_min(options).alias("_best"))
    return best.where("_best IS NOT NULL").select(
        "customer_id", "step", F.col("_best.action").alias("best_action"), (-F.col("_best.loss")).alias("expected_reward")
    )
