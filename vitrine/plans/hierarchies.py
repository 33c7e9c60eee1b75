"""Jobs over the action and product hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import hierarchy
from vitrine.plans.base import steps, table
from vitrine.sources.inputs import STEP_ROWS_SQL, with_ctes

# Value kind that belongs to each tree.
TREE_KINDS = {"action": "cost", "product": "reward"}
NODE_COLUMNS = [
    "Promo_Chilled", "Promo_Cocoa", "Promo_Espresso", "Promo_Juice", "Promo_Lemonade", "Promo_Sparkling", "Promo_Warm",
]


def action_tree(spark: SparkSession, table_dir: str) -> hierarchy.ActionTree:
    return hierarchy.ActionTree(table(spark, table_dir, "hierarchy_edges"), table(spark, table_dir, "hierarchy_values"))


def hierarchy_closure(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every node with each ancestor, itself included, for both trees."""
    return hierarchy.closure(table(spark, table_dir, "hierarchy_edges"))


CLOSURE_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT tree, parent, child FROM hierarchy_edges),
n AS (SELECT tree, parent AS node FROM e UNION SELECT tree, child FROM e),
c(tree, node, ancestor) AS (
  SELECT tree, node, node FROM n
  UNION
  SELECT c.tree, c.node, e.parent FROM c JOIN e ON e.tree = c.tree AND e.child = c.ancestor)
SELECT tree, node, ancestor FROM c"""

HIERARCHY_CLOSURE_SQL = CLOSURE_SQL


def node_degrees(spark: SparkSession, table_dir: str) -> DataFrame:
    """In/out degree and root/leaf flags of every node."""
    return hierarchy.degrees(table(spark, table_dir, "hierarchy_edges"))


NODE_DEGREES_SQL = """
WITH e AS (SELECT DISTINCT tree, parent, child FROM hierarchy_edges),
n AS (SELECT tree, parent AS node FROM e UNION SELECT tree, child FROM e)
SELECT n.tree, n.node,
  (SELECT count(DISTINCT parent) FROM e WHERE e.tree = n.tree AND e.child = n.node) AS in_degree,
  (SELECT count(DISTINCT child) FROM e WHERE e.tree = n.tree AND e.parent = n.node) AS out_degree,
  (SELECT count(*) FROM e WHERE e.tree = n.tree AND e.child = n.node) = 0 AS is_root,
  (SELECT count(*) FROM e WHERE e.tree = n.tree AND e.parent = n.node) = 0 AS is_leaf
FROM n"""


def node_value_lookup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cost of every action node and reward of every product node (0.0 if none)."""
    return hierarchy.node_values(
        table(spark, table_dir, "hierarchy_edges"), table(spark, table_dir, "hierarchy_values"), TREE_KINDS
    )


NODE_VALUE_LOOKUP_SQL = """
WITH e AS (SELECT DISTINCT tree, parent, child FROM hierarchy_edges),
n AS (SELECT tree, parent AS node FROM e UNION SELECT tree, child FROM e),
v AS (SELECT DISTINCT tree, node, value FROM hierarchy_values
      WHERE (tree = 'action' AND kind = 'cost') OR (tree = 'product' AND kind = 'reward'))
SELECT n.tree, n.node, coalesce(v.value, 0.0) AS value FROM n LEFT JOIN v USING (tree, node)"""


def hierarchy_validation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Problems of both trees as (tree, kind, node) rows."""
    return hierarchy.validate(
        table(spark, table_dir, "hierarchy_edges"), table(spark, table_dir, "hierarchy_values"), TREE_KINDS
    )


HIERARCHY_VALIDATION_SQL = """
WITH e AS (SELECT DISTINCT tree, parent, child FROM hierarchy_edges),
n AS (SELECT tree, parent AS node FROM e UNION SELECT tree, child FROM e),
v AS (SELECT DISTINCT tree, node FROM hierarchy_values
      WHERE (tree = 'action' AND kind = 'cost') OR (tree = 'product' AND kind = 'reward')),
roots AS (SELECT tree, node FROM n WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.tree = n.tree AND e.child = n.node)),
leaves AS (SELECT tree, node FROM n WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.tree = n.tree AND e.parent = n.node)),
trees AS (SELECT * FROM (VALUES ('action'), ('product')) t(tree))
SELECT tree, 'value_on_unknown_node' AS kind, node FROM v WHERE NOT EXISTS (
  SELECT 1 FROM n WHERE n.tree = v.tree AND n.node = v.node)
UNION ALL
SELECT tree, 'leaf_without_value', node FROM leaves l WHERE NOT EXISTS (
  SELECT 1 FROM v WHERE v.tree = l.tree AND v.node = l.node)
UNION ALL
SELECT tree, 'no_roots', NULL FROM trees t WHERE NOT EXISTS (SELECT 1 FROM roots r WHERE r.tree = t.tree)
UNION ALL
SELECT tree, 'no_leaves', NULL FROM trees t WHERE NOT EXISTS (SELECT 1 FROM leaves r WHERE r.tree = t.tree)
UNION ALL
SELECT tree, 'several_roots', node FROM roots r WHERE (SELECT count(*) FROM roots r2 WHERE r2.tree = r.tree) > 1"""


def expanded_steps(spark: SparkSession, table_dir: str, tree: hierarchy.ActionTree | None = None) -> DataFrame:
    """Step rows with one 0/1 column per action node."""
    tree = tree or action_tree(spark, table_dir)
    return tree.expand(steps(spark, table_dir).select("customer_id", "step", "action"))


def action_expansion(spark: SparkSession, table_dir: str) -> DataFrame:
    """The action of each step row as 0/1 columns over non-root action nodes."""
    tree = action_tree(spark, table_dir)
    return expanded_steps(spark, table_dir, tree).select("customer_id", "step", *tree.node_columns)


# Action tree closure restricted to actionable leaves (nodes with a cost row).
ACTIONABLE_CLOSURE_SQL = f"""
SELECT c.node, c.ancestor FROM ({CLOSURE_SQL}) c
WHERE c.tree = 'action' AND c.node IN (SELECT node FROM hierarchy_values WHERE tree = 'action' AND kind = 'cost')"""


def _indicator_sql(action: str, node: str) -> str:
    return f"CAST(EXISTS (SELECT 1 FROM ac WHERE ac.node = {action} AND ac.ancestor = '{node}') AS INTEGER)"


ACTION_EXPANSION_SQL = with_ctes(
    "SELECT customer_id, step, "
    + ", ".join(f"{_indicator_sql('s.action', n)} AS {n}" for n in NODE_COLUMNS)
    + " FROM s",
    s=STEP_ROWS_SQL,
    ac=ACTIONABLE_CLOSURE_SQL,
)


def action_recovery(spark: SparkSession, table_dir: str) -> DataFrame:
    """Recover each step row's action from its node columns."""
    tree = action_tree(spark, table_dir)
    expanded = expanded_steps(spark, table_dir, tree)
    return expanded.select("customer_id", "step", tree.recover(expanded, "action"))


ACTION_RECOVERY_SQL = with_ctes(
    """
SELECT customer_id, step,
  CASE WHEN action IN (SELECT DISTINCT node FROM ac WHERE node IN ({cols})) THEN action ELSE 'NoAction' END AS action
FROM s""".replace("{cols}", ", ".join(f"'{n}'" for n in NODE_COLUMNS)),
    s=STEP_ROWS_SQL,
    ac=ACTIONABLE_CLOSURE_SQL,
)


def unknown_actions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Action values (null too) that are not actionable tree nodes, with row counts."""
    tree = action_tree(spark, table_dir)
    rows = table(spark, table_dir, "campaign_steps")
    known = F.col("action").isin(tree.actionable) if tree.actionable else F.lit(False)
    return rows.where(F.col("action").isNull() | ~known).groupBy("action").agg(F.count("*").alias("n_rows"))


UNKNOWN_ACTIONS_SQL = """
WITH e AS (SELECT DISTINCT tree, parent, child FROM hierarchy_edges WHERE tree = 'action'),
n AS (SELECT parent AS node FROM e UNION SELECT child FROM e),
actionable AS (SELECT node FROM n WHERE node IN (SELECT node FROM hierarchy_values WHERE tree = 'action' AND kind = 'cost'))
SELECT action, count(*) AS n_rows FROM campaign_steps
WHERE action IS NULL OR action NOT IN (SELECT node FROM actionable) GROUP BY action"""
