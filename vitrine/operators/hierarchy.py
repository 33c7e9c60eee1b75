"""Hierarchies as edge tables: closure, degrees, validation, value lookup, and
the action-node expansion/recovery used by the campaign models.

Edges are ``(tree, parent, child)`` rows; repeated edges count once. The
closure is built by repeated joins until no new (node, ancestor) pair appears,
so self-loops and cycles terminate. Node-column expansion is row-local: each
node column is ``action IN (actionable descendants of the node)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import checkpointed
from vitrine.sources.tables import collect_bounded

MAX_HIERARCHY_ROWS = 100_000


def distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.select("tree", "parent", "child").distinct()


def tree_nodes(edges: DataFrame) -> DataFrame:
    e = distinct_edges(edges)
    return e.select("tree", F.col("parent").alias("node")).union(e.select("tree", F.col("child").alias("node"))).distinct()


def closure(edges: DataFrame) -> DataFrame:
    """(tree, node, ancestor): each node with itself and every node it is reachable from.

    Each round joins the pairs with themselves, so paths double in length, and is
    checkpointed, so that plans stay short; it ends when a round adds nothing."""
    nodes = tree_nodes(edges).select("tree", "node", F.col("node").alias("ancestor"))
    direct = distinct_edges(edges).select("tree", F.col("child").alias("node"), F.col("parent").alias("ancestor"))
    pairs, size = checkpointed(nodes.union(direct).distinct()), 0
    while (grown := pairs.count()) > size:
        size = grown
        above = pairs.select("tree", F.col("node").alias("ancestor"), F.col("ancestor").alias("further"))
        pairs = checkpointed(pairs.join(above, ["tree", "ancestor"]).select("tree", "node", F.col("further").alias("ancestor")).distinct())
    return pairs


def degrees(edges: DataFrame) -> DataFrame:
    """(tree, node, in_degree, out_degree, is_root, is_leaf) over distinct edges."""
    e = distinct_edges(edges)
    ins = e.groupBy("tree", F.col("child").alias("node")).agg(F.countDistinct("parent").alias("in_degree"))
    outs = e.groupBy("tree", F.col("parent").alias("node")).agg(F.countDistinct("child").alias("out_degree"))
    out = tree_nodes(edges).join(ins, ["tree", "node"], "left").join(outs, ["tree", "node"], "left")
    return out.select(
        "tree",
        "node",
        F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
        F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"),
    ).withColumn("is_root", F.col("in_degree") == 0).withColumn("is_leaf", F.col("out_degree") == 0)


def tree_values(values: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """(tree, node, value) of the value kind that belongs to each tree."""
    cond = None
    for tree, kind in kinds.items():
        term = (F.col("tree") == tree) & (F.col("kind") == kind)
        cond = term if cond is None else cond | term
    return values.where(cond).select("tree", "node", "value").dropDuplicates(["tree", "node"])


def node_values(edges: DataFrame, values: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """Value of every tree node, 0.0 where none is given."""
    v = tree_values(values, kinds)
    return tree_nodes(edges).join(v, ["tree", "node"], "left").select(
        "tree", "node", F.coalesce("value", F.lit(0.0)).alias("value")
    )


def validate(edges: DataFrame, values: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """(tree, kind, node) problems: values on unknown nodes, leaves without value,
    no roots, no leaves, several roots (one row per root)."""
    spark = edges.sparkSession
    kinds_df = spark.createDataFrame(list(kinds.items()), "tree string, value_kind string")
    deg = degrees(edges)
    v = tree_values(values, kinds)
    nodes = tree_nodes(edges)
    unknown = v.join(nodes, ["tree", "node"], "left_anti").select("tree", F.lit("value_on_unknown_node").alias("kind"), "node")
    leaves = deg.where("is_leaf").select("tree", "node")
    no_value = leaves.join(v, ["tree", "node"], "left_anti").select("tree", F.lit("leaf_without_value").alias("kind"), "node")
    per_tree = deg.groupBy("tree").agg(
        F.sum(F.col("is_root").cast("int")).alias("roots"), F.sum(F.col("is_leaf").cast("int")).alias("leaves")
    )
    trees = kinds_df.select("tree").join(per_tree, "tree", "left")
    no_roots = trees.where(F.coalesce("roots", F.lit(0)) == 0).select(
        "tree", F.lit("no_roots").alias("kind"), F.lit(None).cast("string").alias("node")
    )
    no_leaves = trees.where(F.coalesce("leaves", F.lit(0)) == 0).select(
        "tree", F.lit("no_leaves").alias("kind"), F.lit(None).cast("string").alias("node")
    )
    several = deg.where("is_root").join(per_tree.where(F.col("roots") > 1), "tree").select(
        "tree", F.lit("several_roots").alias("kind"), "node"
    )
    return unknown.unionByName(no_value).unionByName(no_roots).unionByName(no_leaves).unionByName(several)


class ActionTree:
    """Driver-side view of a (bounded) action hierarchy for row-local expressions."""

    def __init__(self, edges: DataFrame, values: DataFrame, tree: str = "action", cost_kind: str = "cost", no_action: str = "NoAction"):
        e = edges.where(F.col("tree") == tree)
        clo = collect_bounded(closure(e).select("node", "ancestor"), MAX_HIERARCHY_ROWS, "action hierarchy")
        deg = collect_bounded(degrees(e).select("node", "is_root"), MAX_HIERARCHY_ROWS, "action hierarchy")
        costs = collect_bounded(
            values.where((F.col("tree") == tree) & (F.col("kind") == cost_kind)).select("node", "value").distinct(),
            MAX_HIERARCHY_ROWS,
            "action values",
        )
        self.no_action = no_action
        self.nodes = sorted(r["node"] for r in deg)
        self.roots = {r["node"] for r in deg if r["is_root"]}
        node_set = set(self.nodes)
        self.costs = {r["node"]: float(r["value"]) for r in costs if r["node"] in node_set}
        self.actionable = sorted(self.costs)
        self.ancestors: dict[str, set[str]] = {}
        for r in clo:
            self.ancestors.setdefault(r["node"], set()).add(r["ancestor"])
        self.node_columns = [n for n in self.nodes if n not in self.roots and n != no_action]
        self.depth = {n: len(self.ancestors.get(n, {n}) - {n}) for n in self.nodes}

    def descendants(self, node: str) -> list[str]:
        """Actionable nodes that have ``node`` as ancestor-or-self."""
        return sorted(a for a in self.actionable if node in self.ancestors.get(a, set()))

    def active_nodes(self, action: str) -> set[str]:
        """The node columns that are 1 for ``action``."""
        return {n for n in self.node_columns if action in self.descendants(n)}

    def indicator(self, action: Column, node: str) -> Column:
        members = self.descendants(node)
        if not members:
            return F.lit(0)
        return F.when(action.isin(members), 1).otherwise(0)

    def expand(self, df: DataFrame, action_col: str = "action") -> DataFrame:
        """Add one 0/1 column per node column (sorted)."""
        return df.select("*", *[self.indicator(F.col(action_col), n).cast("int").alias(n) for n in self.node_columns])

    def recover(self, df: DataFrame, out_col: str = "action") -> Column:
        """Expression recovering the action from node columns: the deepest active
        actionable node wins, ties by the alphabetically last name; none active
        gives NoAction when it is actionable, else null."""
        cands = sorted([n for n in self.node_columns if n in self.costs], reverse=True)
        cands = sorted(cands, key=lambda n: -self.depth[n])
        fallback = F.lit(self.no_action) if self.no_action in self.costs else F.lit(None).cast("string")
        expr = None
        for n in cands:
            cond = F.col(n) == 1
            expr = F.when(cond, F.lit(n)) if expr is None else expr.when(cond, F.lit(n))
        return (fallback if expr is None else expr.otherwise(fallback)).alias(out_col)
