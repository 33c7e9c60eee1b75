"""Connected components of an undirected graph given as an edge table.

Alternates two steps until nothing changes: every node links its larger
neighbours to its smallest neighbour, then every node links its smaller
neighbours and itself to the smallest of them. Edges turn into stars around the
smallest node of each component in a number of rounds that grows with the
logarithm of the longest path. The smallest neighbours are stored before they are joined
back to the links, so that Spark can split the links of a node with very many of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import checkpointed


def component_roots(edges: DataFrame) -> DataFrame:
    """``node``, ``root`` for each node of ``edges`` (columns ``a``, ``b``, one type)
    that is not the smallest of its component; ``root`` is that smallest node."""
    links = checkpointed(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state
        links = checkpointed(_small_star(_large_star(links)))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("root", "node")).toDF("u", "v")
    least = checkpointed(both.groupBy("u").agg(F.least("u", F.min("v")).alias("root")))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("node"), "root").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = checkpointed(links.groupBy("node").agg(F.min("root").alias("least")))
    moved = links.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least.toDF("node", "root")).distinct()
