"""Connected components of a graph by alternating star contractions.

An edge table is rewritten until every component is a star around its smallest
node. One round has two steps. In the large step every node hands the smallest
node it can see to its larger neighbours; in the small step it hands it to its
smaller ones. Each round at least halves long paths, so the number of rounds
grows with the logarithm of the longest path, also when that path visits its
nodes in an unfavourable order.

A step is one partial minimum per node and one join back to the edges, so a node
with very many neighbours is never gathered in one place. Every round is
checkpointed to the session's checkpoint folder: the lineage stays short and a
lost executor costs one round at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edimatch.session import checkpoint_root


def _smallest_seen(edges: DataFrame) -> DataFrame:
    """(u, m): the smallest node among ``u`` and its neighbours in (u, v)."""
    return edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))


def _large_step(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.join(_smallest_seen(both), "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_step(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    lowest = _smallest_seen(down)
    moved = down.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(lowest.select("u", F.col("m").alias("v"))).filter("u <> v").distinct()


def connected_components(edges: DataFrame, left: str, right: str,
                         on_round: Callable[[int], None] | None = None) -> DataFrame:
    """(node, component): the smallest node each node is connected with.

    ``edges`` holds pairs of nodes of one type in any order; pairs with a NULL,
    loops and repeats are allowed and add nothing. Only nodes with an edge to
    another node are returned, the smallest of a component included.
    ``on_round`` is called with the number of each round that begins.
    """
    checkpoint_root(edges.sparkSession)
    current = edges.select(F.col(left).alias("u"), F.col(right).alias("v")).filter("u <> v")
    current = current.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    mark = None
    rounds = 0
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark or seen[0] == 0:
            break
        mark = seen
        rounds += 1
        if on_round:
            on_round(rounds)
        current = _small_step(_large_step(current)).checkpoint()
    members = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())


def bipartite_components(edges: DataFrame, left: str, right: str,
                         on_round: Callable[[int], None] | None = None) -> DataFrame:
    """(left node, label): the smallest left node of its connected component.

    ``edges`` holds (left, right) pairs of strings with no NULLs. A prefix keeps
    the two kinds of node apart and sorts left nodes first, so that the smallest
    node of every component is a left one.
    """
    tagged = edges.select(F.concat(F.lit("0"), left).alias("l"), F.concat(F.lit("1"), right).alias("r"))
    found = connected_components(tagged, "l", "r", on_round)
    return found.filter(F.col("node").startswith("0")) \
        .select(F.expr("substring(node, 2)").alias(left), F.expr("substring(component, 2)").alias("label"))
