"""Connected components of very large graphs, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_spark.operators.lineage import checkpointed

DEFAULT_MAX_ROUNDS = 100


class ComponentsNotSettled(RuntimeError):
    """The component search used up its rounds."""


def connected_components(links: DataFrame, max_rounds: int = DEFAULT_MAX_ROUNDS) -> DataFrame:
    """Label every node of the undirected ``links (a, b)`` with the least node of its component.

    Returns ``(node, component)`` for the nodes that have a link to another node.  Each
    round links the neighbours of a node to the least of them, first the larger ones and
    then the smaller ones, so long chains shrink by more than half; the rounds needed grow
    with the logarithm of the graph's size, not with its diameter.  No neighbour list is
    ever gathered: the least neighbour is an aggregate that is joined back.
    """
    edges = checkpointed(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))
        .distinct()
    )
    before = _digest(edges)
    for _ in range(max_rounds):
        edges = checkpointed(_link_smaller(_link_larger(edges)))
        after = _digest(edges)
        if after == before:
            children = edges.select(F.col("child").alias("node"), F.col("parent").alias("component"))
            roots = edges.select(F.col("parent").alias("node"), F.col("parent").alias("component"))
            return children.union(roots.distinct())
        before = after
    raise ComponentsNotSettled(f"components did not settle within {max_rounds} rounds")


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node among it and its neighbours."""
    both = edges.select(F.col("child").alias("u"), F.col("parent").alias("v")).union(
        edges.select(F.col("parent").alias("u"), F.col("child").alias("v"))
    )
    least = both.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    return (
        both.join(least, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("child"), F.col("least").alias("parent"))
        .distinct()
    )


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of these."""
    least = edges.groupBy("child").agg(F.min("parent").alias("least"))
    others = (
        edges.join(least, "child")
        .where(F.col("parent") != F.col("least"))
        .select(F.col("parent").alias("child"), F.col("least").alias("parent"))
    )
    return others.union(least.select("child", F.col("least").alias("parent"))).distinct()


def _digest(edges: DataFrame) -> tuple:
    """What two equal sets of edges share: their number and a hash of all of them."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("child", "parent"))).first())
