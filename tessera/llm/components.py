"""Connected components of a link table by alternating star contraction.

Every round hangs each node on the smallest node known near it, first among larger
neighbours and then among smaller ones, until only stars remain; chains shrink
geometrically. Minima are aggregated before the shuffle and looked up with each node's
links dealt over several tasks, so a node with very many links is never gathered in
one task, and nothing goes to the driver but one yes or no a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import saved
from tessera.operators.relational import keyed_lookup


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; the component is its smallest node.

    Links from a node to itself and links with a null end are ignored. An empty table gives an empty one.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links")
    while not _only_stars(edges):
        edges = saved(_small_star(_large_star(edges)), "stars")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one other at most, and none on a node that hangs itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return nodes.where("hangs > 1 or (hangs = 1 and holds = 1)").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("near"))
    return keyed_lookup(both, least, "a").where("b > a").select(F.col("b").alias("a"), F.least("near", "a").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("near"))
    moved = keyed_lookup(edges, least, "a").where("b > near").select(F.col("b").alias("a"), F.col("near").alias("b"))
    return moved.union(least).distinct()
