"""Connected components of a graph of long ids, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workledger.llm.texts import stored


def components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for each node of ``edges`` (a, b).

    Each pass links every node's larger neighbours to its smallest one, then
    its smaller neighbours, until only stars around the smallest nodes are
    left. The number of passes grows with the logarithm of the longest path.
    """
    edges = stored(directed(edges), "edges")
    while not stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = directed(to_least(both, "b > a"))
        edges = stored(directed(to_least(edges, "true")), "edges")
    return labels(edges)


def labels(edges: DataFrame) -> DataFrame:
    """node and component for each node of stars (a: outer node, b: centre)."""
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def stars(edges: DataFrame) -> bool:
    """Whether every node is either a centre or has one edge, which leads to a centre."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    found = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return found.where("up + down > 1").isEmpty()


def directed(edges: DataFrame) -> DataFrame:
    """Different edges from the larger to the smaller node, without loops."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def to_least(edges: DataFrame, which: str) -> DataFrame:
    """Link the chosen neighbours of each node, and the node itself, to the least of node and neighbours."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = edges.where(which).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b")))

