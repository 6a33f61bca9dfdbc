"""Connected components of a large graph, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tasks import frozen


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the node's smallest one."""
    both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node is either the smallest of its component or linked to
    that one alone, so that another pass would change nothing."""
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("below")), F.struct(F.col("b").alias("node"), F.lit(0).alias("below")))))
    nodes = ends.groupBy("node").agg(F.sum("below").alias("smaller"), F.min("below").alias("only_below"))
    return not nodes.agg(F.count_if((F.col("smaller") > 1) | (F.col("smaller") > 0) & (F.col("only_below") == 0))).first()[0]


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node of
    ``edges`` (a, b) but the smallest of each component.

    Each pass shuffles the links once or twice and stores the result in the
    checkpoint folder; the number of passes grows with the logarithm of the
    size of a component.  Loops and repeated links are harmless.
    """
    edges = frozen(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _settled(edges):
        edges = frozen(_small_star(_large_star(edges)))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
