"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.workspace import cut


def _print(edges: DataFrame) -> tuple[int, int | None]:
    """Number and order-free checksum of the edges."""
    return tuple(edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the edges ``(a, b)``; the root is the component's smallest node.

    Each step links the larger neighbours of every node to its smallest one, then
    does the same for the smaller ones, until only stars are left; the number of
    steps grows with the logarithm of a component's length.  Every step ends in a
    checkpoint.  A node without an edge to another one does not appear.
    """
    edges = cut(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = _print(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(lowest, "a")
        edges = cut(
            lowest.select("a", F.col("least").alias("b"))
            .unionByName(smaller.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct())
        after = _print(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
