"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link every neighbour of a node to the smallest of them and the node itself.

    ``edges`` has rows (``a``, ``b``).  An aggregate and a join instead of a window let
    Spark split a node with very many neighbours.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges (``a``, ``b``).

    Large-star and small-star steps alternate until nothing changes, which takes a number
    of rounds that grows with the logarithm of the longest path.  Each round is written to
    the shared folder.  Nodes may be of any type that Spark can order; loops are ignored.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, before = stored(pairs, "components"), None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _to_smallest(large)
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", "m")).where("a <> b").distinct()
        pairs = stored(small, "components")
        now = pairs.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            break
        before = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())
