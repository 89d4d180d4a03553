"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpointed


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Links with ``least``: the smallest of ``a`` and all its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("least"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for all nodes of ``links`` (``a``, ``b``).

    Alternates between hanging a node's larger and its smaller neighbours on the
    smallest one until only stars are left.  The number of rounds grows with the
    logarithm of the longest chain.  Links from a node to itself are ignored.
    """
    links = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .where("a != b").distinct())
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = _least_neighbour(larger)
        hung = (smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
                .union(smaller.select("a", F.col("least").alias("b"))).where("a != b").distinct())
        links = checkpointed(hung)
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == state:
            roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(roots.select("root", "root").distinct())
        state = after
