"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcart.llm.shared import stored


def components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """``node`` and ``component`` (the least node that it reaches) for each node of the edges
    ``a``, ``b``; nodes are longs.

    Each round hangs the neighbours of every node under the least of them, first those above
    the node and then those not above it, until every node hangs directly under the least node
    of its component. The number of rounds grows with the logarithm of the longest chain.
    Minima are taken before the shuffle, so a node with very many neighbours is no burden.
    """
    links = stored(_distinct(edges.select("a", "b")), "links")
    for _ in range(max_rounds):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        above = _distinct(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        # Now every edge points down: join each node's neighbours, and itself, to the least.
        down = above.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        below = down.join(least, "a")
        after = stored(_distinct(below.select("b", "least").union(below.select("a", "least")).toDF("a", "b")), "links")
        same = after.join(links, ["a", "b"], "left_anti").isEmpty() and links.join(after, ["a", "b"], "left_anti").isEmpty()
        links = after
        if same:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
    raise RuntimeError(f"the components did not settle in {max_rounds} rounds")


def _distinct(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger to the smaller node; no loops."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
