"""Connected components of very large graphs.

Links are rewritten in turns so that every node points to a smaller one, and
at last to the smallest of its component: the larger neighbours of a node are
linked to its smallest neighbour, and then the smaller ones (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014). The number of turns
grows with the logarithm of the longest chain, and the number of links never
grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.workspace import Workspace


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links of every node's larger neighbours, and its own, to the smallest one."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _down(links: DataFrame) -> DataFrame:
    """Links of every node and its smaller neighbours to the smallest one."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b")))


def components(links: DataFrame, work: Workspace) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for every
    node of ``links`` but those smallest ones. ``links`` has columns ``a`` and
    ``b``; direction, repeats and links of a node with itself don't matter."""
    current = work.stage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _settled(current):
        turned = work.stage(_down(_to_smallest(current)).distinct())
        work.discard(current)
        current = turned
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _settled(links: DataFrame) -> bool:
    """Whether every larger node has one link, to a node that has none to a smaller one."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("end"))
    roles = ends.groupBy("end.node").agg(F.sum("end.up").alias("links"), F.min("end.up").alias("least"))
    return roles.where("links > 1 or (links = 1 and least = 0)").isEmpty()
