"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pseudotrail.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in ``links`` (columns ``a``, ``b``).

    Each round links every node and its neighbours to the smallest of them, which at least halves
    long paths; the rounds end when nothing changes. Groups are only ever summed up, never gathered.
    """
    def both_ways(links: DataFrame) -> DataFrame:
        return links.where("a != b").select(F.explode(F.array(
            F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l")).select("l.*")

    edges = cut_lineage(links.select("a", "b").where("a != b").distinct())
    while True:
        around = both_ways(edges)
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        stars = cut_lineage(around.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                            .union(least.select("a", F.col("least").alias("b"))).where("a > b").distinct())
        # A star forest: every node has one link, and no centre is itself linked to a smaller node.
        moving = stars.groupBy("a").count().where("count > 1").select("a").union(
            stars.join(stars.select(F.col("b").alias("a")).distinct(), "a", "left_semi").select("a"))
        if moving.isEmpty():
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct())
        edges = stars
