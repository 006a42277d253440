"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .columns import stored


def connected(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (``a``, ``b``): root is the smallest node reachable.

    Alternates two steps until nothing changes: every node links its larger neighbours to
    its smallest one, then its smaller neighbours to the smallest of them.  Each step is one
    shuffle of the edges; the number of rounds grows with the logarithm of the graph.
    """
    smallest = F.least(F.col("u"), F.min("v").over(Window.partitionBy("u")))
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links = stored(links, "links")
    if links.isEmpty():
        return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
    before = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        links = both.withColumn("m", smallest).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = links.distinct().withColumn("m", F.min("v").over(Window.partitionBy("u")))
        links = links.select("u", F.col("m").alias("v")).union(links.where("v > m").select("v", "m"))
        links = stored(links.distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        links.select("v", "v").distinct())
