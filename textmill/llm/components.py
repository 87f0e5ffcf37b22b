"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.session import checkpointed, splittable


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``a, b``; a component is named by its smallest node.

    Each round links every node's neighbours to the smallest node around it,
    first the larger ones and then the smaller ones, until nothing changes. The
    graph never leaves the executors, and a node with very many neighbours is
    aggregated before it is shuffled.
    """
    links = checkpointed(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = splittable(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m")))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.unionByName(least.where("m < a").select("a", F.col("m").alias("b"))).distinct()
        least = splittable(larger.groupBy("a").agg(F.min("b").alias("m")))
        smaller = larger.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = checkpointed(smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        now = tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
