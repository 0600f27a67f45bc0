"""Connected components of a graph of any shape, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retaillake.llm.tables import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Ties the neighbours of each node to the smallest among them and itself.

    A large star ties the greater neighbours and looks at all of them; a small
    star ties the node and its smaller neighbours.
    """
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    tied = both.join(least, "a")
    if large:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            least.select("a", F.col("root").alias("b")))
    return tied.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to over any path, for all nodes but the roots.

    ``links`` has two columns of longs. Stars are built until nothing changes,
    which takes a number of rounds that grows with the logarithm of the longest
    path. Only a count and a checksum of each round come to the driver.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "links")
    seen = None
    while True:
        now = edges.agg(F.count("a"), F.sum(F.shiftright(F.xxhash64("a", "b"), 24))).first()
        if now == seen or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now
        edges = stored(_star(_star(edges, large=True), large=False), "links")
