"""Groups of rows that links join, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retaillake.session import stored


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is joined with, for all nodes of ``links`` (two columns).

    In each pass a node takes the smallest root among its neighbours and then that root's
    own root, so a path halves with every pass. A hot node has one row per link and is
    reduced before the shuffle. Only the number of changed nodes comes to the driver.
    """
    a, b = links.columns
    both = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    edges = stored(both.union(both.select("other", "node")).distinct(), "links")
    roots = stored(edges.groupBy("node").agg(F.min("other").alias("near"))
                   .select("node", F.least("node", "near").alias("root")), "roots")
    while True:
        named = roots.toDF("other", "other_root")
        near = edges.join(named, "other").groupBy("node").agg(F.min("other_root").alias("near"))
        closer = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("near"))
        above = roots.toDF("near", "above")
        found = stored(closer.join(above, "near").select(
            "node", F.least("near", "above").alias("root"), (F.least("near", "above") != F.col("root")).alias("moved")), "roots")
        roots = found.drop("moved")
        if not found.where("moved").count():
            return roots
