"""Combining batches that were written at different times."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_batches(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name; repeats stay and a column missing from a batch becomes null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
