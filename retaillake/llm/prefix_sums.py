"""Running totals over groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hash keys are whole numbers from 0 up to this bound.
KEY_BITS = 53


def hash_key(*cols: Column | str) -> Column:
    """An evenly spread key of ``KEY_BITS`` bits; rows alike in ``cols`` get the same key."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 64 - KEY_BITS)


def with_total_before(df: DataFrame, group: str, key: str, weight: str, name: str,
                      rows_per_slice: int = 4096) -> DataFrame:
    """Adds ``name``: the sum of ``weight`` over the rows of the same group that sort before by ``key``.

    ``key`` must come from :func:`hash_key`. Each group is cut into equal
    ranges of the key, about ``rows_per_slice`` rows each, so that a group
    holding most of the table is spread over as many tasks as its size asks
    for. The ranges are summed first, their running totals are the offsets of
    the ranges, and only rows of one range are sorted together. Null groups
    form a group of their own; rows with equal keys follow each other in any order.
    """
    counts = df.groupBy(F.col(group).alias("_group")).agg(
        F.ceil(F.count(F.lit(1)) / rows_per_slice).alias("_slices"))
    sliced = (df.join(F.broadcast(counts), F.col(group).eqNullSafe(F.col("_group")))
              .withColumn("_slice", F.floor(F.col(key) / F.lit(float(2 ** KEY_BITS)) * F.col("_slices")))
              .drop("_group", "_slices"))
    in_order = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sliced.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_at"))
               .agg(F.sum(weight).alias("_sum"))
               .withColumn("_offset", F.coalesce(F.sum("_sum").over(in_order), F.lit(0)))
               .drop("_sum"))
    in_slice = (Window.partitionBy(group, "_slice").orderBy(key)
                .rowsBetween(Window.unboundedPreceding, -1))
    return (sliced.withColumn("_within", F.coalesce(F.sum(weight).over(in_slice), F.lit(0)))
            .join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_at")))
            .withColumn(name, F.col("_offset") + F.col("_within"))
            .drop("_group", "_at", "_slice", "_offset", "_within"))
