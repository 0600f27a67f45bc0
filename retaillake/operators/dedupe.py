"""Keeping one row per key, and finding keys and rows that repeat.

Survivors are chosen with one aggregation of ``min(struct(order..., payload...))``,
so the choice depends only on the data, never on partitioning or arrival
order. Spark sorts rows for it, as they hold text. They are therefore shuffled
by key first: a task then sorts one shuffle partition, not all that it has read.
Where few keys repeat, only the rows of these need this at all: see :func:`keep_one`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retaillake.functions.ordering import nulls_last_fields
from retaillake.session import stored

# Hashes of keys that every executor may hold at once, some 60 bytes each.
MOST_HASHES = 4_000_000


def pick_survivors(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the smallest by ``order`` (ascending, nulls last).

    Columns of ``df`` not named in ``order`` ride along unchanged. Rows whose
    key is null form one group, so callers drop null keys first.
    """
    keys = list(keys)
    order = list(order)
    payload = [c for c in df.columns if c not in keys]
    fields = nulls_last_fields(order) + [F.col(c) for c in payload if c not in order]
    # The first key alone, so that callers can go on by it without another shuffle.
    best = df.repartition(keys[0]).groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in payload]).select(*df.columns)


def key_hash(keys: Sequence[str]) -> Column:
    """A number that equal keys share. Different keys may share one too, so it only narrows a search."""
    return F.xxhash64(*[F.col(k) for k in keys])


def repeated_hashes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The :func:`key_hash` of every key with two or more rows, once each, as ``_hash``.

    Nearly every hash is a group of its own. Sorting them takes a fraction of the memory
    of a hash table of groups, and what doesn't fit is spilled.
    """
    hashes = df.select(key_hash(keys).alias("_hash")).repartition("_hash")
    copy = F.row_number().over(Window.partitionBy("_hash").orderBy("_hash"))
    return hashes.withColumn("_copy", copy).where("_copy = 2").select("_hash")


def keep_one(df: DataFrame, keys: Sequence[str], order: Sequence[str], gather_by: str | None = None) -> DataFrame:
    """The rows of :func:`pick_survivors`, without a shuffle of those whose key occurs once.

    The keys' hashes are counted first, which moves 8 bytes a row, and those that repeat are stored.
    Survivors of repeated keys are gathered by the column ``gather_by`` if it is given, the others
    stay where they were read. Beyond :data:`MOST_HASHES` repeated keys all rows are shuffled.
    """
    repeated = stored(repeated_hashes(df, keys), "repeated-keys")
    if repeated.count() > MOST_HASHES:
        best = pick_survivors(df, keys, order)
        return best.hint("rebalance", gather_by) if gather_by else best
    same = key_hash(keys) == F.col("_hash")
    best = pick_survivors(df.join(F.broadcast(repeated), same, "left_semi"), keys, order)
    return df.join(F.broadcast(repeated), same, "left_anti").unionByName(
        best.hint("rebalance", gather_by) if gather_by else best)


def survivor_order(columns: Sequence[str], key: str, first: Sequence[str] = ("created_at",),
                   last: Sequence[str] = ()) -> list[str]:
    """The standard tie-break: ``first`` columns, then the others in schema order, then ``last``."""
    rest = [c for c in columns if c != key and c not in first and c not in last]
    return list(first) + rest + list(last)


def row_digest(df: DataFrame) -> Column:
    """128 bits that tell full rows apart; nulls equal nulls and NaN equals NaN."""
    values = [F.col(c) for c in df.columns]
    # A hash passes over nulls, so their places are hashed too.
    nulls = [v.isNull() for v in values]
    return F.struct(*[F.xxhash64(F.lit(seed), *nulls, *values).alias(f"_{seed}") for seed in (0, 1)])


def full_row_counts(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` of every distinct full row, with ``copies``.

    Rows are compared by :func:`row_digest` and ``keep``, so only these are shuffled.
    """
    rows = df.select(*keep, row_digest(df).alias("_digest"))
    return rows.groupBy(*keep, "_digest").agg(F.count(F.lit(1)).alias("copies")).drop("_digest")


def repeated_keys(df: DataFrame, key: str, date_col: str = "partition_date") -> DataFrame:
    """Keys held by two or more rows, with copies, distinct full rows and date range.

    Full rows are first reduced to distinct values with counts (a partial
    aggregate), then rolled up per key, so a hot key costs one row per
    distinct payload.
    """
    per_row = full_row_counts(df.where(F.col(key).isNotNull()), [key, date_col])
    return (
        per_row.groupBy(key)
        .agg(
            F.sum("copies").alias("copies"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min(date_col).alias("first_batch_date"),
            F.max(date_col).alias("last_batch_date"),
        )
        .where(F.col("copies") >= 2)
    )
