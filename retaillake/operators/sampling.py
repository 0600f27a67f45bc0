"""Exact-size sampling and uniform parent picks without a global sort.

Both need each row's position in a fixed pseudo-random order. A global
``row_number`` would pull every row into one task, so rows are first counted
in 4,096 buckets by the top bits of their draw (a bounded, tiny table), the
buckets' running offsets are broadcast, and rows are ranked only within their
bucket. Position = bucket offset + rank in bucket. A sample takes whole buckets
and ranks only the rows of the last one.
"""

from __future__ import annotations

import decimal
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

BUCKET_BITS = 12
N_BUCKETS = 1 << BUCKET_BITS
# Draws are uniform in [0, 2**60); the bucket is their top BUCKET_BITS bits.
_DRAW_BITS = 60


def _bucket(draw: Column) -> Column:
    return F.shiftright(draw, _DRAW_BITS - BUCKET_BITS).cast("int")


def bucket_offsets(df: DataFrame, draw_col: str) -> list[tuple[int, int, int]]:
    """Per bucket: its number, its rows and the rows in all earlier buckets.

    One aggregation to at most :data:`N_BUCKETS` rows, which come to the driver.
    """
    counts = (df.groupBy(_bucket(F.col(draw_col)).alias("_bucket")).agg(F.count(F.lit(1)).alias("_count"))
              .collect())
    rows, running = [], 0
    for r in sorted(counts, key=lambda r: r["_bucket"]):
        rows.append((r["_bucket"], r["_count"], running))
        running += r["_count"]
    return rows


def _in_draw_order(draw_col: str, tiebreak: Sequence[str]) -> WindowSpec:
    order = [F.col(draw_col), *[F.col(c).asc_nulls_last() for c in tiebreak]]
    return Window.partitionBy("_bucket").orderBy(*order)


def with_position(df: DataFrame, draw_col: str, tiebreak: Sequence[str],
                  offsets: list[tuple[int, int, int]] | None = None) -> DataFrame:
    """Adds ``_pos``: the 0-based rank of each row by ``(draw, tiebreak...)``."""
    if offsets is None:
        offsets = bucket_offsets(df, draw_col)
    before = df.sparkSession.createDataFrame(offsets, "_bucket int, _count bigint, _offset bigint")
    with_b = df.withColumn("_bucket", _bucket(F.col(draw_col))).join(F.broadcast(before), "_bucket")
    rank = F.row_number().over(_in_draw_order(draw_col, tiebreak))
    return with_b.withColumn("_pos", F.col("_offset") + rank - 1).drop("_bucket", "_count", "_offset")


def _total(offsets: list[tuple[int, int, int]]) -> int:
    return sum(count for _, count, _ in offsets)


def exact_size(fraction: float | decimal.Decimal | str, n: int) -> int:
    """``round(fraction * n)`` in exact decimal with ties to even (5% of 50 is 2)."""
    k = decimal.Decimal(str(fraction)) * n
    return int(k.quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_EVEN))


def exact_sample(df: DataFrame, draw: Column, tiebreak: Sequence[str], fraction) -> DataFrame:
    """Exactly ``round_half_even(fraction * n)`` rows without replacement.

    The rows with the smallest draws are taken, so for one seed a smaller
    fraction picks a subset of a larger one, and every row has the same
    chance. ``df`` is read three times, so store it first if it is costly.
    """
    staged = df.withColumn("_draw", draw)
    offsets = bucket_offsets(staged, "_draw")
    k = exact_size(fraction, _total(offsets))
    if k <= 0:
        return df.where(F.lit(False))
    last, _, before = [o for o in offsets if o[2] < k][-1]
    staged = staged.withColumn("_bucket", _bucket(F.col("_draw")))
    ranked = (staged.where(F.col("_bucket") == last)
              .withColumn("_rank", F.row_number().over(_in_draw_order("_draw", tiebreak)))
              .where(F.col("_rank") <= k - before).drop("_rank"))
    return staged.where(F.col("_bucket") < last).unionByName(ranked).drop("_draw", "_bucket")


def dense_index(df: DataFrame, draw: Column, tiebreak: Sequence[str]) -> DataFrame:
    """Adds ``_pos`` in ``0..n-1``: a deterministic shuffled numbering of all rows."""
    return with_position(df.withColumn("_draw", draw), "_draw", tiebreak).drop("_draw")


def attach_random_parent(child: DataFrame, parent: DataFrame, pick_draw: Column, parent_draw: Column,
                         parent_tiebreak: Sequence[str], columns: dict[str, str]) -> DataFrame:
    """Gives each child row one parent row, uniformly and with replacement.

    Parents are numbered ``0..m-1`` in a fixed pseudo-random order; each child
    takes parent ``pick_draw % m`` and copies ``columns`` (parent name to
    child name). The child count never changes. An empty parent table is an
    error, since no child could be built.
    """
    staged = parent.withColumn("_draw", parent_draw)
    offsets = bucket_offsets(staged, "_draw")
    m = _total(offsets)
    if m == 0:
        raise ValueError("cannot pick a parent from an empty table")
    numbered = with_position(staged, "_draw", parent_tiebreak, offsets=offsets).drop("_draw")
    picked = child.withColumn("_pick", pick_draw % F.lit(m))
    lookup = numbered.select(F.col("_pos").alias("_pick"), *[F.col(p).alias(c) for p, c in columns.items()])
    return picked.join(lookup, "_pick", "left").drop("_pick")
