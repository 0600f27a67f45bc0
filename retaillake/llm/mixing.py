"""Mixing sources to target weights by whole documents, with repeats where a source runs short.

Every document gets a random but reproducible place within its source, from a
hash of its id and text. The places are ranges of a hash, and running totals of
words over them are computed range by range, so a source with a third of the
corpus is spread over many tasks. The place at which a source's budget is used
up is then one number per source, and picking documents needs no shuffle.

Null texts and texts without words have size 0. Null sources form one source.
Documents alike in id and text share their place and are taken together. A
source without words gets target 0 and none of its documents is taken.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retaillake.llm.prefix_sums import hash_key, with_total_before
from retaillake.llm.tables import fresh, read, stored

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
#: Share of a source's target that may be left when filling ends.
NEAR = 0.001
#: A fill takes the documents between two places whose size is within what was left.
FILLS = "fills array<struct<after: long, last: long, most: double>>"
WORD = r"[^\x20\x09-\x0D]+"


def fill_targets(sizes: dict[str | None, int], weights: dict[str | None, float], total: float,
                 max_repeats: int = MAX_REPEATS) -> dict[str | None, float]:
    """Shares ``total`` among sources by weight; none gets over ``max_repeats`` times its size.

    What a full source cannot take is shared again by weight among the others.
    """
    targets, open_ = {}, set(sizes)
    left = float(total)
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] >= max_repeats * sizes[s]}
        if not full:
            return targets | {s: unit * weights[s] for s in open_}
        targets |= {s: float(max_repeats * sizes[s]) for s in full}
        open_ -= full
        left = max(0.0, total - sum(targets[s] for s in sorted(targets, key=_code_point_order)))
    return targets


def _code_point_order(source: str | None) -> tuple[bool, str]:
    return source is None, source or ""


def _place() -> F.Column:
    return hash_key(F.lit("mix"), "doc_id", "text")


def _words() -> F.Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, source, place and size (words) of every document."""
    return docs.select("doc_id", F.col("source").cast("string").alias("source"), _place().alias("place"),
                       _words().alias("size"))


def plan_mix(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: source_size, target, whole passes, and the ranges of places taken once more.

    ``sizes`` has the columns of :func:`measured`. Only the sources' totals
    come to the driver, one row per source.
    """
    spark = sizes.sparkSession
    totals = {r.source: r.n for r in sizes.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    by_source = dict(zip(sorted(totals, key=_code_point_order), cycle(weights), strict=False))
    targets = fill_targets(totals, by_source, sum(totals.values()), max_repeats)
    passes = {s: int(targets[s] // totals[s]) if totals[s] else 0 for s in totals}
    left = {s: targets[s] - passes[s] * totals[s] for s in totals}
    fills: dict[str | None, list[tuple]] = {s: [] for s in totals}
    after = {s: -1 for s in totals if left[s] > 0}
    while after:
        # Documents behind the last cut that still fit, taken in order while their sum does.
        limits = spark.createDataFrame([(s, after[s], left[s], passes[s], fills[s]) for s in after],
                                       f"mix_source string, after long, most double, passes int, {FILLS}")
        fitting = (sizes.where("size > 0").join(F.broadcast(limits), F.col("source").eqNullSafe(F.col("mix_source")))
                   .where((F.col("place") > F.col("after")) & (F.col("size") <= F.col("most")) & (_times() < max_repeats))
                   .select("source", "place", "size", "most"))
        upto = F.col("before") + F.col("size")
        cuts = {c.source: c for c in with_total_before(fitting, "source", "place", "size", "before")
                .where(upto <= F.col("most")).groupBy("source")
                .agg(F.max("place").alias("last"), F.max(upto).alias("taken")).collect()}
        for s in list(after):
            if s in cuts:
                fills[s].append((after[s], cuts[s].last, left[s]))
                after[s], left[s] = cuts[s].last, left[s] - cuts[s].taken
            if (s not in cuts and after[s] == -1) or left[s] <= NEAR * targets[s]:
                del after[s]
            elif s not in cuts:
                after[s] = -1
    plan = spark.createDataFrame(
        [(s, totals[s], targets[s], passes[s], left[s], fills[s]) for s in totals],
        f"mix_source string, source_size long, target double, passes int, left double, {FILLS}")
    # What is then left of the budget goes to the one further document whose size comes closest to it.
    miss = F.abs(F.col("size") - F.col("left"))
    extra = (sizes.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("mix_source")))
             .where((_times() < max_repeats) & (miss < F.col("left"))).groupBy(F.col("source").alias("extra_source"))
             .agg(F.min(F.struct(miss.alias("miss"), "place"))["place"].alias("extra_place")))
    return stored(plan.join(extra, F.col("mix_source").eqNullSafe(F.col("extra_source")), "left").select(
        "mix_source", "source_size", "target", "passes", "fills",
        F.coalesce("extra_place", F.lit(-1)).alias("extra_place")), "mix-plan")


def _times() -> F.Column:
    """Whole passes, and fills that took the document; one without words is taken by one fill at most."""
    fills = F.size(F.filter("fills", lambda f: (F.col("place") > f["after"]) & (F.col("place") <= f["last"])
                            & (F.col("size") <= f["most"])))
    return F.col("passes") + F.when(F.col("size") > 0, fills).otherwise(F.least(fills, F.lit(1)))


def _with_repeats(rows: DataFrame, plan: DataFrame, name: str) -> DataFrame:
    """Adds how often the mix takes each of ``rows``, which have source, place and size."""
    extra = (F.col("place") == F.col("extra_place")).cast("int")
    return rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("mix_source"))).withColumn(
        name, _times() + extra)


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it."""
    plan = plan_mix(stored(measured(docs), "mix-sizes"), weights, max_repeats)
    row, = fresh(plan, "row")
    packed = docs.select(F.struct(*docs.columns).alias(row), F.col("source").cast("string").alias("source"),
                         _place().alias("place"), _words().alias("size"))
    taken = _with_repeats(packed, plan, "repeats").where("repeats > 0")
    return (taken.select(row, F.explode(F.sequence(F.lit(1), F.col("repeats"))).alias("copy"))
            .select(*[F.col(row)[c].alias(c) for c in docs.columns]))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes from it."""
    sizes = stored(measured(read(spark, folder, "documents")), "mix-sizes")
    return (_with_repeats(sizes, plan_mix(sizes), "repeats")
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats"))
