"""Near-duplicate documents by the share of word runs they have in common, found with SetSketch.

A document stands for its set of runs of words. Two documents are linked when
their sets have at least four fifths of their union in common, and linked
documents form a group, directly or through others.

Candidates come from sketches. Each of the 128 registers of a sketch holds the
least of the set's hash values on an exponential scale, cut off at both ends. So the
registers of a union are the greater ones of its parts, and two sets share a register
about as often as their similarity says. Sets that share a band of four registers are
neighbours; of those with a similarity of 0.8 all but one in twenty million are. The
registers of two neighbours together give the likelihood of each similarity; where it
is greatest well below the bound, the pair is dropped. The others are compared in full.

Groups of any size are compared in two steps. First all neighbours in a band are
compared with one of them, the hub. What that links needs no further comparison.
Then only the sets that did not end up with most of their neighbours are compared
with these, in blocks of bounded size.

Null texts and texts without words have an empty set and are linked with nothing.
A text with fewer words than a run is one run as a whole. Repeated rows are members
of the same group. An empty table gives an empty result.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retaillake.llm.components import components
from retaillake.llm.tables import read, stored
from retaillake.llm.text_batches import prepare_workers, with_text_columns

WORDS = 2
#: Per cent of the union that linked sets share.
SIMILARITY = 80
REGISTERS, BAND = 128, 4
#: Base and rate of the registers' scale, and their greatest value.
BASE, RATE, TOP = 1.001, 20.0, 2 ** 16 - 1
#: Pairs are compared in full unless their likeliest similarity is lower by more than this, five standard errors.
SLACK = 0.18
#: Runs of words on one side of a block of comparisons.
BLOCK_RUNS = 500_000
#: Parts into which the documents with equal sets are dealt; bits of a long.
SALTS = 64


@cache
def _hashing(n: int) -> np.ndarray:
    """Odd factors and summands of ``n`` hash functions."""
    return np.random.default_rng(20).integers(0, 1 << 64, (2, n), np.uint64) | np.uint64(1)


def run_sets(texts: list[str | None], words: int = WORDS) -> list[np.ndarray]:
    """The sorted, distinct hashes of each text's runs of ``words`` words, in lower case."""
    split = [(t or "").encode().lower().split() for t in texts]
    known = {w: xxhash.xxh3_64_intdigest(w) for w in {w for s in split for w in s}}
    factors, sets = _hashing(64)[0], []
    for s in split:
        hashes = np.fromiter(map(known.__getitem__, s), np.uint64, len(s))
        length = min(words, len(s))
        runs = np.full(len(s) - length + 1 if s else 0, length, np.uint64)
        for i in range(length):
            runs = (runs ^ runs >> np.uint64(29)) * factors[0] + hashes[i:len(s) - length + 1 + i]
        sets.append(np.unique((runs ^ runs >> np.uint64(32)) * factors[1]))
    return sets


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers for each set; none may be empty."""
    factors, summands = (_hashing(REGISTERS) >> np.uint64(32) | np.uint64(1)).astype(np.uint32)
    least = np.empty((len(sets), REGISTERS), np.uint32)
    ends = np.cumsum([len(s) for s in sets])
    first = 0
    while first < len(sets):
        # Some 16,000 values at a time stay in the processor's cache.
        begin = ends[first] - len(sets[first])
        last = max(first + 1, int(np.searchsorted(ends, begin + 16_000, "right")))
        values = (np.concatenate(sets[first:last]) >> np.uint64(32)).astype(np.uint32)
        starts = np.concatenate([[0], ends[first:last - 1] - begin])
        for i in range(REGISTERS):
            least[first:last, i] = np.minimum.reduceat(values * factors[i] + summands[i], starts)
        first = last
    rates = -np.log1p(-(least + 0.5) / 2 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(rates) / np.log(BASE)), 0, TOP).astype(np.uint16)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One key for each band of each sketch; equal bands have equal keys."""
    factors, summands = _hashing(REGISTERS // BAND)
    return (np.ascontiguousarray(sketches).view(np.uint64) * factors + summands).view(np.int64)


def may_be_similar(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray,
                   similarity: int = SIMILARITY) -> np.ndarray:
    """Whether the likeliest similarity of a sketch with each of ``others`` comes near the bound.

    The likelihood of the registers that are greater, smaller and equal, given both sizes, has
    one peak; it lies above a similarity if the likelihood still rises there.
    """
    fits = 100 * np.minimum(size, sizes) >= similarity * np.maximum(size, sizes)
    at = similarity / 100 - SLACK
    share, step = size / (size + sizes), (BASE - 1) / BASE
    chance, slope = [], []
    for part in (share, 1 - share):
        inner = 1 - np.maximum(part - (1 - part) * at, 1e-9) * step
        chance.append(-np.log(inner) / np.log(BASE))
        slope.append(-(1 - part) * step / inner / np.log(BASE))
    greater, smaller = (one > others).sum(1), (one < others).sum(1)
    rise = greater * slope[0] / chance[0] + smaller * slope[1] / chance[1]
    rise -= (others.shape[1] - greater - smaller) * (slope[0] + slope[1]) / (1 - chance[0] - chance[1])
    return fits & (rise >= 0)


def similar(one: np.ndarray, others: list[np.ndarray], similarity: int = SIMILARITY) -> np.ndarray:
    """Whether ``one`` and each of ``others``, none of them empty, share enough of their union."""
    sizes = np.array([len(s) for s in others])
    flat = np.concatenate(others)
    found = one[np.minimum(np.searchsorted(one, flat), len(one) - 1)] == flat
    shared = np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64)
    return 100 * shared >= similarity * (len(one) + sizes - shared)


def sketched(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Every document's doc_id, text_hash, runs (size of its set), digest of the set and sketch."""
    def sketch(texts: list[str | None]) -> list:
        sets = run_sets(texts, words)
        full = [s for s in sets if len(s)]
        made = iter(registers(full)) if full else iter(())
        return [[len(s) for s in sets], [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                [next(made).tobytes() if len(s) else None for s in sets]]

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return with_text_columns(rows, sketch, "runs bigint, digest binary, sketch binary", drop_text=True)


def neighbours(sets: DataFrame) -> DataFrame:
    """``hub`` and ``node`` for every node of ``sets`` (node, sketch) that shares a band with others.

    The hub is the smallest node with that band; it is a neighbour of itself.
    """
    prepare_workers(sets)

    def keys(batches):
        for batch in batches:
            if batch.num_rows:
                made = band_keys(_sketches(batch.column("sketch").to_pylist()))
                nodes = np.repeat(batch.column("node").to_numpy(), made.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(made.ravel()), pa.array(nodes)], names=["band", "node"])

    bands = sets.select("node", "sketch").mapInArrow(keys, "band long, node long")
    hubs = bands.groupBy("band").agg(F.min("node").alias("hub"), F.count("node").alias("n")).where("n > 1")
    return bands.join(hubs.drop("n"), "band").select("hub", "node").distinct()


def _sketches(values: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(values), np.uint16).reshape(len(values), -1)


def links_between(ones: DataFrame, others: DataFrame, texts: DataFrame, words: int = WORDS,
                  similarity: int = SIMILARITY) -> DataFrame:
    """Links (a, b) between similar sets of both sides that have the same hub and aren't linked yet.

    Both sides have hub, node and part_of, which is equal for nodes known to be linked; ``texts`` has
    node, runs, sketch and text. Where a node is similar to many nodes that are part of the same, one
    link stands for all. Each side of a hub is dealt into blocks of about :data:`BLOCK_RUNS` runs, and
    every two blocks meet in a task of their own.
    """
    def blocks(side: DataFrame, name: str) -> DataFrame:
        return side.join(texts.select("node", "runs"), "node").groupBy("hub").agg(
            F.ceil(F.sum("runs") / BLOCK_RUNS).alias(name))

    grid = stored(blocks(ones, "rows").join(blocks(others, "columns"), "hub"), "blocks")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return (side.join(grid, "hub").withColumn(f"{own}_no", F.pmod(F.xxhash64("node"), F.col(own)))
                .withColumn(f"{other}_no", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
                .select("hub", "rows_no", "columns_no", "node", "part_of").join(texts, "node")
                .toDF("node", "hub", "rows_no", "columns_no", "part_of", *texts.drop("node").columns)
                .groupBy("hub", "rows_no", "columns_no"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        a, b = [], []
        if left.num_rows and right.num_rows:
            sketches, sizes = _sketches(left.column("sketch").to_pylist()), left.column("runs").to_numpy()
            sets = run_sets(left.column("text").to_pylist(), words)
            nodes, parts = left.column("node").to_numpy(), left.column("part_of").to_numpy()
            rows = zip(*(right.column(c).to_pylist() for c in ("node", "part_of", "runs")),
                       _sketches(right.column("sketch").to_pylist()),
                       run_sets(right.column("text").to_pylist(), words), strict=True)
            for node, part, size, sketch, its_set in rows:
                close = np.flatnonzero((parts != part) & may_be_similar(sketch, size, sketches, sizes, similarity))
                if len(close):
                    close = close[similar(its_set, [sets[i] for i in close], similarity)]
                    for i in np.unique(parts[close], return_index=True)[1]:
                        a.append(node)
                        b.append(int(nodes[close[i]]))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return dealt(ones, "rows", "columns").cogroup(dealt(others, "columns", "rows")).applyInArrow(
        compare, "a long, b long")


def _merged(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with ``part_of`` replaced by the smallest one that ``links`` lead to."""
    roots = components(links)
    return members.join(roots, F.col("part_of") == roots["node"], "left").select(
        members["node"], F.coalesce("root", "part_of").alias("part_of"))


def linked_sets(sets: DataFrame, texts: DataFrame, near: DataFrame, words: int = WORDS,
                similarity: int = SIMILARITY) -> DataFrame:
    """``node`` and ``part_of``, equal for all nodes of ``sets`` that similar sets link."""
    alone = sets.select("node", F.col("node").alias("part_of"))
    pairs = near.withColumn("part_of", F.col("node"))
    hubs, spokes = pairs.where("node = hub"), pairs.where("node != hub")
    parts = stored(_merged(alone, links_between(hubs, spokes, texts, words, similarity)), "linked-sets")

    around = stored(near.join(parts, "node"), "neighbours")
    most = (around.groupBy("hub", "part_of").agg(F.count("node").alias("n"))
            .groupBy("hub").agg(F.max_by("part_of", F.struct("n", "part_of")).alias("most"), F.count("n").alias("parts"))
            .where("parts > 1").drop("parts"))
    split = around.join(most, "hub")
    outside = split.where("part_of != most")
    more = links_between(split.drop("most"), outside.drop("most"), texts, words, similarity)
    ends = [parts.select(F.col("node").alias(c), F.col("part_of").alias(f"{c}_part")) for c in ("a", "b")]
    return _merged(parts, stored(more, "late-links").join(ends[0], "a").join(ends[1], "b").select("a_part", "b_part"))


def near_duplicates(docs: DataFrame, words: int = WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Every document's group: doc_id, n_shingles, component_id (the group's smallest doc_id) and kept."""
    salt: Column = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")
    rows = stored(sketched(docs, words).withColumn("salt", salt), "sketches")
    sets = stored(
        rows.where("runs > 0").groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.min(F.struct("text_hash", "doc_id")).alias("row"),
            F.max("runs").alias("runs"), F.max("sketch").alias("sketch"),
            F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts"))
        .withColumn("node", F.monotonically_increasing_id()), "distinct-sets")
    near = stored(neighbours(sets), "neighbours")

    wanted = (near.select("node").distinct().join(sets, "node")
              .select("node", "runs", "sketch", F.col("row.text_hash").alias("hash"), F.col("row.doc_id").alias("id")))
    whole = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    texts = stored(wanted.join(whole, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")))
                   .select("node", "runs", "sketch", "text").dropDuplicates(["node"]), "neighbours-texts")

    groups = stored(linked_sets(sets, texts, near, words, similarity).join(sets, "node"), "groups")
    least = groups.groupBy("part_of").agg(F.min("first_id").alias("component_id"))
    # Documents with equal sets are joined in several parts, each with its own row of the group.
    named = groups.join(least, "part_of").select(
        "digest", "component_id",
        F.explode(F.expr(f"filter(sequence(0, {SALTS - 1}), s -> getbit(salts, s) = 1)")).alias("salt"))
    found = F.when(F.col("runs") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (rows.join(named, ["digest", "salt"], "left")
            .select("doc_id", F.col("runs").alias("n_shingles"), found.alias("component_id"),
                    F.col("doc_id").eqNullSafe(found).alias("kept")))


def documents_by_shared_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of documents that share most pairs of words."""
    return near_duplicates(read(spark, folder, "documents"))
