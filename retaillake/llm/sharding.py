"""Shards of near-equal bytes that keep similar documents together: a k-d tree over document metadata.

The tree splits the corpus at the weighted median of its widest dimension, then
each half again, until every leaf has about the target bytes. A median is found
by narrowing a range of sort keys: each pass sums the bytes in a few thousand
parts of the range and keeps the part that holds the median, so no pass sorts
or gathers documents. The finished tree is one nested condition per row.

Ties in a dimension are ordered by the text's hash and then by the document's, and
copies in several languages count for the first of them. So equal texts share a
shard, unless they weigh more than :data:`WHOLE_SHARE` of one.
Null texts have no bytes, null dimensions count as 0, and an empty table has no
shards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retaillake.llm.prefix_sums import hash_key, with_total_before
from retaillake.llm.tables import read, stored

SHARDS = 16
#: A sort key has 18 bits of the dimension, 20 of the text's hash and 12 of the document's.
DIM_BITS, TEXT_BITS, DOC_BITS = 18, 20, 12
#: Bits by which each pass narrows the range that holds a median.
PASS_BITS = 13
#: Equal texts up to this share of a shard's bytes are never split.
WHOLE_SHARE = 0.25


@dataclass
class Node:
    """A part of the corpus that becomes ``leaves`` shards, numbered from ``first``."""

    leaves: int
    first: int
    dim: str | None = None
    cut: int = 0
    low: "Node | None" = None
    high: "Node | None" = None


def _sort_key(dim: Column, span: tuple[float, float]) -> Column:
    low, high = span
    scale = (2 ** DIM_BITS - 1) / (high - low) if high > low else 0.0
    return (F.floor((dim - F.lit(low)) * F.lit(scale)).cast("long") * F.lit(2 ** (TEXT_BITS + DOC_BITS))
            + F.col("tie"))


def _leaf(node: Node, spans: dict, value) -> Column:
    """``value(node)`` of the lowest node that a row falls into."""
    if node.dim is None:
        return value(node)
    return (F.when(_sort_key(F.col(node.dim), spans[node.dim]) < F.lit(node.cut), _leaf(node.low, spans, value))
            .otherwise(_leaf(node.high, spans, value)))


def _widest(rows: DataFrame, root: Node, spans: dict, dims: list[str]) -> dict[int, tuple[str, int]]:
    """Of each node that is to be split: its widest dimension, as a share of the whole corpus's, and its bytes."""
    widths = [((F.max(d) - F.min(d)) / F.lit((spans[d][1] - spans[d][0]) or 1.0)).alias(d) for d in dims]
    found = (rows.groupBy(_leaf(root, spans, lambda n: F.lit(n.first if n.leaves > 1 else -1)).alias("node"))
             .agg(F.sum("size").alias("bytes"), *widths).where("node >= 0").collect())
    return {r.node: (max(dims, key=lambda d: r[d]), r.bytes) for r in found}


def _cuts(rows: DataFrame, root: Node, spans: dict, nodes: dict[int, Node],
          widest: dict[int, tuple[str, int]], tolerance: float) -> dict[int, int]:
    """The sort key at which each node is split, for all nodes of a level at once."""
    node = _leaf(root, spans, lambda n: F.lit(n.first if n.first in widest and n.leaves > 1 else -1))
    key = F.lit(None).cast("long")
    for first, (dim, _) in widest.items():
        key = F.when(F.col("node") == first, _sort_key(F.col(dim), spans[dim])).otherwise(key)
    keyed = rows.withColumn("node", node).where("node >= 0").select("node", key.alias("key"), "size")
    goal = {n: b * (nodes[n].leaves // 2) / nodes[n].leaves for n, (_, b) in widest.items()}
    low, before, cuts = dict.fromkeys(widest, 0), dict.fromkeys(widest, 0), {}
    bits = DIM_BITS + TEXT_BITS + DOC_BITS
    while len(cuts) < len(widest):
        step = max(bits - PASS_BITS, 0) if bits <= DOC_BITS else max(bits - PASS_BITS, DOC_BITS)
        in_range, part = F.lit(False), F.lit(0)
        for n in widest.keys() - cuts.keys():
            here = (F.col("node") == n) & (F.col("key") >= low[n]) & (F.col("key") < low[n] + 2 ** bits)
            in_range = in_range | here
            part = F.when(F.col("node") == n, F.shiftright(F.col("key") - F.lit(low[n]), step)).otherwise(part)
        sums = (keyed.where(in_range).groupBy("node", part.alias("part")).agg(F.sum("size").alias("bytes"))
                .groupBy("node").agg(F.sort_array(F.collect_list(F.struct("part", "bytes"))).alias("parts")).collect())
        for r in sums:
            n, at = r.node, before[r.node]
            for part_no, size in r.parts:
                if at + size >= goal[n]:
                    break
                at += size
            start = low[n] + part_no * 2 ** step
            # From this step on, a part of the range is a single text with all of its copies.
            whole = WHOLE_SHARE * widest[n][1] / nodes[n].leaves if step == DOC_BITS else 0
            if size <= max(tolerance * widest[n][1] / nodes[n].leaves, whole) or step == 0:
                # The part that holds the median goes whole to the side where it does less harm.
                cuts[n] = start if goal[n] - at < at + size - goal[n] else start + 2 ** step
            low[n], before[n] = start, at
        bits = step
    return cuts


def grow_tree(rows: DataFrame, dims: list[str], target_bytes: float, tolerance: float = 0.002) -> tuple[Node, dict]:
    """The k-d tree over ``rows`` (size, tie and ``dims``), and the range of each dimension."""
    found = rows.agg(F.sum("size").alias("bytes"), *[f(d).alias(f"{n}_{d}") for d in dims
                                                       for n, f in (("low", F.min), ("high", F.max))]).first()
    spans = {d: (found[f"low_{d}"] or 0.0, found[f"high_{d}"] or 0.0) for d in dims}
    root = Node(max(1, round((found.bytes or 0) / target_bytes)), 0)
    level = {0: root} if root.leaves > 1 else {}
    while level:
        widest = _widest(rows, root, spans, dims)
        cuts = _cuts(rows, root, spans, level, widest, tolerance)
        below = {}
        for first, cut in cuts.items():
            node = level[first]
            half = node.leaves // 2
            node.low, node.high = Node(half, first), Node(node.leaves - half, first + half)
            node.dim, node.cut = widest[first][0], cut
            below |= {n.first: n for n in (node.low, node.high) if n.leaves > 1}
        level = below
    return root, spans


def shard(rows: DataFrame, dims: list[str], target_bytes: float) -> DataFrame:
    """Adds ``shard`` and ``slot``, the row's place in its shard, to ``rows`` (size, tie, place and ``dims``)."""
    root, spans = grow_tree(rows, dims, target_bytes)
    placed = rows.withColumn("shard", _leaf(root, spans, lambda n: F.lit(n.first))).withColumn("one", F.lit(1))
    return with_total_before(placed, "shard", "place", "one", "slot").drop("one")


def measured(docs: DataFrame) -> DataFrame:
    """What sharding needs of each document: bytes, checksum, metadata dimensions and tie-breaks."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    tie = (F.shiftrightunsigned(F.xxhash64(text), 64 - TEXT_BITS) * F.lit(2 ** DOC_BITS)
           + F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - DOC_BITS))
    return docs.select("doc_id", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                       tie.alias("tie"), hash_key("doc_id").alias("place"),
                       F.coalesce(F.crc32(F.col("lang").cast("binary")) / F.lit(2.0 ** 32), F.lit(0.0)).alias("language"),
                       F.log2(size).alias("length"))


def with_one_language(rows: DataFrame) -> DataFrame:
    """``rows`` with the same ``language`` for all copies of a text; only texts that have several are joined."""
    text = F.shiftright("tie", DOC_BITS).alias("text")
    mixed = (rows.groupBy(text, "text_crc32", "size").agg(F.min("language").alias("first"), F.max("language").alias("last"))
             .where("first != last").select("text", "text_crc32", "size", "first"))
    return (rows.withColumn("text", text).join(mixed, ["text", "text_crc32", "size"], "left")
            .withColumn("language", F.coalesce("first", "language")).drop("text", "first"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, split by language and length."""
    rows = stored(with_one_language(stored(measured(read(spark, folder, "documents")), "sizes")), "shard-sizes")
    total = rows.agg(F.sum("size")).first()[0] or SHARDS
    return shard(rows, ["language", "length"], total / SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
