"""A hash tree over a dataset, by which anyone can check a single document against one root.

Every document is a leaf. The leaves of a source, by ascending id, form a tree in
which up to 16 neighbours at a time are hashed into one node, until one node is
left: the source's root. The roots of all sources form the last tree in the same way.

The witness of a document holds the digests beside its path to the root. Leaves are
appended in order. Each run of siblings that completes extends the witnesses of all
leaves below it at once, since these share the nodes above them. A task appends an
aligned block of at most 4,096 leaves; the roots of the blocks are the leaves of the
next round of appends, and what lies beside a block on the way up extends its leaves'
witnesses. So no task holds more than a block, whatever the size of a source.

Null values count as such, unlike empty ones. Null sources come first and form one
source. Null ids come first in their source; rows that share an id are ordered by
digest, and rows alike in all hashed columns are leaves of their own. A table without
rows has no root and gives an empty result.
"""

from __future__ import annotations

import hashlib
import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retaillake.llm.tables import read, stored
from retaillake.llm.text_batches import prepare_workers

HASHED = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 16
LEVELS = 3
#: Neighbouring nodes that one task takes up ``LEVELS`` levels.
BLOCK = ARITY ** LEVELS
PATH = "array<struct<before: string, after: string>>"


class Node:
    """A node that learns its siblings and its parent once its run of siblings is complete."""

    __slots__ = ("after", "before", "digest", "parent")

    def __init__(self, digest: str):
        self.digest, self.parent, self.before, self.after = digest, None, "", ""

    def path(self) -> list[tuple[str, str]]:
        """Digests before and after this node among its siblings, then those of each node above."""
        found, node = [], self
        while node.parent:
            found.append((node.before, node.after))
            node = node.parent
        return found


class Tree:
    """A tree that grows by appends; runs of siblings stay open until they have ``ARITY`` nodes."""

    def __init__(self):
        self.open: list[list[Node]] = [[]]

    def append(self, node: Node, level: int = 0) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append(node)
        if len(self.open[level]) == ARITY:
            self.complete(level)

    def complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [n.digest for n in run]
        parent = Node(hashlib.sha256("".join(digests).encode()).hexdigest())
        for i, node in enumerate(run):
            node.parent, node.before, node.after = parent, "".join(digests[:i]), "".join(digests[i + 1:])
        self.append(parent, level + 1)

    def close(self, levels: int) -> Node:
        """Completes what is open below the node that is ``levels`` up, and returns that node."""
        for level in range(levels):
            if self.open[level]:
                self.complete(level)
        return self.open[levels][0]


def grow(nodes: pa.Table) -> tuple[list[Node], Node]:
    """Appends one block; ``nodes`` has position, size (nodes in the whole tree) and digest."""
    tree, leaves = Tree(), [Node(d) for d in nodes.sort_by("position").column("digest").to_pylist()]
    for leaf in leaves:
        tree.append(leaf)
    size = nodes.column("size")[0].as_py()
    return leaves, tree.close(next(n for n in range(LEVELS + 1) if n == LEVELS or ARITY ** n >= size))


def numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Adds position, the rank of each row within its ``tree``, and size, the rows of that tree.

    Rows are sorted over all tasks by ranges; a tree that spans many of them is
    put together from their counts.
    """
    ranged = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("place", F.monotonically_increasing_id()), "tree-order")
    part = F.shiftright("place", 33).alias("part")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (ranged.groupBy("tree", part).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
            .select("tree", "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                    F.sum("rows").over(tree).alias("size")))
    return (ranged.withColumn("part", part).join(runs, ["tree", "part"])
            .withColumn("position", F.col("place") + F.col("shift")).drop("part", "place", "shift"))


def _block() -> Column:
    return F.floor(F.col("position") / BLOCK).alias("block")


def tree_levels(nodes: DataFrame) -> list[DataFrame]:
    """The nodes of all trees, then the roots of their blocks, and so on until each tree has one node."""
    def close(key: tuple, block: pa.Table) -> pa.Table:
        tree, number = (k.as_py() for k in key)
        size = -(-block.column("size")[0].as_py() // BLOCK)
        return pa.table({"tree": [tree], "position": [number], "size": [size], "digest": [grow(block)[1].digest]})

    prepare_workers(nodes)
    levels = [stored(nodes, "tree-nodes")]
    left = levels[0].agg(F.max("size")).first()[0] or 1
    while left > 1:
        below = levels[-1].select("tree", "position", "size", "digest")
        levels.append(stored(below.groupBy("tree", _block()).applyInArrow(
            close, "tree string, position long, size long, digest string"), "tree-nodes"))
        left = -(-left // BLOCK)
    return levels


def _with_paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Adds root and path to ``nodes``; ``above`` has them for the roots of the nodes' blocks."""
    names = nodes.columns
    path_type = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))

    def extend(block: pa.Table, higher: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        rest = [(side["before"], side["after"]) for side in higher.column("path")[0].as_py()]
        paths = pa.array([leaf.path() + rest for leaf in grow(block)[0]], path_type)
        root = pa.array([higher.column("root")[0].as_py()] * len(paths), pa.string())
        return pa.table([*(block.column(n) for n in names), root, paths], names=[*names, "root", "path"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema.fields)
    return (nodes.groupBy("tree", _block()).cogroup(above.groupBy("tree", "position"))
            .applyInArrow(extend, f"{schema}, root string, path {PATH}"))


def witnesses(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The first of ``levels`` with ``path``, from each node up to where the paths of ``tops`` end.

    ``tops`` has tree, root and path for each tree: its last node and what lies beside that further up.
    """
    if len(levels) == 1:
        return levels[0].join(tops, "tree")
    above = tops.withColumn("position", F.lit(0).cast("long"))
    for nodes in levels[-2:0:-1]:
        above = stored(_with_paths(nodes, above), "tree-paths")
    return _with_paths(levels[0], above)


def digest_of(*values: Column) -> Column:
    """SHA-256 over all values, each with its length, so that no two rows are written alike."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")),
                        F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf with this digest leads to along ``path``."""
    return F.aggregate(path, digest, lambda node, side: F.sha2(F.concat(side["before"], node, side["after"]), 256))


def siblings(path: Column) -> Column:
    """All digests of a witness in one text, from the leaf's siblings up."""
    return F.array_join(F.transform(path, lambda side: F.concat(side["before"], side["after"])), "")


def manifest(leaves: DataFrame) -> DataFrame:
    """Adds the witness of every leaf: subroot (of its source), root (of all) and path.

    ``leaves`` has source, doc_id and digest; further columns are kept, but for those named
    tree, part, place, shift, block, position, size, root and path.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    sources = tree_levels(numbered(leaves.withColumn("tree", tree), "doc_id", "digest"))
    subroots = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    top = tree_levels(numbered(subroots, "name"))
    last = top[-1].select("tree", F.col("digest").alias("root"), F.expr(f"cast(array() as {PATH})").alias("path"))
    tops = witnesses(top, last).select(F.col("name").alias("tree"), F.col("digest").alias("root"), "path")
    root = last.first()
    return witnesses(sources, stored(tops, "tree-paths")).select(
        *leaves.columns, F.col("root").alias("subroot"), F.lit(root and root["root"]).cast("string").alias("root"), "path")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's leaf and witness, checked after a fifth of the texts were tampered with."""
    docs = read(spark, folder, "documents")
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0,
                      digest_of(*(text if c == "text" else F.col(c) for c in HASHED)))
    digest = digest_of(*map(F.col, HASHED))
    leaves = docs.select("doc_id", "source", digest.alias("digest"), F.coalesce(tampered, digest).alias("seen"))
    found = manifest(stored(leaves, "leaves"))
    root = folded(F.col("seen"), F.col("path"))
    return found.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root",
                        F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"),
                        root.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
