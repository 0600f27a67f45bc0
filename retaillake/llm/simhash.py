"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits and stands for a document's runs of words. Documents
whose fingerprints differ in few bits are linked, and linked documents form a group.

To find such fingerprints, each is cut into three segments. Two fingerprints at
distance 2 or less have at least one segment in common, and the segment after it
differs in 2 bits at most. The binary Golay code maps that one to one to six
codewords nearby, such that any two words within 2 bits share a codeword. The equal
segment with such a codeword is a key of some 33 bits; fingerprints that share a key
are compared in full.

Null texts count as empty. Texts without words have fingerprint 0 and are linked
like any other. Repeated rows are members of the same group.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retaillake.llm.components import components
from retaillake.llm.tables import fresh, read, stored
from retaillake.llm.text_batches import prepare_workers, with_text_columns

WORDS, SEED = 3, 42
#: Bits by which linked fingerprints may differ; the keys find all pairs up to 2.
MAX_DISTANCE = 2
#: First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code of 23 bits.
GOLAY = 0b110001110101


def fingerprint(text: str | None, words: int = WORDS) -> int:
    """A bit is set if it is set in over half the hashes of the text's runs of ``words`` words."""
    w = (text or "").encode().lower().split()
    if not w:
        return 0
    runs = [b" ".join(r) for r in zip(*(w[i:] for i in range(words)), strict=False)] or [b" ".join(w)]
    total = np.zeros(64, np.int64)
    for i in range(0, len(runs), 1 << 18):
        hashes = np.array([xxhash.xxh64_intdigest(r, SEED) for r in runs[i:i + (1 << 18)]], "<u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(total * 2 > len(runs), bitorder="little").view("<u8")[0])


@cache
def _golay() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Check bits by data bits; by check difference, the nearest error pattern and the errors of other codewords.

    The others are the five codewords at distance 4 of a word that is 3 bits from its own.
    """
    checks = np.arange(4096) << 11
    for bit in range(22, 10, -1):
        checks = np.where(checks >> bit & 1, checks ^ GOLAY << bit - 11, checks)
    single = [int(checks[1 << i - 11]) if i >= 11 else 1 << i for i in range(23)]
    nearest, others = np.zeros(2048, np.int64), np.full((2048, 5), -1)
    found: dict[int, list[int]] = {}
    for size in range(5):
        for bits in combinations(range(23), size):
            word, check = sum(1 << i for i in bits), 0
            for i in bits:
                check ^= single[i]
            if size < 4:
                nearest[check] = word
            else:
                found.setdefault(check, []).append(word)
    for check, words in found.items():
        if int(nearest[check]).bit_count() == 3:
            others[check] = words
    return checks, nearest, others


def codewords(words: np.ndarray) -> np.ndarray:
    """Indices of up to six Golay codewords near each 23-bit word, -1 where there are fewer."""
    checks, nearest, others = _golay()
    difference = checks[words >> 11] ^ words & 2047
    more = others[difference]
    return np.column_stack([(words ^ nearest[difference]) >> 11, np.where(more < 0, -1, (words[:, None] ^ more) >> 11)])


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of 64-bit fingerprints, and the row that each key belongs to."""
    parts = [(prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    keys, rows = [], []
    for i, same in enumerate(parts):
        near = codewords(parts[(i + 1) % len(parts)])
        row, column = np.nonzero(near >= 0)
        keys.append(i << 40 | same[row] << 12 | near[row, column])
        rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def similar_prints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b) of the distinct fingerprints in ``prints`` (print) that differ in ``max_distance`` bits at most."""
    if max_distance > MAX_DISTANCE:
        raise ValueError(f"keys find pairs up to {MAX_DISTANCE} bits")
    prepare_workers(prints)

    def run(batches):
        for batch in batches:
            values = batch.column("print").to_numpy()
            keys, rows = golay_keys(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])], names=["key", "print"])

    keyed = prints.select("print").mapInArrow(run, "key long, print long")
    one, other = keyed.withColumnRenamed("print", "a"), keyed.withColumnRenamed("print", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return one.join(other, "key").where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id of its group: doc_id, text_hash, print, component_id."""
    rows = with_text_columns(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"),
        lambda texts: [np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64)],
        "print bigint", drop_text=True)
    rows = stored(rows, "fingerprints")
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    linked = components(similar_prints(prints, max_distance))
    rooted = prints.join(linked, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root"))
    groups = stored(rooted, "print-groups")
    least = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(groups.join(least, "root").select("print", "component_id"), "print")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that have a near duplicate with a smaller doc_id.

    Null ids come last. Of rows that share the id and the group, the one with the smallest
    text hash stays, and rows alike in id and text stay or go together.
    """
    groups = stored(near_duplicate_groups(docs), "near-duplicates")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    group = F.coalesce("component_id", "print")
    kept = groups.groupBy(group.alias("group")).agg(F.min(place).alias("kept"))
    text_hash, gone_id, gone_hash = fresh(docs, "text_hash", "gone_id", "gone_hash")
    others = (groups.select(group.alias("group"), place.alias("place")).join(kept, "group").where("place != kept")
              .select(F.col("place.doc_id").alias(gone_id), F.col("place.text_hash").alias(gone_hash)).distinct())
    return (docs.withColumn(text_hash, F.xxhash64("text"))
            .join(others, F.col("doc_id").eqNullSafe(F.col(gone_id)) & (F.col(text_hash) == F.col(gone_hash)),
                  "left_anti").select(*docs.columns))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    return near_duplicate_groups(read(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
