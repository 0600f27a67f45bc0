"""Exact deduplication of documents by whole text, safe for texts with millions of copies.

Copies are combined three times, each time by the text itself and not only by
its digest: within each task, within each of ``SALTS`` salted parts of a digest,
and once more over the parts' winners. However many copies a text has, no task
sees more than one row of it per task or part before.

Null texts count as empty. Of equal texts the row with the largest ``doc_id``
stays, null ids last; rows that also share the id are told apart by their other
columns, and rows alike in every column are one document listed twice, of which
one stays. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from retaillake.llm.tables import fresh, read

#: Parts into which the copies of one text are dealt; bits of a long.
SALTS = 64


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: its group of equal texts and whether it stays.

    Columns: doc_id, keep_id (the id that stays), group_size, kept, text_sha256.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("text_sha256"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"))
    salted = rows.groupBy("text_sha256", "salt", "text").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    winners = salted.groupBy("text_sha256", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
        F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts"))
    # Each part of a group gets its own row, so that the copies of one text are joined in as many tasks.
    verdicts = winners.select(
        "text_sha256", "keep_id", "group_size",
        F.explode(F.expr(f"filter(sequence(0, {SALTS - 1}), s -> getbit(salts, s) = 1)")).alias("salt"))
    return (rows.drop("text").join(verdicts, ["text_sha256", "salt"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One whole row of ``docs`` per distinct text, with all its columns."""
    digest, salt, row, rank, key, null_text = fresh(docs, "digest", "salt", "row", "rank", "key", "null_text")
    others = [c for c in docs.columns if c != "text"]
    comparable = [f.name for f in docs.schema
                  if f.name != "text" and not isinstance(f.dataType, (MapType, VariantType))]
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        text.alias(key), F.sha2(text, 256).alias(digest),
        F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias(salt),
        F.struct("doc_id", F.xxhash64("text", *comparable).alias("rest")).alias(rank),
        F.struct(F.col("text").isNull().alias(null_text), *others).alias(row))
    for keys in ([digest, salt, key], [digest, key]):
        rows = rows.groupBy(*keys).agg(F.max_by(row, rank).alias(row), F.max(rank).alias(rank))
    kept_text = F.when(~F.col(row)[null_text], F.col(key)).alias("text")
    return rows.select(*[kept_text if c == "text" else F.col(row)[c].alias(c) for c in docs.columns])


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return duplicate_groups(read(spark, folder, "documents"))
