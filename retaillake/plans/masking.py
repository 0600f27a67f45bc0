"""A copy of Silver for people who may not know the customers."""

from __future__ import annotations

import hashlib
import secrets
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retaillake.operators.batches import union_batches
from retaillake.plans.lake import Lake, read_partitioned, read_silver, silver_schema
from retaillake.plans.silver import promote_all_dates
from retaillake.schemas import DATASETS, dataset
from retaillake.session import new_work_dir

PERSONAL = ("customer_name", "email", "phone")


def pseudonym(column: str, secret: bytes) -> Column:
    """HMAC-SHA256 of a text column in hex: equal for equal texts, and not to be guessed without the secret.

    The secret's padded key stands in the query plan, so event logs need the same care as the secret.
    """
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.unhex(F.lit(bytes(b ^ pad for b in key).hex())) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.col(column).cast("binary")), 256))), 256)


def masked_schema(name: str) -> T.StructType:
    return T.StructType([T.StructField("customer_ref", T.StringType()) if f.name == "customer_id" else f
                         for f in silver_schema(name).fields if f.name not in PERSONAL])


def masked_rows(spark: SparkSession, lake: Lake, name: str, secret: bytes) -> DataFrame:
    """The Silver rows of ``name`` with pseudonyms and without personal columns."""
    rows = read_silver(spark, lake, name)
    if "customer_id" in rows.columns:
        rows = rows.withColumn("customer_ref", pseudonym("customer_id", secret))
    return rows.select(*masked_schema(name).fieldNames())


def write_masked(spark: SparkSession, lake: Lake, target: str, secret: bytes) -> None:
    """Writes all five Silver datasets below ``target`` by batch date, with pseudonyms and without personal columns.

    Each Silver file holds one date, so rows are written where they are read, without a shuffle.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")

    def write(name: str) -> None:
        masked_rows(spark, lake, name, secret).write.partitionBy("partition_date").parquet(f"{target}/{name}")

    with ThreadPoolExecutor(max_workers=len(DATASETS)) as pool:
        list(pool.map(write, DATASETS))


def read_masked(spark: SparkSession, target: str, name: str) -> DataFrame:
    return read_partitioned(spark, f"{target}/{name}", masked_schema(name))


def masked_lake_copy(spark: SparkSession, source: str, secret: bytes | None = None) -> DataFrame:
    """Promotes all dates, writes the masked copy, and tells whose each copied order, payment and return is.

    Copies made with the same secret can be joined. Without one, a random secret is drawn and
    forgotten, and the pseudonyms hold within this copy alone.
    """
    target = new_work_dir(spark, "masked-lake")
    write_masked(spark, promote_all_dates(spark, source, DATASETS), target, secret or secrets.token_bytes(32))
    rows = union_batches(*[read_masked(spark, target, n).select(
        F.lit(n).alias("dataset"), F.col(dataset(n).key).alias("record_key"), "partition_date", "customer_ref")
        for n in ("orders", "payments", "returns")])
    known = read_masked(spark, target, "customers").select(F.col("customer_ref").alias("_known"))
    return rows.join(known, F.col("customer_ref") == F.col("_known"), "left").select(
        *rows.columns, F.col("_known").isNotNull().alias("customer_known"))
