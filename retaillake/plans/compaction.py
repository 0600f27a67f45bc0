"""Rewriting a Silver dataset from many daily files into a few that most filters can skip."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retaillake.plans.lake import read_silver, silver_schema
from retaillake.plans.silver import promote_all_dates

MOST_FILES = 64


def date_slabs(rows_per_date: dict[dt.date, int], files: int) -> list[tuple[list[dt.date], int]]:
    """Cuts the dates, in order, into about as many slabs of similar size as each slab then has files.

    Returns the dates and the number of files of each slab, ``files`` in total at most.
    """
    total, slabs = sum(rows_per_date.values()), {}
    across = max(1, int(files ** 0.5))
    before = 0
    for day in sorted(rows_per_date):
        middle = before + rows_per_date[day] / 2
        slabs.setdefault(int(middle * across / total), []).append(day)
        before += rows_per_date[day]
    return [(days, max(1, int(sum(rows_per_date[d] for d in days) * (files - len(slabs)) / total)))
            for days in slabs.values()]


def compact(rows: DataFrame, path: str, column: str, key: str, files: int = MOST_FILES) -> None:
    """Writes ``rows`` (with ``partition_date``) to ``path`` in at most ``files`` files of similar size.

    The dates are cut into slabs, and each slab into ranges of ``column``, so a file spans few dates
    and few values, and the statistics in its footer rule it out for most filters on either. ``key``
    breaks ties, which lets a value with many rows span several files.
    """
    # One row per batch date.
    counts = {r["partition_date"]: r["count"] for r in rows.groupBy("partition_date").count().collect()}

    def write(number: int, days: list[dt.date], parts: int) -> None:
        (rows.where(F.col("partition_date").between(days[0], days[-1]))
         .repartitionByRange(parts, column, key).sortWithinPartitions(column, key)
         .write.parquet(f"{path}/slab={number}"))

    slabs = date_slabs(counts, files)
    if not slabs:
        rows.coalesce(1).write.parquet(f"{path}/slab=0")
    with ThreadPoolExecutor(max_workers=8) as pool:
        for job in [pool.submit(write, i, *slab) for i, slab in enumerate(slabs)]:
            job.result()


def numbered_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the compacted orders with ``file_no``, the number of the stored file that holds each."""
    rows = spark.read.schema(silver_schema("orders")).parquet(path).select(
        *silver_schema("orders").fieldNames(), F.col("_metadata.file_path").alias("_file"))
    # One row per file.
    numbers = rows.select("_file").distinct().withColumn("file_no", F.row_number().over(Window.orderBy("_file")) - 1)
    return rows.join(F.broadcast(numbers), "_file").drop("_file")


def lake_compaction(spark: SparkSession, source: str) -> DataFrame:
    """Promotes all orders by date, rewrites them for filters on customer and date, and tells each order's file."""
    lake = promote_all_dates(spark, source, ("customers", "products", "orders"))
    path = f"{lake.root}/compacted/orders"
    compact(read_silver(spark, lake, "orders"), path, "customer_id", "order_id")
    return numbered_files(spark, path).select("order_id", "customer_id", "partition_date", "file_no")
