"""Publishing Silver as whole versions that readers can rely on while the next one is built.

Promotion replaces Silver partitions in place, so someone who reads meanwhile may see old and
new dates side by side. A version is a fixed state of all datasets instead::

    published/<dataset>/version=<n>/partition_date=YYYY-MM-DD/   rows, written once by version n
    published/_catalog/version=<n>/                              for each dataset and date, the version that wrote it
    published/_current/<n>                                       an empty file: version n is complete

A version writes only the dates that changed and shares the others with the versions before.
It counts once its marker exists, which is created in one step after everything else is
written. A run that stops earlier leaves files that no reader looks at, and the next run
takes a new number. Versions are never changed.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retaillake.operators.batches import union_batches
from retaillake.plans.lake import COMPRESSION, Lake, read_partitioned, read_runs, read_silver, silver_schema
from retaillake.schemas import DATASETS
from retaillake.sources.bronze import path_exists

CATALOG = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("partition_date", T.DateType()),
    T.StructField("run", T.LongType()), T.StructField("rows", T.LongType()), T.StructField("written_by", T.LongType()),
    T.StructField("version", T.LongType())])


def _root(lake: Lake) -> str:
    return f"{lake.root}/published"


def _names(spark: SparkSession, folder: str) -> list[str]:
    if not path_exists(spark, folder):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return [f.getPath().getName() for f in files]


def versions(spark: SparkSession, lake: Lake) -> list[int]:
    """The numbers of all published versions, in order."""
    return sorted(int(n) for n in _names(spark, f"{_root(lake)}/_current") if n.isdigit())


def _catalog(spark: SparkSession, lake: Lake, version: int) -> DataFrame:
    return read_partitioned(spark, f"{_root(lake)}/_catalog", CATALOG).where(F.col("version") == version)


def publish(spark: SparkSession, lake: Lake, names: Iterable[str] = DATASETS) -> int:
    """Publishes the Silver of all ``names`` as one new version and returns its number.

    Call it when promotion is complete. The rows of dates that were promoted since the last
    version are copied; an unchanged Silver gives a version that shares all of its files.
    """
    done = versions(spark, lake)
    tried = [int(n.partition("=")[2]) for n in _names(spark, f"{_root(lake)}/_catalog") if n.startswith("version=")]
    version = max([*done, *tried, -1]) + 1
    last = _catalog(spark, lake, done[-1] if done else -1).select("dataset", "partition_date", "run", "written_by")
    # One row per dataset and date.
    dates = read_runs(spark, lake, names).join(last, ["dataset", "partition_date", "run"], "left").collect()
    changed = {n: [r["partition_date"] for r in dates if r["dataset"] == n and r["written_by"] is None] for n in names}

    def copy(name: str) -> None:
        rows = read_silver(spark, lake, name).where(F.col("partition_date").isin(changed[name]))
        # Silver is stored by date, so its rows are written where they are read.
        (rows.write.mode("overwrite").partitionBy("partition_date")
         .parquet(f"{_root(lake)}/{name}/version={version}", compression=COMPRESSION))

    with ThreadPoolExecutor(max_workers=len(DATASETS)) as pool:
        list(pool.map(copy, [n for n in names if changed[n]]))
    rows = [(r["dataset"], r["partition_date"], r["run"], r["rows"],
             version if r["written_by"] is None else r["written_by"]) for r in dates]
    (spark.createDataFrame(rows, T.StructType(CATALOG.fields[:-1])).coalesce(1).write.mode("overwrite")
     .parquet(f"{_root(lake)}/_catalog/version={version}"))
    _mark(spark, f"{_root(lake)}/_current/{version}")
    return version


def _mark(spark: SparkSession, marker: str) -> None:
    """Creates an empty file; fails if it exists, as another run then published that version."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(marker)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, False).close()


def read_version(spark: SparkSession, lake: Lake, name: str, version: int | None = None) -> DataFrame:
    """Silver rows of one dataset as a published version has them, the newest by default."""
    known = versions(spark, lake)
    if version is None and known:
        version = known[-1]
    if version not in known:
        raise ValueError(f"no published version {version} in {lake.root}")
    held = _catalog(spark, lake, version).where(F.col("dataset") == name).select(
        "partition_date", F.col("written_by").alias("version"))
    schema = T.StructType([*silver_schema(name).fields, T.StructField("version", T.LongType())])
    rows = read_partitioned(spark, f"{_root(lake)}/{name}", schema)
    return rows.join(F.broadcast(held), ["partition_date", "version"]).select(*silver_schema(name).fieldNames())


def version_counts(spark: SparkSession, lake: Lake, names: Iterable[str] = DATASETS) -> DataFrame:
    """Rows of every dataset in every published version, counted in the stored data: run, dataset, silver_rows."""
    return union_batches(*[
        read_version(spark, lake, n, v).agg(F.count(F.lit(1)).alias("silver_rows")).select(
            F.lit(v).cast("int").alias("run"), F.lit(n).alias("dataset"), "silver_rows")
        for v in versions(spark, lake) for n in names])
