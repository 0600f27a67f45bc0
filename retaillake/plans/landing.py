"""Loading landed daily files into Bronze, each file exactly once in its newest version.

Shops drop their files as ``<anything>/<dataset>/YYYY-MM-DD.parquet`` below one
landing root, and append to a day's file by rewriting it. Every file has a
Bronze partition of its own, by date and folder, which a newer version
replaces whole. The lake keeps the time and size of each file it holds, so a
run opens only files that are new or changed, and a run that stopped is made
good by the next one. All other file names are ignored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retaillake.functions.batch import batch_date
from retaillake.operators.batches import union_batches
from retaillake.plans.lake import COMPRESSION, LANDING, PARENTS, Lake, read_partitioned, reopen, store_schema, write_empty
from retaillake.schemas import DATASETS, dataset
from retaillake.sources.bronze import FILE_PATH, SOURCE_FILE, path_exists, raw_schema, read_files

# What the binary file source yields; the contents are never read.
LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# ``length`` is null once a file is gone from the landing folders.
LANDED_SCHEMA = T.StructType([
    T.StructField(FILE_PATH, T.StringType()), T.StructField("modified", T.TimestampType()),
    T.StructField("length", T.LongType()), T.StructField("run", T.LongType())])


def _below(spark: SparkSession, root: str, path: Column) -> Column:
    """A file's path below the landing root, whatever scheme either is written with."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(root)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    top = system.makeQualified(folder).toUri().getPath().rstrip("/")
    return F.substr(F.regexp_replace(path, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""), F.lit(len(top) + 2))


def dated_files(spark: SparkSession, root: str, listing: DataFrame) -> DataFrame:
    """The listed files that count: path, file_path below the root, dataset, partition_date, modified and length."""
    parts = F.split(FILE_PATH, "/")
    return (listing.select("path", _below(spark, root, F.col("path")).alias(FILE_PATH),
                           F.col("modificationTime").alias("modified"), "length")
            .select("*", F.try_element_at(parts, F.lit(-2)).alias("dataset"),
                    batch_date(F.element_at(parts, -1)).alias("partition_date"))
            .where(F.col("partition_date").isNotNull() & F.col("dataset").isin(*DATASETS)))


def list_landing(spark: SparkSession, root: str) -> DataFrame:
    """All dated files below the landing root."""
    return dated_files(spark, root, spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                       .option("pathGlobFilter", "*.parquet").load(root))


def load_files(spark: SparkSession, root: str, files: DataFrame, lake: Lake, name: str, complete: bool) -> None:
    """Loads those of ``files`` that are new or changed into the Bronze store of ``name``.

    ``complete`` says that ``files`` are all that the folders hold: files that are
    gone then leave Bronze too. Silver dates from the first one touched on are
    reopened before anything changes.
    """
    ledger = read_partitioned(spark, lake.landed(name), LANDED_SCHEMA)
    held = ledger.groupBy(FILE_PATH).agg(F.max(F.struct("run", "modified", "length")).alias("held"))
    found = files.where(F.col("dataset") == name).join(held, FILE_PATH, "full" if complete else "left")
    changed = found.where(~F.struct("modified", "length").eqNullSafe(F.struct("held.modified", "held.length")))
    # One row per new or changed file.
    todo = changed.select("path", FILE_PATH, "modified", "length").collect()
    if not todo:
        return
    day_of = {r[FILE_PATH]: dt.date.fromisoformat(r[FILE_PATH][-18:-8]) for r in todo}
    run = (ledger.agg(F.max("run")).first()[0] or 0) + 1
    for each in {name, "orders"} if name in PARENTS else {name}:
        reopen(spark, lake, each, min(day_of.values()))
    # No file has this length: whatever a stopped run leaves behind is loaded anew or cleared.
    _remember(spark, lake, name, [(r[FILE_PATH], None, -1, run) for r in todo])

    rows = read_files(spark, [r["path"] for r in todo if r["path"]], name)
    path = _below(spark, root, F.url_decode(F.replace(F.col(FILE_PATH), F.lit("+"), F.lit("%2B"))))
    rows = rows.withColumn(FILE_PATH, path).select(
        *raw_schema(name).fieldNames(), batch_date(SOURCE_FILE).alias("partition_date"),
        F.regexp_replace(FILE_PATH, "/[^/]*$", "").alias(LANDING))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("partition_date", LANDING).parquet(lake.bronze(name), compression=COMPRESSION))

    full = {(r[0], r[1]) for r in rows.select("partition_date", LANDING).distinct().collect()}
    gone = [(day, f.rpartition("/")[0]) for f, day in day_of.items() if (day, f.rpartition("/")[0]) not in full]
    cleared = [f"{lake.bronze(name)}/partition_date={day}/{LANDING}={_escaped(spark, folder)}" for day, folder in gone]
    write_empty(spark, raw_schema(name), [p for p in cleared if path_exists(spark, p)])
    _remember(spark, lake, name, [(r[FILE_PATH], r["modified"], r["length"], run + 1) for r in todo])


def _remember(spark: SparkSession, lake: Lake, name: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(lake.landed(name))


def _escaped(spark: SparkSession, value: str) -> str:
    """A value as Spark writes it in the name of a partition folder."""
    return spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(value)


def load_landing(spark: SparkSession, root: str, lake: Lake, names: Iterable[str] = DATASETS) -> None:
    """Brings Bronze in line with the landing folders: after any number of runs it holds what they hold now.

    Rows that were appended to Bronze otherwise stay as they are. A dataset
    without a dated file is an error, and then nothing is loaded.
    """
    files = list_landing(spark, root)
    present = {r[0] for r in files.select("dataset").distinct().collect()}
    for name in names:
        if name not in present:
            raise FileNotFoundError(f"no dated file for {name} below {root}")
    load_all(spark, root, files, lake, names, complete=True)


def load_all(spark: SparkSession, root: str, files: DataFrame, lake: Lake, names: Iterable[str], complete: bool) -> None:
    """Loads the files of each dataset as jobs of their own; see :func:`load_files`."""
    with ThreadPoolExecutor(max_workers=len(DATASETS)) as pool:
        for job in [pool.submit(load_files, spark, root, files, lake, n, complete) for n in names]:
            job.result()


def landed_rows(spark: SparkSession, lake: Lake) -> DataFrame:
    """Every Bronze row that was loaded from a landed file, by its key and the path of its file."""
    return union_batches(*[
        read_partitioned(spark, lake.bronze(n), store_schema(n)).where(F.col(LANDING).isNotNull()).select(
            F.lit(n).alias("dataset"), "partition_date", F.col(dataset(n).key).alias("record_key"), "created_at",
            F.concat_ws("/", LANDING, SOURCE_FILE).alias(FILE_PATH)) for n in DATASETS])
