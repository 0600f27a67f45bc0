"""Raw Bronze input: rows tagged with the daily file they were appended to.

Two physical layouts are supported and give the same DataFrame, the declared
columns of the dataset plus ``source_file``:

* a landing folder of flat daily files (``<folder>/YYYY-MM-DD.parquet`` and
  whatever stray files landed next to them), read with
  :func:`read_daily_files`; the file name comes from ``_metadata``;
* an export table ``<dir>/bronze_<dataset>.parquet`` whose rows already carry
  ``source_file``, read with :func:`read_raw`.

Everything downstream works on that shape, adds ``partition_date`` from the
file name and never trusts a file that is not a real calendar date.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retaillake.functions.batch import batch_date
from retaillake.functions.money import to_money, to_rating
from retaillake.schemas import BRONZE_SCHEMAS, dataset

SOURCE_FILE = "source_file"
FILE_PATH = "file_path"


def raw_schema(name: str) -> T.StructType:
    """Declared columns of a dataset plus the name of the file each row came from."""
    return T.StructType(list(BRONZE_SCHEMAS[name].fields) + [T.StructField(SOURCE_FILE, T.StringType(), True)])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Rows of ``<source_dir>/bronze_<name>.parquet`` with the declared schema.

    Columns are matched by name and a column missing from a file reads as
    null, so schema drift in the source never shifts values between columns.
    """
    dataset(name)
    path = f"{source_dir.rstrip('/')}/bronze_{name}.parquet"
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no Bronze input for {name}: {path}")
    return spark.read.schema(raw_schema(name)).parquet(path)


# A file without columns holds nothing but its footer, far below this size in bytes.
MOST_OF_A_FOOTER = 64 * 1024


def _without_columns(spark: SparkSession, files: list[str]) -> set[str]:
    """Those of ``files`` that have no columns, which Spark can't read; tasks look into small files only."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                try:
                    bare = not pq.read_schema(pa.BufferReader(content)).names
                except pa.ArrowInvalid:
                    bare = False  # A damaged file is an error once it is read.
                found += [path] * bare
            yield pa.RecordBatch.from_pydict({"path": pa.array(found, pa.string())})

    small = spark.read.format("binaryFile").load(files).where(F.col("length") <= MOST_OF_A_FOOTER)
    return {_plain(r[0]) for r in small.select("path", "content").mapInArrow(find, "path string").collect()}


def _plain(path: str) -> str:
    return re.sub("^file:/+", "/", path)


def _timestamp(ticks: Column) -> Column:
    """A time stored as a whole number of milli-, micro- or nanoseconds, cut to microseconds.

    The unit follows from the size of the number, which is clear for all times from 1973 to 5138.
    """
    micros = (F.when(F.abs(ticks) >= 10 ** 17, F.call_function("div", ticks, F.lit(1000)))
              .when(F.abs(ticks) < 10 ** 14, ticks * 1000).otherwise(ticks))
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def read_files(spark: SparkSession, files: list[str], name: str) -> DataFrame:
    """Rows of the given Parquet files of a dataset, tagged with the name of their file.

    Files written by pandas often store timestamps in nanoseconds, which Spark
    cannot read as timestamps. All timestamps are therefore read as the numbers
    they are stored as; see :func:`_timestamp`. Columns that a file lacks are null,
    and a file without columns, as pandas leaves for an empty batch, has no rows.
    The number of Spark jobs doesn't depend on the number of files.
    """
    bare = _without_columns(spark, files) if files else set()
    files = [f for f in files if _plain(f) not in bare]
    if not files:
        return spark.createDataFrame([], raw_schema(name)).withColumn(FILE_PATH, F.lit(None).cast("string"))
    times = [f.name for f in BRONZE_SCHEMAS[name].fields if isinstance(f.dataType, T.TimestampNTZType)]
    stored_as = T.StructType([T.StructField(f.name, T.LongType() if f.name in times else f.dataType, True)
                              for f in BRONZE_SCHEMAS[name].fields])
    return (spark.read.schema(stored_as).parquet(*files)
            .select("*", F.col("_metadata.file_name").alias(SOURCE_FILE), F.col("_metadata.file_path").alias(FILE_PATH))
            .withColumns({c: _timestamp(F.col(c)) for c in times}))


def read_daily_files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Rows of every Parquet file in one flat landing folder, stray files included (see :func:`read_files`).

    A missing or empty folder is an error, as there is nothing to load.
    """
    if not path_exists(spark, folder):
        raise FileNotFoundError(f"no Bronze folder for {name}: {folder}")
    files = sorted(unquote(f) for f in spark.read.schema(BRONZE_SCHEMAS[name]).parquet(folder).inputFiles())
    if not files:
        raise FileNotFoundError(f"Bronze folder for {name} has no files: {folder}")
    return read_files(spark, files, name).drop(FILE_PATH)


def with_batch_date(raw: DataFrame) -> DataFrame:
    """Adds ``partition_date`` (null for stray files).

    Rows read from the partitioned Bronze store already carry it as their
    partition column; it is kept, so date filters prune partitions.
    """
    if "partition_date" in raw.columns:
        return raw
    return raw.withColumn("partition_date", batch_date(SOURCE_FILE))


def dated(raw: DataFrame) -> DataFrame:
    """Rows of dated files only, with ``partition_date``; stray rows are dropped."""
    return with_batch_date(raw).where(F.col("partition_date").isNotNull())


def stray(raw: DataFrame) -> DataFrame:
    """Rows of files whose names are not a real batch date."""
    return with_batch_date(raw).where(F.col("partition_date").isNull()).drop("partition_date")


def typed(df: DataFrame, name: str, keep: tuple[str, ...] = ("partition_date",)) -> DataFrame:
    """Declared columns with money as decimal(12,2) and rating as decimal(2,1).

    NaN, infinities and out-of-range values become null. Columns listed in
    ``keep`` that exist in ``df`` are carried after the declared ones.
    """
    ds = dataset(name)
    cols = []
    for c in ds.columns:
        if c in ds.money:
            cols.append(to_money(c).alias(c))
        elif c == "rating":
            cols.append(to_rating(c).alias(c))
        else:
            cols.append(F.col(c))
    cols += [F.col(k) for k in keep if k in df.columns]
    return df.select(*cols)


def read_dated(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Raw rows of dated files with ``partition_date`` (money still double)."""
    return dated(read_raw(spark, source_dir, name))


def read_typed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Typed rows of dated files with ``partition_date``; ``source_file`` dropped."""
    return typed(read_dated(spark, source_dir, name), name)


def batch_dates_of(raw: DataFrame) -> DataFrame:
    """Distinct batch dates present in a raw frame (one column ``partition_date``)."""
    return (
        raw.select(SOURCE_FILE).distinct()
        .select(batch_date(SOURCE_FILE).alias("partition_date"))
        .where(F.col("partition_date").isNotNull())
        .distinct()
    )


def latest_batch_date(raw: DataFrame, what: str = "dataset") -> dt.date:
    """The newest batch date of a raw frame, from its file names only.

    Only the ``source_file`` column is scanned, and names are reduced to their
    distinct values before parsing. Raises ``FileNotFoundError`` when no file
    carries a real date.
    """
    if "partition_date" in raw.columns:
        row = raw.select("partition_date").distinct().agg(F.max("partition_date").alias("d")).first()
    else:
        row = raw.select(SOURCE_FILE).distinct().agg(F.max(batch_date(SOURCE_FILE)).alias("d")).first()
    if row is None or row["d"] is None:
        raise FileNotFoundError(f"no dated Bronze file for {what}")
    return row["d"]


def read_batch(raw: DataFrame, day: dt.date) -> DataFrame:
    """Every row of the file of one batch date, repeats and null keys included.

    The filter is an equality on ``source_file`` with a literal, which Parquet
    pushes down to skip row groups and files of other days.
    """
    name = f"{day.isoformat()}.parquet"
    if "partition_date" in raw.columns:
        raw = raw.where(F.col("partition_date") == F.lit(day))
    return raw.where(F.col(SOURCE_FILE) == F.lit(name)).withColumn("partition_date", F.lit(day))
