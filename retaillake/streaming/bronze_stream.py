"""Streaming jobs that consume Bronze daily files as they land.

A landing folder receives flat files named ``YYYY-MM-DD.parquet`` (plus the
odd stray file). Each job reads it with the file stream source, tags rows with
``_metadata.file_name`` and keeps its progress in a checkpoint folder, so a
stopped job resumes where it left off without recounting or skipping a file.
Sinks are either Spark's exactly-once file sink or ``foreachBatch`` writers
that replace whole partitions, so a replayed micro-batch changes nothing.

Stateful operators keep their state in the RocksDB state store when the
session has not chosen one, so state larger than memory spills to disk.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retaillake.functions.money import is_positive_money
from retaillake.functions.ordering import nulls_last_fields
from retaillake.operators.dedupe import survivor_order
from retaillake.plans.lake import Lake, resume_rebuild, store_raw_of
from retaillake.plans.landing import LISTING_SCHEMA, dated_files, load_all
from retaillake.schemas import BRONZE_SCHEMAS, DATASETS, dataset
from retaillake.sources.bronze import SOURCE_FILE, dated, typed

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_CONF = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Selects the RocksDB state store unless the session already names one."""
    current = spark.conf.get(_STATE_CONF, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_STATE_CONF, ROCKSDB)


def read_landing(spark: SparkSession, folder: str, name: str, files_per_trigger: int = 16) -> DataFrame:
    """A stream of the rows of the files landing in ``folder``, with ``source_file``.

    Files are picked up oldest first, ``files_per_trigger`` per micro-batch,
    and a file's rows always arrive together.
    """
    stream = (spark.readStream.schema(BRONZE_SCHEMAS[name])
              .option("maxFilesPerTrigger", files_per_trigger)
              .parquet(folder))
    return stream.withColumn(SOURCE_FILE, F.col("_metadata.file_name"))


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


# ------------------------------------------------------------ row counts


def row_counts_stream(spark: SparkSession, landings: dict[str, str]) -> DataFrame:
    """Running Bronze rows per dataset and batch date over all landing folders."""
    frames = [dated(read_landing(spark, landings[n], n)).select(F.lit(n).alias("dataset"), "partition_date")
              for n in DATASETS if n in landings]
    rows = reduce(lambda a, b: a.unionByName(b), frames)
    return rows.groupBy("dataset", "partition_date").agg(F.count(F.lit(1)).alias("rows"))


def run_row_counts(spark: SparkSession, landings: dict[str, str], sink: str, checkpoint: str):
    """Counts every dated row as files land, late files included (no watermark).

    The state holds one counter per dataset and date. Each micro-batch
    emits the whole count table (complete mode) into its own ``batch_id``
    partition; :func:`read_row_counts` shows the newest. A replayed batch
    replaces only its own partition.
    """
    use_rocksdb_state(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(sink))

    writer = (row_counts_stream(spark, landings).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    return _run(writer)


def read_row_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Row counts per dataset and batch date as of the newest micro-batch."""
    log = spark.read.parquet(sink)
    newest = log.agg(F.max("batch_id").alias("b")).first()["b"]
    return log.where(F.col("batch_id") == F.lit(newest)).select("dataset", "partition_date", "rows")


# ------------------------------------------------------------ payments dedupe


def run_payments_dedupe(spark: SparkSession, landing: str, sink: str, checkpoint: str):
    """Keeps one payment per key across all files, earliest ``created_at`` first.

    State is one survivor per key, kept across restarts in the checkpoint.
    Each micro-batch emits the keys whose survivor changed into a change log
    partitioned by batch; :func:`read_payments_dedupe` keeps each key's last
    change.
    """
    use_rocksdb_state(spark)
    ds = dataset("payments")
    order = survivor_order(ds.columns, ds.key, last=("partition_date",))
    rows = typed(dated(read_landing(spark, landing, "payments")), "payments").where(F.col("payment_id").isNotNull())
    best = rows.groupBy("payment_id").agg(F.min(F.struct(*nulls_last_fields(order))).alias("_best"))
    changes = best.select("payment_id", *[F.col(f"_best.{c}").alias(c) for c in order])

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(sink))

    writer = (changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    return _run(writer)


def read_payments_dedupe(spark: SparkSession, sink: str) -> DataFrame:
    """The current survivor of each payment key from the change log."""
    ds = dataset("payments")
    log = spark.read.parquet(sink)
    latest = log.groupBy("payment_id").agg(F.max(F.struct("batch_id", *ds.columns[1:], "partition_date")).alias("_v"))
    return latest.select("payment_id", *[F.col(f"_v.{c}").alias(c) for c in ds.columns[1:]],
                         F.col("_v.partition_date").alias("partition_date"))


# ------------------------------------------------------------ rejected payments


def rejected_payments_alerts(rows: DataFrame) -> DataFrame:
    """Alert rows for dated payment rows failing a Silver rule; amount as stored.

    Works on a stream or a static frame of raw rows with ``source_file``.
    """
    flagged = dated(rows).select(
        "payment_id", "partition_date", SOURCE_FILE, "created_at", "amount",
        F.col("payment_id").isNull().alias("null_key"),
        (~is_positive_money("amount")).alias("bad_amount"),
    )
    reasons = F.array_compact(F.array(F.when(F.col("null_key"), F.lit("null_key")),
                                      F.when(F.col("bad_amount"), F.lit("bad_amount"))))
    return flagged.where(F.col("null_key") | F.col("bad_amount")).select(
        "payment_id", "partition_date", SOURCE_FILE, "created_at", "amount", reasons.alias("reasons"))


def run_rejected_payments(spark: SparkSession, landing: str, sink: str, checkpoint: str):
    """Writes alerts as each payment file is processed (exactly-once file sink)."""
    alerts = rejected_payments_alerts(read_landing(spark, landing, "payments"))
    writer = (alerts.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    return _run(writer)


ALERT_SCHEMA = T.StructType([
    T.StructField("payment_id", T.StringType()), T.StructField("partition_date", T.DateType()),
    T.StructField("source_file", T.StringType()), T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("amount", T.DoubleType()), T.StructField("reasons", T.ArrayType(T.StringType())),
])


# ------------------------------------------------------------ Silver


def run_promotion(spark: SparkSession, root: str, lake: Lake, checkpoint: str, names: tuple[str, ...] = DATASETS,
                  files_per_trigger: int = 1000):
    """Loads landed files into Bronze as they arrive, in any order, and keeps Silver of ``names`` up to date.

    The stream carries the names of the files, which are laid out as
    :mod:`retaillake.plans.landing` says. Each micro-batch loads its files and
    promotes from the first date they touch, so a late file for an older date
    moves its keys there, and late customers and products admit the orders that
    waited for them. A replay after a stop loads and promotes the same again.
    The file source takes a path once; files that change later are left to
    :func:`retaillake.plans.landing.load_landing`.
    """
    stream = (spark.readStream.format("binaryFile").schema(LISTING_SCHEMA).option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.parquet").option("maxFilesPerTrigger", files_per_trigger).load(root)
              .select("path", "modificationTime", "length"))

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        files = dated_files(session, root, batch)
        load_all(session, root, files, lake, names, complete=False)
        resume_rebuild(session, store_raw_of(session, lake), lake, names)

    return _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))
