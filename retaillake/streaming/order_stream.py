"""Streaming jobs over Silver orders and payments as their batch dates arrive.

Each job reads folders of Silver rows partitioned by ``partition_date``, to which every day
adds its partition, and keeps its progress and state in a checkpoint folder. A stopped job
resumes there: nothing is reported twice and nothing is left out. All dates that arrive
between two runs are taken together, so their order within a run doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retaillake.plans.lake import silver_schema
from retaillake.schemas import MONEY, MONEY_SUM
from retaillake.streaming.bronze_stream import use_rocksdb_state

UNPAID = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("customer_id", T.StringType()),
    T.StructField("partition_date", T.DateType()), T.StructField("total_amount", MONEY)])


def read_silver_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stream of the Silver rows of ``name`` that arrive in ``folder``."""
    return spark.readStream.schema(silver_schema(name)).parquet(folder)


def unpaid_orders(orders: DataFrame, payments: DataFrame, days: int = 2) -> DataFrame:
    """Orders without a payment dated up to ``days`` after their batch, once those days are over.

    A stream-stream outer join: an order waits in the state until both streams have passed its
    last day, whichever of them runs ahead, and comes out without a partner if none was dated in
    time. Payments of orders that have yet to arrive wait as well, since early payments count.
    """
    o = orders.select("order_id", "customer_id", "partition_date", "total_amount",
                      F.col("partition_date").cast("timestamp").alias("ordered")).withWatermark("ordered", "0 seconds")
    p = payments.where("order_id is not null").select(
        F.col("order_id").alias("paid_order"), F.col("partition_date").cast("timestamp").alias("paid")
    ).withWatermark("paid", "0 seconds")
    in_time = F.expr(f"paid_order = order_id and paid <= ordered + interval {days} days")
    return o.join(p, in_time, "left").where("paid_order is null").select(*UNPAID.fieldNames())


def run_unpaid_orders(spark: SparkSession, orders: str, payments: str, sink: str, checkpoint: str, days: int = 2) -> None:
    """Reports newly unpaid orders into ``sink``, each exactly once, and stops when all that arrived is read."""
    use_rocksdb_state(spark)
    found = unpaid_orders(read_silver_stream(spark, orders, "orders"), read_silver_stream(spark, payments, "payments"), days)
    (found.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
     .option("path", sink).trigger(availableNow=True).start().awaitTermination())


def purchase_spells(orders: DataFrame, days: int = 7) -> DataFrame:
    """A customer's orders in spells: each order is at most ``days`` after the one before.

    Works on a stream and on a table. Without a watermark no order comes too late: it starts a spell,
    extends one or joins two. Orders without ``order_date`` are left out.
    """
    # A gap ends just after a whole number of days, so orders exactly that far apart still meet.
    gap = f"{days * 86400 + 1} seconds"
    return (orders.where("order_date is not null")
            .groupBy("customer_id", F.session_window(F.col("order_date").cast("timestamp"), gap))
            .agg(F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"),
                 F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(MONEY_SUM).alias("spent"))
            .drop("session_window"))


def run_purchase_spells(spark: SparkSession, orders: str, sink: str, checkpoint: str, days: int = 7) -> None:
    """Brings the spells up to date with the orders that arrived.

    The state holds one row per spell. Orders of one customer are merged within each task before they
    are shuffled. Every run leaves the whole table in a partition of its own; see :func:`read_purchase_spells`.
    """
    use_rocksdb_state(spark)
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    (purchase_spells(read_silver_stream(spark, orders, "orders"), days).writeStream.outputMode("complete")
     .option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start().awaitTermination())


def read_purchase_spells(spark: SparkSession, sink: str) -> DataFrame:
    """The spells as of the newest run."""
    log = spark.read.parquet(sink)
    newest = log.agg(F.max("batch_id")).first()[0]
    return log.where(F.col("batch_id") == newest).drop("batch_id")
