"""Alerts for orders that are still under way when they should have arrived."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from retaillake.operators.dedupe import survivor_order
from retaillake.plans.cleaning import standardize, with_rules
from retaillake.plans.lake import Lake, read_silver
from retaillake.schemas import dataset
from retaillake.sources.bronze import dated
from retaillake.streaming.bronze_stream import read_landing, use_rocksdb_state

STUCK = T.StructType([T.StructField("order_id", T.StringType()), T.StructField("due_date", T.DateType()),
                      T.StructField("order_status", T.StringType())])
ARRIVED = ("Delivered", "Cancelled")
# Days from 1970 to the end of 9999; nothing is due later.
LAST_DAY = 2_932_896
# Groups of orders that share one state. A checkpoint holds only for the number it began with.
BUCKETS = 1 << 12


def sort_text(columns: Sequence[str], numbers: Collection[str]) -> Column:
    """One text that sorts like ``columns`` one after another, nulls last; ``numbers`` have two decimals at most."""
    # Shifted numbers are all positive and have as many digits.
    values = [F.col(c).cast("decimal(22,2)") + F.lit(Decimal(10**19)) if c in numbers else F.col(c) for c in columns]
    return F.concat(*[F.coalesce(F.concat(F.lit("0"), v.cast("string"), F.lit("\0")), F.lit("1")) for v in values])


def order_versions(rows: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The rows of a stream of dated raw orders with what an alert needs: order_id, seen, day, due, status, valid, place.

    ``day`` and ``due`` count from 1970; ``due`` is -1 for an order without a due date. Of an order's valid
    rows of one day, that with the smallest ``place`` counts. Rows that break a rule stay, as they too show
    how far the stream has come.
    """
    ds = dataset("orders")
    order = survivor_order(ds.columns, ds.key)
    numbers = [f.name for f in ds.typed.fields if isinstance(f.dataType, T.NumericType)]
    day, days = F.unix_date("partition_date").cast("long"), F.col("estimated_delivery_days")
    timed = (standardize(rows, "orders").withColumn("seen", F.timestamp_seconds(day * 86400))
             .withWatermark("seen", "0 seconds"))
    # Rows without an id are spread, or they would all be one group.
    key = F.coalesce("order_id", F.xxhash64("created_at", "customer_id", "product_id").cast("string"))
    return with_rules(timed, "orders", customers, products).select(
        key.alias("order_id"), "seen", day.alias("day"),
        F.when(days.between(0, LAST_DAY - day), day + days).otherwise(-1).alias("due"),
        F.col("order_status").alias("status"), F.col("_valid").alias("valid"), sort_text(order, numbers).alias("place"))


def stuck_orders(versions: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """One alert for each order that had neither arrived nor been cancelled by the end of its due date.

    Every order waits in the state until it is due, so its alert needs no further row of it. Its first
    version sets the due date, and the last one up to that date its status. A small entry stays
    for good, since an order may be sent again at any time. Orders share the state and timer of their
    bucket, as a Python call for each order would take far longer than the work in it.
    """
    arrived, day_ms, first_day = ARRIVED, 86_400_000, dt.date(1970, 1, 1)

    def follow(key, frames, state):
        # What each order waits for: due day, status, and whether it still waits.
        orders = {i: entry for i, *entry in zip(*state.get, strict=True)} if state.exists else {}
        best = {}
        for rows in frames:
            for order, day, due, status, valid, place in zip(
                    *[rows[c].tolist() for c in ("order_id", "day", "due", "status", "valid", "place")], strict=True):
                if valid:
                    days = best.setdefault(order, {})
                    if day not in days or place < days[day][0]:
                        days[day] = place, due, status
        for order, days in best.items():
            first_due = days[min(days)][1]
            entry = orders.setdefault(order, [first_due, None, first_due >= 0])
            in_time = [day for day in days if day <= entry[0]]
            if entry[2] and in_time:
                entry[1] = days[max(in_time)][2]
        now, late, following = state.getCurrentWatermarkMs(), [], None
        for order, entry in orders.items():
            due, status, waiting = entry
            if waiting and due * day_ms < now:
                if status not in arrived:
                    late.append((order, first_day + dt.timedelta(due), status))
                entry[1:] = None, False
            elif waiting and (following is None or due < following):
                following = due
        if orders:
            state.update(tuple(map(list, zip(*[(i, *entry) for i, entry in orders.items()], strict=True))))
        if following is not None:
            state.setTimeoutTimestamp(following * day_ms + 1)
        if late:
            yield pd.DataFrame(late, columns=["order_id", "due_date", "order_status"])

    held = "orders array<string>, due array<long>, status array<string>, waiting array<boolean>"
    return versions.withColumn("bucket", F.pmod(F.xxhash64("order_id"), F.lit(buckets))).groupBy(
        "bucket").applyInPandasWithState(follow, STUCK, held, "append", GroupStateTimeout.EventTimeTimeout)


def run_stuck_orders(spark: SparkSession, landing: str, lake: Lake, sink: str, checkpoint: str) -> None:
    """Reads the order files that landed since the last run and appends new alerts to ``sink``, each exactly once.

    Orders are checked against the lake's Silver customers and products. Files may come in any order
    within a run, but one that isn't newer than all files of an earlier run is too late and left out.
    """
    use_rocksdb_state(spark)
    rows = dated(read_landing(spark, landing, "orders", files_per_trigger=2**31 - 1))
    alerts = stuck_orders(order_versions(rows, read_silver(spark, lake, "customers"), read_silver(spark, lake, "products")))
    (alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
     .option("path", sink).trigger(availableNow=True).start().awaitTermination())
