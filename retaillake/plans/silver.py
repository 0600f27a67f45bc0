"""Silver jobs: promotion of the five datasets, rebuilds, audit and quarantine.

Each public function takes ``(spark, source_dir)``: ``source_dir`` holds the
raw Bronze exports ``bronze_<dataset>.parquet``. Jobs that write put a fresh
lake under the session's shared checkpoint folder and return what they wrote,
read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retaillake.functions.ordering import nulls_last_fields
from retaillake.operators.dedupe import keep_one, survivor_order
from retaillake.plans.lake import (
    Lake, promote_many, read_audit, read_partitioned, read_quarantine, read_silver, rebuild_history, silver_schema,
)
from retaillake.plans.tables import as_tables
from retaillake.schemas import DATASETS, dataset
from retaillake.session import new_work_dir, stored


def promote_all_dates(spark: SparkSession, source_dir: str, names: tuple[str, ...],
                      lake: Lake | None = None, quarantine: bool = False) -> Lake:
    """Rebuilds Silver of ``names`` (parents first) into ``lake`` or a fresh one."""
    lake = lake or Lake(new_work_dir(spark, "lake"))
    t = as_tables(spark, source_dir)
    promote_many(spark, t.raw_of, lake, {n: (None, None) for n in names}, quarantine)
    return lake


def silver_customers_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customers: title-cased names and places, valid e-mails, one row per key."""
    lake = promote_all_dates(spark, source_dir, ("customers",))
    return read_silver(spark, lake, "customers")


def silver_products_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver products: positive prices, canonical category and brand, one row per key."""
    lake = promote_all_dates(spark, source_dir, ("products",))
    return read_silver(spark, lake, "products")


def silver_orders_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders: positive quantity and total, canonical status, known parents."""
    lake = promote_all_dates(spark, source_dir, ("customers", "products", "orders"))
    return read_silver(spark, lake, "orders")


def silver_payments_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver payments: positive amount, canonical method and status, one row per key."""
    lake = promote_all_dates(spark, source_dir, ("payments",))
    return read_silver(spark, lake, "payments")


def silver_returns_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver returns: positive refund, canonical reason and refund status, one row per key."""
    lake = promote_all_dates(spark, source_dir, ("returns",))
    return read_silver(spark, lake, "returns")


def silver_history_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuilds every Silver partition; Bronze and Silver rows per dataset and date."""
    lake = Lake(new_work_dir(spark, "lake"))
    return rebuild_history(spark, as_tables(spark, source_dir).raw_of, lake)


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promotes all dates and returns the counts recorded for them: rows rejected, copies, seen earlier and kept."""
    return read_audit(spark, promote_all_dates(spark, source_dir, DATASETS))


def rejected_rows_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promotes all dates and returns the quarantine written beside Silver: rejected rows with the rules they fail."""
    return read_quarantine(spark, promote_all_dates(spark, source_dir, DATASETS, quarantine=True))


def _day_survivors(valid: DataFrame) -> DataFrame:
    ds = dataset("orders")
    return keep_one(valid.select(*ds.columns, "partition_date"), [ds.key, "partition_date"],
                    survivor_order(ds.columns, ds.key))


CURRENT_COLUMNS = dataset("orders").columns + ["partition_date", "first_batch_date"]


def current_orders(flagged_orders: DataFrame, through: dt.date | None = None) -> DataFrame:
    """Current state of each order after merging dates in ascending order.

    A valid row of a later date replaces the stored version; invalid rows
    never remove one. Within a date the usual survivor wins. One aggregate
    per order picks the survivor of its latest valid date and the first one.
    """
    ds = dataset("orders")
    valid = flagged_orders.where(F.col("_valid"))
    if through is not None:
        valid = valid.where(F.col("partition_date") <= F.lit(through))
    payload = [c for c in CURRENT_COLUMNS if c not in (ds.key, "first_batch_date")]
    newest_first = F.struct((-F.unix_date("partition_date")).alias("_age"),
                            *nulls_last_fields(survivor_order(ds.columns, ds.key)), "partition_date")
    state = valid.groupBy(ds.key).agg(F.min(newest_first).alias("_v"), F.min("partition_date").alias("first_batch_date"))
    return state.select(ds.key, *[F.col(f"_v.{c}").alias(c) for c in payload], "first_batch_date")


def write_current(state: DataFrame, store: str) -> None:
    """Replaces the parts of the current-state table that ``state`` has orders of."""
    (state.select(*CURRENT_COLUMNS).hint("rebalance", "first_batch_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("first_batch_date").parquet(store))


def read_current(spark: SparkSession, store: str) -> DataFrame:
    """The current-state table, one row per order."""
    schema = silver_schema("orders").add("first_batch_date", "date")
    return read_partitioned(spark, store, schema).select(*CURRENT_COLUMNS)


def merge_orders_day(spark: SparkSession, flagged_orders: DataFrame, store: str, day: dt.date) -> DataFrame:
    """Upserts one batch date's valid orders into the current-state table.

    The table is partitioned by the date an order was first seen, which never
    changes. A day's batch has new orders and resent ones of the days before,
    so only these partitions are rewritten. Stored rows of later dates stay,
    and merging a date again gives the same table.
    """
    key = dataset("orders").key
    new = _day_survivors(flagged_orders.where(F.col("_valid") & (F.col("partition_date") == F.lit(day))))
    state = read_current(spark, store)
    held = state.select(key, F.col("partition_date").alias("_held"), F.col("first_batch_date").alias("_first"))
    changes = stored(new.join(held, key, "left").where(F.coalesce(F.col("_held") <= F.lit(day), F.lit(True)))
                     .withColumn("first_batch_date", F.coalesce("_first", "partition_date"))
                     .select(*CURRENT_COLUMNS), "order-changes")
    # Bounded by the number of batch dates.
    touched = [r[0] for r in changes.select("first_batch_date").distinct().collect()]
    others = state.where(F.col("first_batch_date").isin(touched)).join(changes.select(key), key, "left_anti")
    write_current(stored(others.unionByName(changes), "order-state"), store)
    return read_current(spark, store)


def orders_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every order: history up to the day before the newest batch is
    built in bulk and stored, then the newest batch date is merged into it."""
    from retaillake.sources.bronze import latest_batch_date

    t = as_tables(spark, source_dir)
    store = Lake(new_work_dir(spark, "lake")).current("orders")
    newest = latest_batch_date(t.raw("orders"), "orders")
    write_current(current_orders(t.flagged("orders"), newest - dt.timedelta(days=1)), store)
    return merge_orders_day(spark, t.flagged("orders"), store, newest)


def order_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every status an order has had across resent batches, with the dates from and to which it held.

    Per order and date the usual survivor counts; dates in a row with the same status are one
    row. An order has one survivor per date at most, so the windows over its dates stay small.
    """
    valid = as_tables(spark, source_dir).flagged("orders").where(F.col("_valid"))
    in_time = Window.partitionBy("order_id").orderBy("partition_date")
    before = F.lag(F.struct("order_status")).over(in_time)
    changes = (_day_survivors(valid).select("order_id", "partition_date", "order_status", before.alias("_before"))
               .where(F.col("_before").isNull() | ~F.col("_before.order_status").eqNullSafe(F.col("order_status"))))
    return (changes.withColumn("valid_to", F.lead("partition_date").over(in_time))
            .select("order_id", F.col("partition_date").alias("valid_from"), "valid_to", "order_status",
                    F.col("valid_to").isNull().alias("is_current")))
