"""Building new Bronze batches: orders from the newest customers and products,
one payment per order, and returns for an exact sample of delivered orders.

Every value is a deterministic draw keyed on ``(seed, column, row key)``, so
the same arguments give the same rows under any partitioning or retry, and
reruns never invent new keys. Rows are generated with ``spark.range`` (no
input scan) or derived from one newest batch, resolved first so its scan is
an equality filter on the file name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retaillake.functions.draws import (
    date_between, h, pattern_code, pick, uniform_int, uuid4_text, weighted_pick,
)
from retaillake.functions.money import to_money
from retaillake.operators.rules import drop_null_keys, filter_by_status
from retaillake.operators.sampling import attach_random_parent, exact_sample
from retaillake.plans.lake import Lake, append_bronze, read_bronze_store
from retaillake.schemas import (
    BRONZE_SCHEMAS, MONEY, ORDER_STATUSES, PAYMENT_METHODS, PAYMENT_STATUS_WEIGHTS, PAYMENT_STATUSES, REFUND_STATUSES,
    RETURN_REASONS, dataset,
)
from retaillake.session import new_work_dir
from retaillake.sources.bronze import SOURCE_FILE, latest_batch_date, read_batch, read_raw

DEFAULT_AS_OF = dt.datetime(2024, 4, 1, 9, 0, 0)


def stamp_batch(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Adds ``created_at = as_of`` and ``partition_date = date(as_of)``."""
    return df.withColumn("created_at", F.lit(as_of).cast("timestamp_ntz")).withColumn(
        "partition_date", F.lit(as_of.date()))


def _output(df: DataFrame, name: str) -> DataFrame:
    cols = [f.name for f in dataset(name).typed.fields]
    return df.select(*cols, "partition_date")


def newest_batch(raw: DataFrame, what: str) -> DataFrame:
    """Every row of the newest dated file of a raw frame."""
    return read_batch(raw, latest_batch_date(raw, what))


def _row_draw(seed: int, tag: str, df: DataFrame) -> Column:
    return h(seed, tag, *[F.col(c) for c in df.columns])


def _batch_keys(spark: SparkSession, n: int, batch_id: str, as_of: dt.datetime) -> DataFrame:
    """``n`` row keys ``date:batch:i``, new for every batch, generated without any input scan."""
    key = F.concat_ws(":", F.lit(as_of.date().isoformat()), F.lit(str(batch_id)), F.col("id").cast("string"))
    return spark.range(n).select(key.alias("_k"))


def with_total_amount(df: DataFrame) -> DataFrame:
    """Total = quantity x unit price in exact decimal, as decimal(12,2)."""
    total = F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")
    return df.withColumn("total_amount", total.try_cast(MONEY))


def build_orders(spark: SparkSession, customers_raw: DataFrame, products_raw: DataFrame, n: int = 5000,
                 seed: int = 42, batch_id: str = "1", as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """``n`` orders, each with a random customer and product of their newest batches.

    Picks are uniform and with replacement, drawn separately for customer and
    product. Copied attributes equal the parent row's; the unit price is the
    product's selling price and the total is quantity times unit price. An
    empty parent batch is an error.
    """
    day = as_of.date()
    customers = newest_batch(customers_raw, "customers").drop(SOURCE_FILE, "partition_date")
    products = newest_batch(products_raw, "products").drop(SOURCE_FILE, "partition_date")
    base = _batch_keys(spark, n, batch_id, as_of)
    base = attach_random_parent(
        base, customers, h(seed, "orders.customer", F.col("_k")), _row_draw(seed, "customers.rank", customers),
        customers.columns, {"customer_id": "customer_id", "customer_name": "customer_name", "city": "city",
                            "state": "state"})
    base = attach_random_parent(
        base, products, h(seed, "orders.product", F.col("_k")), _row_draw(seed, "products.rank", products),
        products.columns, {"product_id": "product_id", "product_name": "product_name", "category": "category",
                           "brand": "brand", "selling_price": "_price"})
    k = F.col("_k")
    quantity = uniform_int(1, 5, h(seed, "orders.quantity", k))
    unit_price = to_money("_price")
    out = base.select(
        uuid4_text(seed, "orders.order_id", k).alias("order_id"),
        "customer_id", "product_id", "customer_name", "city", "state", "product_name", "category", "brand",
        quantity.alias("quantity"),
        unit_price.alias("unit_price"),
        pick(ORDER_STATUSES, h(seed, "orders.order_status", k)).alias("order_status"),
        pick(PAYMENT_STATUSES, h(seed, "orders.payment_status", k)).alias("payment_status"),
        uniform_int(1, 10, h(seed, "orders.estimated_delivery_days", k)).alias("estimated_delivery_days"),
        date_between(F.make_date(F.lit(day.year), F.lit(1), F.lit(1)), F.lit(day),
                     h(seed, "orders.order_date", k)).alias("order_date"),
    )
    return _output(stamp_batch(with_total_amount(out), as_of), "orders")


def build_payments(orders_raw: DataFrame, seed: int = 42, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One payment per order row of the newest orders batch (cancelled orders too).

    ``payment_id`` depends only on ``(seed, order_id)``, so a rerun repeats it
    and Silver can drop the copy. Status is drawn 85/7/5/3 and is unrelated
    to the order's own payment status.
    """
    orders = drop_null_keys(newest_batch(orders_raw, "orders"), "order_id")
    k = F.col("order_id")
    out = orders.select(
        uuid4_text(seed, "payments.payment_id", k).alias("payment_id"),
        pattern_code("TXN", 8, h(seed, "payments.transaction_id", k)).alias("transaction_id"),
        "order_id", "customer_id",
        pick(PAYMENT_METHODS, h(seed, "payments.payment_method", k)).alias("payment_method"),
        weighted_pick(PAYMENT_STATUSES, PAYMENT_STATUS_WEIGHTS, h(seed, "payments.payment_status", k))
        .alias("payment_status"),
        to_money("total_amount").alias("amount"),
        F.col("order_date").alias("payment_date"),
    )
    return _output(stamp_batch(out, as_of), "payments")


def default_return_rate(seed: int, as_of: dt.datetime) -> float:
    """The run's return rate, uniform in [0.02, 0.08] in steps of 0.0001, drawn from the batch date."""
    import hashlib

    d = hashlib.md5(f"{seed}|returns.rate|{as_of.date().isoformat()}".encode()).hexdigest()
    return (200 + int(d[:15], 16) % 601) / 10000


def build_returns(orders_raw: DataFrame, seed: int = 42, as_of: dt.datetime = DEFAULT_AS_OF,
                  rate: float | None = None) -> DataFrame:
    """Returns for exactly round-half-even(rate x n) of the newest batch's Delivered orders.

    Status must equal ``Delivered`` exactly. Rows are drawn without
    replacement, so a smaller rate picks a subset of a larger one. Refunds are
    the full order total; the return date falls in the batch month.
    """
    if rate is None:
        rate = default_return_rate(seed, as_of)
    day = as_of.date()
    pop = filter_by_status(newest_batch(orders_raw, "orders"), "Delivered").drop(SOURCE_FILE, "partition_date")
    tiebreak = [c for c in pop.columns]
    picked = exact_sample(pop, h(seed, "returns.sample", F.col("order_id")), tiebreak, rate)
    # Ids follow from the order, and from a number where its row is repeated; the sample's order keeps it at any rate.
    copy = F.row_number().over(Window.partitionBy("order_id").orderBy(*[F.col(c).asc_nulls_last() for c in tiebreak]))
    picked = picked.withColumn("_copy", copy)
    k = F.concat_ws(":", F.coalesce("order_id", F.lit(day.isoformat())), F.col("_copy").cast("string"))
    out = picked.select(
        uuid4_text(seed, "returns.return_id", k).alias("return_id"),
        "order_id", "customer_id", "product_id",
        pick(RETURN_REASONS, h(seed, "returns.return_reason", k)).alias("return_reason"),
        to_money("total_amount").alias("refund_amount"),
        pick(REFUND_STATUSES, h(seed, "returns.refund_status", k)).alias("refund_status"),
        date_between(F.lit(day.replace(day=1)), F.lit(day), h(seed, "returns.return_date", k)).alias("return_date"),
    )
    return _output(stamp_batch(out, as_of), "returns")


def append_batch(built: DataFrame, lake: Lake, name: str, day: dt.date) -> DataFrame:
    """Appends a built batch to the Bronze partition of ``day`` and returns that partition's rows.

    Built money is decimal; Bronze stores it as double, like the source. The
    read-back filters the partition column with a literal, so only that
    partition's files are listed and read.
    """
    spark = built.sparkSession
    raw_cols = []
    for f in BRONZE_SCHEMAS[name].fields:
        raw_cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    day_file = F.concat(F.date_format("partition_date", "yyyy-MM-dd"), F.lit(".parquet"))
    append_bronze(built.select(*raw_cols, day_file.alias(SOURCE_FILE)), lake, name)
    stored = read_bronze_store(spark, lake, name).where(F.col("partition_date") == F.lit(day))
    typed_cols = []
    for f in dataset(name).typed.fields:
        typed_cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    return stored.select(*typed_cols, "partition_date")


def _target(spark: SparkSession, lake: Lake | None) -> Lake:
    return lake or Lake(new_work_dir(spark, "lake"))


def orders_batch_build(spark: SparkSession, source_dir: str, n: int = 5000, seed: int = 42, batch_id: str = "1",
                       as_of: dt.datetime = DEFAULT_AS_OF, lake: Lake | None = None) -> DataFrame:
    """Builds ``n`` orders from the newest Bronze customers and products and appends them to ``lake`` or a new one."""
    built = build_orders(spark, read_raw(spark, source_dir, "customers"), read_raw(spark, source_dir, "products"),
                         n, seed, batch_id, as_of)
    return append_batch(built, _target(spark, lake), "orders", as_of.date())


def payments_batch_build(spark: SparkSession, source_dir: str, seed: int = 42,
                         as_of: dt.datetime = DEFAULT_AS_OF, lake: Lake | None = None) -> DataFrame:
    """Builds one payment per order of the newest Bronze orders batch and appends them to ``lake`` or a new one."""
    built = build_payments(read_raw(spark, source_dir, "orders"), seed, as_of)
    return append_batch(built, _target(spark, lake), "payments", as_of.date())


def returns_batch_build(spark: SparkSession, source_dir: str, seed: int = 42, as_of: dt.datetime = DEFAULT_AS_OF,
                        rate: float | None = None, lake: Lake | None = None) -> DataFrame:
    """Builds returns for an exact sample of the newest batch's delivered orders and appends them likewise."""
    built = build_returns(read_raw(spark, source_dir, "orders"), seed, as_of, rate)
    return append_batch(built, _target(spark, lake), "returns", as_of.date())


def _append_missing(built: DataFrame, lake: Lake, name: str, day: dt.date) -> DataFrame:
    """Appends the built rows whose keys the day lacks, and returns the raw stored rows of all built keys."""
    key = dataset(name).key
    stored = read_bronze_store(built.sparkSession, lake, name).where(F.col("partition_date") == F.lit(day))
    append_batch(built.join(stored.select(key), key, "left_anti"), lake, name, day)
    now = read_bronze_store(built.sparkSession, lake, name).where(F.col("partition_date") == F.lit(day))
    return now.join(built.select(key), key, "left_semi").select(*now.columns)


def build_sales_day(spark: SparkSession, lake: Lake, as_of: dt.datetime, n: int = 5000, seed: int = 42,
                    rate: float | None = None, batch_id: str = "1") -> DataFrame:
    """Builds a trading day in a lake: orders, then payments and returns from the orders as stored.

    Customers and products come from the lake's newest batches. Returns one row per
    order with its payment and, where there is one, its return. Keys follow from the
    arguments, so a repeated or restarted run adds only what is missing.
    """
    day = as_of.date()
    customers, products = (read_bronze_store(spark, lake, name) for name in ("customers", "products"))
    orders = _append_missing(build_orders(spark, customers, products, n, seed, batch_id, as_of), lake, "orders", day)
    payments = _append_missing(build_payments(orders, seed, as_of), lake, "payments", day)
    returns = _append_missing(build_returns(orders, seed, as_of, rate), lake, "returns", day)
    return (orders.select("order_id", "order_status", to_money("total_amount").alias("total_amount"))
            .join(payments.select("order_id", "payment_id", to_money("amount").alias("amount")), "order_id", "left")
            .join(returns.select("order_id", "return_id", to_money("refund_amount").alias("refund_amount")),
                  "order_id", "left"))
