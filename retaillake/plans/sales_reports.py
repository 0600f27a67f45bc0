"""Sales over Silver orders: prices as of a date, totals at every level, products bought together, distinct buyers.

Each report takes ``(spark, source)``, a folder of raw exports or a stored lake.
One customer, the counter account, places about a tenth of all orders, so every
plan here reduces a customer's rows before it joins or counts by customer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retaillake.functions.text import title_case
from retaillake.operators.dedupe import pick_survivors, survivor_order
from retaillake.plans.lake import read_partitioned
from retaillake.plans.silver_reports import category_of
from retaillake.plans.tables import as_tables
from retaillake.schemas import MONEY_SUM, dataset
from retaillake.session import new_work_dir, stored
from retaillake.sources.bronze import dated


def product_prices(flagged_products: DataFrame) -> DataFrame:
    """Every price a product has had: product_id and ``prices``, its (price_date, list_price) by ascending date.

    Each batch date with a valid row sets the price of its survivor. The list has at
    most one entry for each batch date.
    """
    ds = dataset("products")
    valid = flagged_products.where("_valid").select(*ds.columns, "partition_date")
    days = pick_survivors(valid, [ds.key, "partition_date"], survivor_order(ds.columns, ds.key))
    price = F.struct(F.col("partition_date").alias("price_date"), F.col("selling_price").alias("list_price"))
    return days.groupBy(ds.key).agg(F.sort_array(F.collect_list(price)).alias("prices"))


def order_price_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Every Silver order's unit price beside the list price that its product had on the order's batch date.

    An order meets its product's one row of prices, so nothing is multiplied by dates on the way.
    """
    t = as_tables(spark, source)
    orders = t.silver("orders").select("order_id", "product_id", "unit_price", "partition_date")
    known = F.filter("prices", lambda p: p["price_date"] <= F.col("partition_date"))
    return (orders.join(product_prices(t.flagged("products")), "product_id", "left")
            .withColumn("price", F.try_element_at(known, F.lit(-1)))
            .select("order_id", "product_id", "unit_price", "price.price_date", "price.list_price",
                    (F.col("unit_price") == F.col("price.list_price")).alias("matches")))


def sales_cube(spark: SparkSession, source: str) -> DataFrame:
    """Orders, units, revenue and distinct customers by date, category and city, with totals over any of them.

    Orders are first added up per customer. The eight levels are then built from these
    rows with the customer kept, which leaves one row for each customer to count.
    """
    kept = ("partition_date", "category", "city")
    orders = as_tables(spark, source).silver("orders").select(
        "partition_date", category_of().alias("category"), title_case("city").alias("city"), "customer_id", "quantity",
        "total_amount")
    per_customer = orders.groupBy(*kept, "customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"),
        F.sum("total_amount").cast(MONEY_SUM).alias("revenue"))
    levels = [[c for i, c in enumerate(kept) if level >> i & 1] + ["customer_id"] for level in range(8)]
    flags = [(F.grouping(c) == 0).alias(f"by_{c.removeprefix('partition_')}") for c in kept]
    sums = [F.sum(c).alias(c) for c in ("orders", "units", "revenue")]
    buyers = per_customer.groupingSets([[F.col(c) for c in level] for level in levels],
                                       *kept, "customer_id").agg(*flags, *sums)
    return buyers.groupBy("by_date", "by_category", "by_city", *kept).agg(
        F.sum("orders").alias("orders"), F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.count("customer_id").alias("customers"))


def products_bought_together(spark: SparkSession, source: str, least: int = 5) -> DataFrame:
    """Pairs of products that at least ``least`` customers have both ordered, with their lift.

    The ``least - 1`` customers with the most products are set apart, the counter account
    among them. A frequent pair has at least one buyer beside them, so the pairs of the
    other customers are all that can be frequent. The few apart are then counted by one
    bit per customer on each product, without listing their pairs.
    """
    apart = min(least - 1, 60)
    baskets = stored(as_tables(spark, source).silver("orders").select("customer_id", "product_id").distinct(), "baskets")
    customers = baskets.agg(F.count_distinct("customer_id")).first()[0]
    widest = baskets.groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id").limit(apart)
    bits = {r["customer_id"]: 1 << i for i, r in enumerate(widest.collect())}
    bit = F.create_map(*[F.lit(x) for kv in bits.items() for x in kv]) if bits else F.lit(None)
    marked = baskets.withColumn("bit", F.coalesce(bit[F.col("customer_id")].cast("long") if bits else bit.cast("long"),
                                                  F.lit(0).cast("long")))
    # Only products with enough buyers can be in a frequent pair. Numbers stand for them, as pairs are many and ids long.
    products = stored(marked.groupBy("product_id").agg(F.count("customer_id").alias("buyers"), F.bit_or("bit").alias("bits"))
                      .where(F.col("buyers") >= least).withColumn("number", F.monotonically_increasing_id()), "products")
    small = marked.where("bit = 0").join(products, "product_id").select("customer_id", "number", "bits")
    pairs = frequent_pairs(small, least)
    for side in "ab":
        pairs = pairs.join(products.select(F.col("number").alias(side), F.col("product_id").alias(f"id_{side}"),
                                           F.col("buyers").alias(f"buyers_{side}")), side)
    return pairs.select(
        F.least("id_a", "id_b").alias("product_a"), F.greatest("id_a", "id_b").alias("product_b"), "customers",
        (F.col("customers") * F.lit(float(customers)) / (F.col("buyers_a") * F.col("buyers_b"))).alias("lift"))


def frequent_pairs(baskets: DataFrame, least: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of product numbers with at least ``least`` ``customers``.

    ``baskets`` has customer_id, number and the product's ``bits``, one for each buyer set apart.
    Rare pairs, which most are, go no further than the shuffle that counts them.
    """
    a, b = baskets.toDF("customer_id", "a", "bits_a"), baskets.toDF("customer_id", "b", "bits_b")
    shared = F.bit_count(F.col("bits_a").bitwiseAND(F.col("bits_b")))
    return (a.join(b, "customer_id").where("a < b").groupBy("a", "b", shared.alias("shared")).count()
            .select("a", "b", (F.col("count") + F.col("shared")).alias("customers")).where(F.col("customers") >= least))


# Two to this power are the registers of a day's sketch; the standard error is about 0.6%.
SKETCH_BITS = 14
SKETCHES = T.StructType([T.StructField("buyers", T.BinaryType()), T.StructField("partition_date", T.DateType())])


def store_daily_buyers(orders: DataFrame, store: str, days: Iterable[dt.date] | None = None) -> None:
    """Writes one sketch of the distinct customers of each batch date, or of ``days`` alone.

    ``orders`` are raw rows. Sketches of other dates stay as they are.
    """
    rows = dated(orders).where(F.col("customer_id").isNotNull())
    if days is not None:
        rows = rows.where(F.col("partition_date").isin(list(days)))
    sketches = rows.groupBy("partition_date").agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"))
    (sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("partition_date").parquet(store))


def buyers_of_any_range(spark: SparkSession, store: str) -> DataFrame:
    """Estimated distinct customers of every range of stored dates, from the daily sketches alone.

    The ranges that start on one date are a running union over the dates that follow.
    """
    days = read_partitioned(spark, store, SKETCHES)
    starts = days.select(F.col("partition_date").alias("first_date"))
    so_far = Window.partitionBy("first_date").orderBy("partition_date")
    return (starts.join(days, F.col("partition_date") >= F.col("first_date"))
            .select("first_date", F.col("partition_date").alias("last_date"),
                    F.hll_sketch_estimate(F.hll_union_agg("buyers").over(so_far)).alias("estimated_customers")))


def distinct_customers_any_range(spark: SparkSession, source: str) -> DataFrame:
    """Stores the daily sketches of all Bronze orders and answers every range of batch dates from them."""
    store = new_work_dir(spark, "daily-buyers")
    store_daily_buyers(as_tables(spark, source).raw("orders"), store)
    return buyers_of_any_range(spark, store)
