"""Reports over the Silver layer: consistency checks, gaps, collisions and KPIs.

Each public function takes ``(spark, source_dir)`` and derives Silver lazily
from the raw Bronze exports in ``source_dir``. Aggregations run before joins
(per-customer totals are computed first, then joined once), so the counter
account that holds a tenth of all orders is reduced to one row before it
meets the customer table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retaillake.functions.draws import h
from retaillake.functions.text import canonical, title_case
from retaillake.operators.rules import filter_by_status, orphans
from retaillake.operators.sampling import exact_sample
from retaillake.plans.tables import Tables, as_tables
from retaillake.schemas import BRANDS, CATEGORIES, MONEY, MONEY_SUM
from retaillake.session import stored


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _mismatches(pairs: list[tuple[str, Column, Column]]) -> Column:
    """Names of the pairs that differ, in order; two nulls agree."""
    return F.array_compact(F.array(*[F.when(~a.eqNullSafe(b), F.lit(n)) for n, a, b in pairs]))


def delivered(t: Tables) -> DataFrame:
    return filter_by_status(t.silver("orders"), "Delivered").select(
        "order_id", "partition_date", "customer_id", "product_id", "total_amount")


def delivered_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders whose canonical status is Delivered: the population returns come from."""
    return delivered(as_tables(spark, source_dir))


def returns_exact_sample(spark: SparkSession, source_dir: str, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Exactly round-half-even(fraction x n) delivered orders, without replacement.

    Rows with the smallest draws win, so a smaller fraction picks a subset of
    a larger one and reruns pick the same rows under any partitioning. The
    population is stored once, as it is first counted and then picked from.
    """
    pop = stored(delivered(as_tables(spark, source_dir)), "delivered")
    draw = h(seed, "returns.sample", F.col("order_id"))
    return exact_sample(pop, draw, ["order_id"], fraction)


def order_copy_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders whose copied customer or product attributes disagree with the parent."""
    t = as_tables(spark, source_dir)
    o = t.silver("orders").alias("o")
    c = t.silver("customers").select("customer_id", "customer_name", "city", "state").alias("c")
    p = t.silver("products").select("product_id", "product_name", "category", "brand").alias("p")
    j = o.join(c, F.col("o.customer_id") == F.col("c.customer_id")).join(p, F.col("o.product_id") == F.col("p.product_id"))
    pairs = [
        ("customer_name", title_case(F.col("o.customer_name")), F.col("c.customer_name")),
        ("city", title_case(F.col("o.city")), F.col("c.city")),
        ("state", title_case(F.col("o.state")), F.col("c.state")),
        ("product_name", F.col("o.product_name"), F.col("p.product_name")),
        ("category", canonical(F.col("o.category"), CATEGORIES), F.col("p.category")),
        ("brand", canonical(F.col("o.brand"), BRANDS), F.col("p.brand")),
    ]
    out = j.select(F.col("o.order_id").alias("order_id"), _mismatches(pairs).alias("mismatched"))
    return out.where(F.size("mismatched") > 0)


def payment_order_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver payments whose amount, date or customer disagree with their Silver order."""
    t = as_tables(spark, source_dir)
    pay = t.silver("payments").alias("pay")
    o = t.silver("orders").select("order_id", "total_amount", "order_date", "customer_id").alias("o")
    j = pay.join(o, F.col("pay.order_id") == F.col("o.order_id"))
    pairs = [
        ("amount", F.col("pay.amount"), F.col("o.total_amount")),
        ("payment_date", F.col("pay.payment_date"), F.col("o.order_date")),
        ("customer_id", F.col("pay.customer_id"), F.col("o.customer_id")),
    ]
    out = j.select("pay.payment_id", F.col("pay.order_id").alias("order_id"), _mismatches(pairs).alias("mismatched"))
    return out.where(F.size("mismatched") > 0)


def refund_order_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver returns failing a check against their order: missing, not delivered or different."""
    t = as_tables(spark, source_dir)
    r = t.silver("returns").alias("r")
    o = (t.silver("orders").select("order_id", "order_status", "total_amount", "customer_id", "product_id")
         .withColumn("_found", F.lit(True)).alias("o"))
    j = r.join(o, F.col("r.order_id") == F.col("o.order_id"), "left")
    found = F.col("o._found").isNotNull()
    checks = [
        F.when(~found, F.lit("no_order")),
        F.when(found & ~F.col("o.order_status").eqNullSafe(F.lit("Delivered")), F.lit("not_delivered")),
        F.when(found & ~F.col("r.refund_amount").eqNullSafe(F.col("o.total_amount")), F.lit("refund_amount")),
        F.when(found & ~F.col("r.customer_id").eqNullSafe(F.col("o.customer_id")), F.lit("customer_id")),
        F.when(found & ~F.col("r.product_id").eqNullSafe(F.col("o.product_id")), F.lit("product_id")),
    ]
    out = j.select("r.return_id", F.col("r.order_id").alias("order_id"), F.array_compact(F.array(*checks)).alias("failed"))
    return out.where(F.size("failed") > 0)


def date_order_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returns dated before their order, and orders dated before signup or product launch."""
    t = as_tables(spark, source_dir)
    o = t.silver("orders")
    r = t.silver("returns").select("return_id", "order_id", "return_date")
    ro = r.join(o.select("order_id", "order_date"), "order_id").where(F.col("return_date") < F.col("order_date"))
    oc = (o.select("order_id", "customer_id", "order_date")
          .join(t.silver("customers").select("customer_id", "signup_date"), "customer_id")
          .where(F.col("order_date") < F.col("signup_date")))
    op = (o.select("order_id", "product_id", "order_date")
          .join(t.silver("products").select("product_id", "launch_date"), "product_id")
          .where(F.col("order_date") < F.col("launch_date")))
    return _union([
        ro.select(F.lit("return_before_order").alias("kind"), F.col("return_id").alias("record_key"),
                  F.col("return_date").alias("earlier_date"), F.col("order_date").alias("later_date")),
        oc.select(F.lit("order_before_signup").alias("kind"), F.col("order_id").alias("record_key"),
                  F.col("order_date").alias("earlier_date"), F.col("signup_date").alias("later_date")),
        op.select(F.lit("order_before_launch").alias("kind"), F.col("order_id").alias("record_key"),
                  F.col("order_date").alias("earlier_date"), F.col("launch_date").alias("later_date")),
    ])


def orders_without_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders that no Silver payment names (cancelled orders included)."""
    t = as_tables(spark, source_dir)
    return (t.silver("orders").join(t.silver("payments").select("order_id"), "order_id", "left_anti")
            .select("order_id", "partition_date", "order_status", "total_amount"))


def payments_without_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver payments whose order is null or not in Silver orders."""
    t = as_tables(spark, source_dir)
    return orphans(t.silver("payments"), t.silver("orders"), "order_id").select(
        "payment_id", "order_id", "partition_date", "amount")


def repeat_payments_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders paid more than once under different payment keys."""
    pay = as_tables(spark, source_dir).silver("payments").where(F.col("order_id").isNotNull())
    agg = pay.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sort_array(F.collect_list("payment_id")).alias("payment_ids"),
        F.sum("amount").try_cast(MONEY).alias("total_paid"),
        F.min("partition_date").alias("first_payment_date"),
        F.max("partition_date").alias("last_payment_date"),
    )
    return agg.where(F.col("payments") >= 2)


def _shared(df: DataFrame, value: str, key: str, count_name: str, list_name: str) -> DataFrame:
    agg = df.where(F.col(value).isNotNull()).groupBy(value).agg(
        F.count(F.lit(1)).alias(count_name), F.sort_array(F.collect_list(key)).alias(list_name))
    return agg.where(F.col(count_name) >= 2)


def sku_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """SKU codes carried by two or more Silver products."""
    return _shared(as_tables(spark, source_dir).silver("products"), "sku", "product_id", "products", "product_ids")


def transaction_id_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction ids carried by two or more Silver payments."""
    return _shared(as_tables(spark, source_dir).silver("payments"), "transaction_id", "payment_id", "payments",
                   "payment_ids")


def shared_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalized e-mail addresses used by two or more Silver customers."""
    return _shared(as_tables(spark, source_dir).silver("customers"), "email", "customer_id", "customers",
                   "customer_ids")


def payment_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver payments per canonical status, with each status's share of all payments."""
    pay = as_tables(spark, source_dir).silver("payments")
    counts = pay.groupBy("payment_status").agg(F.count(F.lit(1)).alias("payments"))
    # One row: the total, broadcast next to the handful of statuses.
    total = counts.agg(F.sum("payments").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "payment_status", "payments", (F.col("payments") / F.col("_total")).alias("share"))


def order_status_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders per batch date and canonical status."""
    return (as_tables(spark, source_dir).silver("orders")
            .groupBy("partition_date", "order_status").agg(F.count(F.lit(1)).alias("orders")))


def daily_return_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order batch date, the share of delivered orders that have a Silver return."""
    t = as_tables(spark, source_dir)
    returned = t.silver("returns").where(F.col("order_id").isNotNull()).select("order_id").distinct() \
        .withColumn("_returned", F.lit(1))
    d = delivered(t).join(returned, "order_id", "left")
    agg = d.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count("_returned").alias("returned_orders"),
    )
    return agg.withColumn("return_rate", F.col("returned_orders") / F.col("delivered_orders"))


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per Silver customer: orders, spend, returns, refunds and first and last order date."""
    t = as_tables(spark, source_dir)
    o = t.silver("orders").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("spent"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    r = t.silver("returns").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("returns"), F.sum("refund_amount").alias("refunded"))
    c = t.silver("customers").select("customer_id")
    j = c.join(o, "customer_id", "left").join(r, "customer_id", "left")
    zero = F.lit(0).cast(MONEY_SUM)
    return j.select(
        "customer_id",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("spent").cast(MONEY_SUM), zero).alias("spent"),
        F.coalesce("returns", F.lit(0)).cast("bigint").alias("returns"),
        F.coalesce(F.col("refunded").cast(MONEY_SUM), zero).alias("refunded"),
        "first_order_date", "last_order_date",
    )


def top_customers_by_orders(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ten Silver customers with most Silver orders and their share of all orders.

    A top-k: each task keeps its best ten, so only ten rows per task move.
    """
    t = as_tables(spark, source_dir)
    per_customer = t.silver("orders").groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    total = per_customer.agg(F.sum("orders").alias("_total"))
    top = per_customer.orderBy(F.col("orders").desc(), F.col("customer_id").asc()).limit(k)
    names = t.silver("customers").select("customer_id", "customer_name")
    ranked = top.join(names, "customer_id", "left").crossJoin(F.broadcast(total))
    w = Window.orderBy(F.col("orders").desc(), F.col("customer_id").asc())
    return ranked.select(
        F.row_number().over(w).alias("rank"), "customer_id", "customer_name", "orders",
        (F.col("orders") / F.col("_total")).alias("share"))


def category_of(col: str = "category") -> Column:
    """An order's copied category mapped to the product vocabulary."""
    return canonical(col, CATEGORIES)


def approx_order_total_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of Silver order totals per canonical category.

    ``percentile_approx`` keeps a bounded sketch per group; with the default
    accuracy its rank error is 1/10000, well inside one percent.
    """
    o = as_tables(spark, source_dir).silver("orders").withColumn("category", category_of())
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = o.groupBy("category").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return agg.select("category", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def daily_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per batch date and canonical category: Silver orders, units and revenue."""
    o = as_tables(spark, source_dir).silver("orders").withColumn("category", category_of())
    return o.groupBy("partition_date", "category").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").cast("bigint").alias("units"),
        F.sum("total_amount").cast(MONEY_SUM).alias("revenue"))


def refund_totals_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per canonical return reason and refund status: Silver returns and amount refunded."""
    r = as_tables(spark, source_dir).silver("returns")
    return r.groupBy("return_reason", "refund_status").agg(
        F.count(F.lit(1)).alias("returns"), F.sum("refund_amount").cast(MONEY_SUM).alias("refunded"))


def customer_repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per signup month: Silver customers, and the share of them with two or more Silver orders."""
    t = as_tables(spark, source_dir)
    orders = t.silver("orders").groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders"))
    month = F.trunc("signup_date", "month").alias("signup_month")
    return (t.silver("customers").join(orders, "customer_id", "left").groupBy(month)
            .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_orders") >= 2).alias("repeat_customers"))
            .withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers")))


def order_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per Silver order: what was charged, paid and refunded, what the shop keeps and what is open.

    Payments and returns are summed per order before the join, so several of each count once.
    """
    t = as_tables(spark, source_dir)
    paid = (filter_by_status(t.silver("payments"), "Success", "payment_status")
            .groupBy("order_id").agg(F.sum("amount").alias("_paid")))
    refunded = t.silver("returns").groupBy("order_id").agg(F.sum("refund_amount").alias("_refunded"))

    def money(c: Column) -> Column:
        return c.cast(MONEY_SUM)

    zero = F.lit(0).cast(MONEY_SUM)
    sums = (t.silver("orders").select("order_id", "total_amount")
            .join(paid, "order_id", "left").join(refunded, "order_id", "left")
            .select("order_id", "total_amount", F.coalesce(money(F.col("_paid")), zero).alias("paid"),
                    F.coalesce(money(F.col("_refunded")), zero).alias("refunded")))
    return sums.select("*", money(F.col("paid") - F.col("refunded")).alias("kept"),
                       money(F.col("total_amount") - F.col("paid")).alias("open_amount"))


def product_stock_runout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per Silver product: its stock, the units ordered, and the first batch date on which they exceed it.

    Cancelled orders take no stock. Units are summed per product and date first, so the
    running total has one row per date however popular the product.
    """
    t = as_tables(spark, source_dir)
    taking = t.silver("orders").where(~F.col("order_status").eqNullSafe(F.lit("Cancelled")))
    so_far = Window.partitionBy("product_id").orderBy("partition_date")
    daily = (taking.groupBy("product_id", "partition_date").agg(F.sum("quantity").alias("_units"))
             .withColumn("_so_far", F.sum("_units").over(so_far)))
    over = F.when(F.col("_so_far") > F.col("stock_quantity"), F.col("partition_date"))
    return (t.silver("products").select("product_id", "stock_quantity").join(daily, "product_id", "left")
            .groupBy("product_id", "stock_quantity")
            .agg(F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units_ordered"),
                 F.min(over).alias("runout_date")))
