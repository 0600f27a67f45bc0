"""Reports over raw Bronze rows: batches, stray files, keys, duplicates and values.

Each public function takes ``(spark, source_dir)`` where ``source_dir`` holds
``bronze_<dataset>.parquet`` exports, and returns a lazy DataFrame. Counts by
file are computed on distinct ``source_file`` values first, so date parsing
runs once per file, not once per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retaillake.functions.batch import batch_date
from retaillake.functions.money import to_money, with_selling_price
from retaillake.functions.text import canonical, email_is_valid, is_member, normalize_email, title_case
from retaillake.operators.rules import drop_null_keys
from retaillake.operators.dedupe import full_row_counts, pick_survivors, repeated_keys, survivor_order
from retaillake.plans.cleaning import standardize
from retaillake.plans.lake import Lake, append_bronze, bronze_partition_counts
from retaillake.plans.tables import as_tables
from retaillake.schemas import DATASETS, KEYS, VOCAB_COLUMNS, dataset
from retaillake.session import new_work_dir
from retaillake.sources.bronze import SOURCE_FILE, latest_batch_date, read_batch, typed


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _rows_per_file(raw: DataFrame) -> DataFrame:
    return raw.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("rows"))


def partition_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze rows per dataset and batch date (repeats and null keys counted)."""
    t = as_tables(spark, source_dir)
    frames = []
    for n in DATASETS:
        per_file = _rows_per_file(t.raw(n)).withColumn("partition_date", batch_date(SOURCE_FILE))
        frames.append(
            per_file.where(F.col("partition_date").isNotNull())
            .groupBy("partition_date").agg(F.sum("rows").alias("rows"))
            .select(F.lit(n).alias("dataset"), "partition_date", F.col("rows").cast("bigint"))
        )
    return _union(frames)


def stray_file_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files whose names are not a real batch date, with their row counts."""
    t = as_tables(spark, source_dir)
    return _union([
        _rows_per_file(t.raw(n)).where(batch_date(SOURCE_FILE).isNull())
        .select(F.lit(n).alias("dataset"), SOURCE_FILE, "rows")
        for n in DATASETS
    ])


def latest_partition_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest batch date per dataset from its file names; fails for a dataset without one."""
    t = as_tables(spark, source_dir)
    frames = []
    for n in DATASETS:
        latest = t.raw(n).select(SOURCE_FILE).distinct().agg(F.max(batch_date(SOURCE_FILE)).alias("d"))
        checked = F.when(F.col("d").isNull(), F.raise_error(F.lit(f"no dated Bronze file for {n}"))).otherwise(F.col("d"))
        frames.append(latest.select(F.lit(n).alias("dataset"), checked.cast("date").alias("latest_date")))
    return _union(frames)


def bronze_orders_typed_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """All Bronze orders of dated files with typed money and their batch date."""
    return typed(as_tables(spark, source_dir).dated("orders"), "orders")


def newest_orders_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row of the newest Bronze orders batch, typed, as the Bronze jobs consume it."""
    raw = as_tables(spark, source_dir).raw("orders")
    day = latest_batch_date(raw, "orders")
    return typed(read_batch(raw, day), "orders")


def null_key_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze rows with a null primary key per dataset and batch date."""
    t = as_tables(spark, source_dir)
    return _union([
        t.dated(n).where(F.col(KEYS[n]).isNull()).groupBy("partition_date")
        .agg(F.count(F.lit(1)).alias("null_key_rows"))
        .select(F.lit(n).alias("dataset"), "partition_date", "null_key_rows")
        for n in DATASETS
    ])


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys held by two or more Bronze rows: copies, distinct rows and date range."""
    t = as_tables(spark, source_dir)
    return _union([
        repeated_keys(t.dated(n), KEYS[n])
        .select(F.lit(n).alias("dataset"), F.col(KEYS[n]).alias("record_key"), "copies", "distinct_rows",
                "first_batch_date", "last_batch_date")
        for n in DATASETS
    ])


def exact_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze rows repeated exactly in every column, such as a batch appended twice."""
    t = as_tables(spark, source_dir)
    return _union([
        full_row_counts(t.raw(n), [KEYS[n], SOURCE_FILE, "created_at"]).where(F.col("copies") >= 2)
        .select(F.lit(n).alias("dataset"), F.col(KEYS[n]).alias("record_key"), SOURCE_FILE, "created_at", "copies")
        for n in DATASETS
    ])


def dedupe_orders_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed Bronze order per key: earliest created_at, then the other columns."""
    ds = dataset("orders")
    rows = drop_null_keys(typed(as_tables(spark, source_dir).dated("orders"), "orders"), ds.key)
    order = survivor_order(ds.columns, ds.key, last=("partition_date",))
    return pick_survivors(rows, [ds.key], order)


def customer_text_standardize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every Bronze customer row with name, city and state in tidy title case."""
    raw = as_tables(spark, source_dir).raw("customers")
    return raw.select("customer_id", *[title_case(c).alias(c) for c in ("customer_name", "city", "state")])


def email_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every Bronze customer e-mail of a dated file, normalized and checked."""
    rows = as_tables(spark, source_dir).dated("customers")
    return rows.select("customer_id", "email", normalize_email("email").alias("normalized_email")).withColumn(
        "is_valid", email_is_valid("normalized_email"))


def vocab_value_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw value of the vocabulary columns, its canonical spelling and count."""
    t = as_tables(spark, source_dir)
    frames = []
    for n in DATASETS:
        for col_name, members in VOCAB_COLUMNS[n].items():
            counts = t.dated(n).groupBy(F.col(col_name).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
            frames.append(counts.select(
                F.lit(n).alias("dataset"), F.lit(col_name).alias("column_name"), "raw_value",
                canonical("raw_value", members).alias("canonical"),
                is_member("raw_value", members).alias("known"), "rows"))
    return _union(frames)


# Columns that must hold positive numbers, per dataset.
POSITIVE_COLUMNS = {
    "products": ("cost_price", "selling_price"),
    "orders": ("quantity", "total_amount"),
    "payments": ("amount",),
    "returns": ("refund_amount",),
}


def _profile(c: Column, is_double: bool) -> list[Column]:
    nan = F.isnan(c) if is_double else F.lit(False)
    inf = (F.abs(c) == F.lit(float("inf"))) if is_double else F.lit(False)
    finite = c.isNotNull() & ~nan & ~inf
    return [
        F.count(F.lit(1)), F.count(F.when(c.isNull(), 1)), F.count(F.when(nan, 1)), F.count(F.when(inf, 1)),
        F.count(F.when(finite & (c == 0), 1)), F.count(F.when(finite & (c < 0), 1)),
        F.count(F.when(finite & (c > 0), 1)),
    ]


PROFILE_NAMES = ("rows", "null_rows", "nan_rows", "infinite_rows", "zero_rows", "negative_rows", "positive_rows")


def nonpositive_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null, NaN, infinite, zero, negative and positive counts of the must-be-positive columns.

    One scan per dataset profiles all its columns at once.
    """
    t = as_tables(spark, source_dir)
    frames = []
    for n, cols in POSITIVE_COLUMNS.items():
        rows = t.dated(n)
        aggs = []
        for c in cols:
            is_double = dict(rows.dtypes)[c] == "double"
            aggs += [a.alias(f"{c}__{p}") for a, p in zip(_profile(F.col(c), is_double), PROFILE_NAMES)]
        wide = rows.agg(*aggs)
        for c in cols:
            frames.append(wide.select(F.lit(n).alias("dataset"), F.lit(c).alias("column_name"),
                                      *[F.col(f"{c}__{p}").cast("bigint").alias(p) for p in PROFILE_NAMES]))
    return _union(frames)


def selling_price_recompute(spark: SparkSession, source_dir: str) -> DataFrame:
    """Selling price recomputed from cost and whole-percent markup, in exact decimal."""
    rows = as_tables(spark, source_dir).dated("products").where(F.col("product_id").isNotNull())
    out = with_selling_price(
        rows.select("product_id", "partition_date", to_money("cost_price").alias("cost_price"), "margin_percent",
                    to_money("selling_price").alias("selling_price")), "expected_selling_price")
    return out.withColumn("matches", F.col("selling_price") == F.col("expected_selling_price"))


def order_total_recompute(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order total recomputed as quantity times unit price, flagged when it disagrees."""
    rows = as_tables(spark, source_dir).dated("orders").where(F.col("order_id").isNotNull())
    unit = to_money("unit_price")
    expected = (F.col("quantity").cast("decimal(20,0)") * unit).try_cast("decimal(12,2)")
    out = rows.select("order_id", "partition_date", "quantity", unit.alias("unit_price"),
                      to_money("total_amount").alias("total_amount"), expected.alias("expected_total"))
    return out.withColumn("matches", F.col("total_amount") == F.col("expected_total"))


def late_resent_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders sent again in a later batch, with their status in the first and last batch.

    Orders on two or more dates are found by key and date alone; only their rows are cleaned and compared.
    """
    ds = dataset("orders")
    rows = as_tables(spark, source_dir).dated("orders").where(F.col(ds.key).isNotNull())
    resent = (rows.groupBy(ds.key).agg(F.min("partition_date").alias("_from"), F.max("partition_date").alias("_to"))
              .where("_from < _to").select(ds.key))
    std = standardize(rows.join(resent, ds.key, "left_semi"), "orders")
    per_date = pick_survivors(std.select(*ds.columns, "partition_date"), [ds.key, "partition_date"],
                              survivor_order(ds.columns, ds.key))
    per_order = per_date.groupBy(ds.key).agg(
        F.min(F.struct("partition_date", "order_status")).alias("_first"),
        F.max(F.struct("partition_date", "order_status")).alias("_last"),
        F.count(F.lit(1)).alias("batches"),
    )
    return per_order.select(
        ds.key, F.col("_first.partition_date").alias("first_batch_date"),
        F.col("_last.partition_date").alias("last_batch_date"), "batches",
        F.col("_first.order_status").alias("first_status"), F.col("_last.order_status").alias("last_status"))


def _parent_state(fk: str, parent_date: str) -> Column:
    return (F.when(F.col(fk).isNull(), F.lit("null"))
            .when(F.col(parent_date).isNull(), F.lit("unknown"))
            .when(F.col(parent_date) > F.col("partition_date"), F.lit("late"))
            .otherwise(F.lit("ok")))


def orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze orders whose customer or product is unknown to Silver or only arrives later."""
    t = as_tables(spark, source_dir)
    orders = (t.dated("orders").where(F.col("order_id").isNotNull())
              .select("order_id", "partition_date", "customer_id", "product_id").distinct())
    c = t.key_dates("customers").select(F.col("customer_id").alias("_ck"), F.col("partition_date").alias("_cd"))
    p = t.key_dates("products").select(F.col("product_id").alias("_pk"), F.col("partition_date").alias("_pd"))
    joined = (orders.join(c, orders.customer_id == c._ck, "left")
              .join(p, orders.product_id == p._pk, "left"))
    out = joined.select("order_id", "partition_date", "customer_id", "product_id",
                        _parent_state("customer_id", "_cd").alias("customer_state"),
                        _parent_state("product_id", "_pd").alias("product_state"))
    return out.where((F.col("customer_state") != "ok") | (F.col("product_state") != "ok"))


def approx_distinct_customers_per_day(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per batch date (HyperLogLog++).

    With ``rsd=0.01`` the sketch error is far inside 5% on every date, and
    each date's state is a fixed-size register array however large it grows.
    """
    rows = as_tables(spark, source_dir).dated("orders")
    return rows.groupBy("partition_date").agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("estimated_customers"))


def bronze_partitioned_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appends the dated rows of all five datasets into a fresh partitioned Bronze store.

    Returns the rows stored per dataset and date, read back from the store.
    """
    t = as_tables(spark, source_dir)
    lake = Lake(new_work_dir(spark, "lake"))
    for n in DATASETS:
        append_bronze(t.raw(n), lake, n)
    return bronze_partition_counts(spark, lake)
