"""Silver cleaning rules for the five datasets.

Order of work for every dataset: standardize, then validate, then keep one
row per key. Validating before deduplicating means an invalid copy never
displaces a valid one.

Rules (a row is rejected when any fails):

* every dataset: the primary key is not null;
* customers: the e-mail, trimmed and lower-cased, matches the address pattern;
* products: cost and selling price are positive;
* orders: quantity and total are positive, and the customer and product are
  in Silver at the order's batch date or earlier (a rejected parent rejects
  the order);
* payments: amount is positive;
* returns: refund is positive.

Silver semantics: per key only the rows of its earliest batch date with a
valid row count; the survivor has the earliest ``created_at`` with ties
broken by the other columns in schema order, ascending, nulls last. The whole
history therefore follows from one aggregation per dataset, and promoting
dates one at a time gives the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retaillake.functions.money import is_positive, is_positive_money, to_money, to_rating
from retaillake.functions.text import canonical, email_is_valid, normalize_email, title_case
from retaillake.operators.dedupe import keep_one, survivor_order
from retaillake.schemas import TITLE_COLUMNS, VOCAB_COLUMNS, dataset
from retaillake.session import stored

# Standardized rows also say whether each raw amount was positive, in columns with this prefix.
POSITIVE = "_positive_"

# Ids of customers or products that every executor may hold at once, some 100 bytes each.
MOST_BROADCAST = 500_000

# Rule names in the order a rejected row lists them.
RULE_ORDER = (
    "null_key", "bad_email", "bad_cost_price", "bad_selling_price", "bad_quantity",
    "bad_total_amount", "unknown_customer", "unknown_product", "bad_amount", "bad_refund_amount",
)

RULES_BY_DATASET: dict[str, tuple[str, ...]] = {
    "customers": ("null_key", "bad_email"),
    "products": ("null_key", "bad_cost_price", "bad_selling_price"),
    "orders": ("null_key", "bad_quantity", "bad_total_amount", "unknown_customer", "unknown_product"),
    "payments": ("null_key", "bad_amount"),
    "returns": ("null_key", "bad_refund_amount"),
}


def standardize(raw_dated: DataFrame, name: str) -> DataFrame:
    """Typed and standardized columns; ``partition_date`` and ``source_file`` kept.

    Customers: name, city and state in title case, e-mail normalized.
    Vocabulary columns mapped to their canonical spelling. Money as
    decimal(12,2), rating as decimal(2,1). Other columns unchanged.
    """
    ds = dataset(name)
    vocab = VOCAB_COLUMNS[name]
    titles = TITLE_COLUMNS[name]
    cols: list[Column] = []
    for c in ds.columns:
        if c in titles:
            cols.append(title_case(c).alias(c))
        elif c == "email":
            cols.append(normalize_email(c).alias(c))
        elif c in vocab:
            cols.append(canonical(c, vocab[c]).alias(c))
        elif c in ds.money:
            cols.append(to_money(c).alias(c))
        elif c == "rating":
            cols.append(to_rating(c).alias(c))
        else:
            cols.append(F.col(c))
    cols += [is_positive_money(c).alias(POSITIVE + c) for c in ds.money]
    extra = [F.col(c) for c in ("partition_date", "source_file") if c in raw_dated.columns]
    return raw_dated.select(*cols, *extra)


def with_unknown(orders: DataFrame, parent: DataFrame, key: str, rule: str) -> DataFrame:
    """Adds the flag ``rule``: the order's ``key`` is null, or not in Silver ``parent`` at the order's batch date.

    Most ids are in Silver before their first order. Only the others are stored and joined, so that
    whole orders needn't be shuffled by customer or product, some of which have a large share of them.
    A stream can't look ahead and is joined with all parents.
    """
    known = parent.select(F.col(key).alias("_key"), F.col("partition_date").alias("_date"))
    in_time = F.coalesce(F.col("_date") <= F.col("partition_date"), F.lit(False))
    if orders.isStreaming:
        return orders.join(known, F.col(key) == F.col("_key"), "left").withColumn(rule, ~in_time).drop("_key", "_date")
    first = orders.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("partition_date").alias("partition_date"))
    late = stored(first.join(known, F.col(key) == F.col("_key"), "left").where(~in_time)
                  .select(F.col(key).alias("_key"), "_date"), "late-parents")
    if late.count() <= MOST_BROADCAST:
        late = F.broadcast(late)
    return (orders.join(late, F.col(key) == F.col("_key"), "left")
            .withColumn(rule, F.col(key).isNull() | (F.col("_key").isNotNull() & ~in_time)).drop("_key", "_date"))


def with_rules(std: DataFrame, name: str, customers: DataFrame | None = None,
               products: DataFrame | None = None) -> DataFrame:
    """Adds one boolean column per rule of the dataset (true = fails) and ``_valid``.

    Orders need the Silver ``customers`` and ``products`` (any frame with the
    key and ``partition_date``); a parent counts only when its Silver date is
    not after the order's batch date.
    """
    ds = dataset(name)
    df = std.withColumn("null_key", F.col(ds.key).isNull())
    if name == "customers":
        df = df.withColumn("bad_email", ~email_is_valid("email"))
    elif name == "products":
        df = df.withColumn("bad_cost_price", ~F.col(POSITIVE + "cost_price"))
        df = df.withColumn("bad_selling_price", ~F.col(POSITIVE + "selling_price"))
    elif name == "orders":
        if customers is None or products is None:
            raise ValueError("orders are validated against Silver customers and products")
        df = df.withColumn("bad_quantity", ~is_positive("quantity"))
        df = df.withColumn("bad_total_amount", ~F.col(POSITIVE + "total_amount"))
        df = with_unknown(df, customers, "customer_id", "unknown_customer")
        df = with_unknown(df, products, "product_id", "unknown_product")
    elif name == "payments":
        df = df.withColumn("bad_amount", ~F.col(POSITIVE + "amount"))
    elif name == "returns":
        df = df.withColumn("bad_refund_amount", ~F.col(POSITIVE + "refund_amount"))
    rules = RULES_BY_DATASET[name]
    failed = F.lit(False)
    for r in rules:
        failed = failed | F.col(r)
    return df.withColumn("_valid", ~failed).drop(*[POSITIVE + c for c in ds.money])


def reasons(name: str) -> Column:
    """The failed rules of a row, in :data:`RULE_ORDER`."""
    rules = [r for r in RULE_ORDER if r in RULES_BY_DATASET[name]]
    return F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in rules]))


def survivors(valid: DataFrame, name: str, gather_by: str | None = None) -> DataFrame:
    """One Silver row per key from valid standardized rows.

    The survivor sort is ``partition_date, created_at, other columns`` so
    the earliest date with a valid row wins, then the earliest write. Few keys
    have several rows, and only these are shuffled whole.
    """
    ds = dataset(name)
    cols = ds.columns + ["partition_date"]
    order = survivor_order(ds.columns, ds.key, first=("partition_date", "created_at"))
    return keep_one(valid.select(*cols), [ds.key], order, gather_by)


def silver_key_dates(flagged: DataFrame, name: str) -> DataFrame:
    """Key and Silver ``partition_date`` only: the earliest date with a valid row.

    Enough to validate children against a parent, and far cheaper than the
    full survivor: a fixed-width hash aggregate with map-side combine.
    """
    key = dataset(name).key
    return flagged.where(F.col("_valid")).groupBy(key).agg(F.min("partition_date").alias("partition_date"))


def silver_rows(flagged: DataFrame, name: str, gather_by: str | None = None) -> DataFrame:
    """Silver rows (declared typed columns plus ``partition_date``) from flagged rows."""
    return survivors(flagged.where(F.col("_valid")), name, gather_by)


def clean(raw_dated: DataFrame, name: str, customers: DataFrame | None = None,
          products: DataFrame | None = None) -> DataFrame:
    """Bronze rows of dated files to Silver rows."""
    return silver_rows(with_rules(standardize(raw_dated, name), name, customers, products), name)


def key_counts(flagged: DataFrame, name: str) -> DataFrame:
    """Rows and valid rows per key and batch date: all that the audit needs, in narrow rows."""
    return flagged.groupBy(F.col(dataset(name).key).alias("_key"), "partition_date").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if("_valid").alias("_valid"))


def date_counts(per_key: DataFrame, *more: Column) -> DataFrame:
    """Per batch date: rows_before, null_key, invalid and duplicate rows, and ``survivors``, the keys with a valid row."""
    survivors = F.count_if(F.col("_valid") > 0)
    null_key = F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_rows"))), F.lit(0))
    return per_key.groupBy("partition_date").agg(
        F.sum("_rows").alias("rows_before"), null_key.alias("null_key"),
        (F.sum("_rows") - null_key - F.sum("_valid")).alias("invalid"),
        (F.sum("_valid") - survivors).alias("duplicate"), survivors.alias("survivors"), *more)


def audit_counts(flagged: DataFrame, name: str) -> DataFrame:
    """Per batch date: rows_before, null_key, invalid, duplicate, seen_earlier, rows_after.

    ``rows_before = null_key + invalid + duplicate + seen_earlier + rows_after``.
    Duplicates are valid rows that lost to their key's survivor within the
    date; seen_earlier are date survivors whose key has Silver on an earlier
    date. Rows are counted per key and date first, so that a key's window
    holds one row per date it appears on.
    """
    date = F.when(F.col("_valid") > 0, F.col("partition_date"))
    per_key = key_counts(flagged, name).withColumn("_first", F.min(date).over(Window.partitionBy("_key")))
    kept = F.count_if(date == F.col("_first")).alias("rows_after")
    return date_counts(per_key, kept).select(
        "partition_date", "rows_before", "null_key", "invalid", "duplicate",
        (F.col("survivors") - F.col("rows_after")).alias("seen_earlier"), "rows_after")


def rejected(flagged: DataFrame, name: str) -> DataFrame:
    """Every rejected row with its reasons (repeats appear as often as they occur)."""
    key = dataset(name).key
    return flagged.where(~F.col("_valid")).select(
        F.lit(name).alias("dataset"),
        "partition_date",
        F.col(key).alias("record_key"),
        "created_at",
        "source_file",
        reasons(name).alias("reasons"),
    )
