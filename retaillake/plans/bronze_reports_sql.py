"""Reference SQL (DuckDB dialect) for the Bronze reports, over the raw views."""

from __future__ import annotations

from retaillake.plans.silver_sql import (
    _order_by, batch_date_sql, canonical_sql, email_norm_sql, email_valid_sql, known_sql, money_sql,
    silver_ctes, std_select, title_sql,
)
from retaillake.schemas import BRONZE_SCHEMAS, DATASETS, KEYS, MONEY_COLUMNS, VOCAB_COLUMNS

BD = batch_date_sql()


def _typed_orders() -> str:
    cols = []
    for f in BRONZE_SCHEMAS["orders"].fields:
        cols.append(f"{money_sql(f.name)} AS {f.name}" if f.name in ("unit_price", "total_amount") else f.name)
    return ", ".join(cols)


def _cols(name: str) -> str:
    return ", ".join(f.name for f in BRONZE_SCHEMAS[name].fields)


PARTITION_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS dataset, {BD} AS partition_date, count(*) AS rows FROM bronze_{n} "
    f"WHERE {BD} IS NOT NULL GROUP BY ALL" for n in DATASETS)

# The partitioned Bronze store holds exactly the dated rows of each file.
BRONZE_PARTITIONED_WRITE_SQL = PARTITION_ROW_COUNTS_SQL

STRAY_FILE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS dataset, source_file, count(*) AS rows FROM bronze_{n} WHERE {BD} IS NULL GROUP BY ALL"
    for n in DATASETS)

LATEST_PARTITION_DATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS dataset, max({BD}) AS latest_date FROM bronze_{n}" for n in DATASETS)

BRONZE_ORDERS_TYPED_READ_SQL = f"SELECT {_typed_orders()}, {BD} AS partition_date FROM bronze_orders WHERE {BD} IS NOT NULL"

NEWEST_ORDERS_BATCH_SQL = (
    f"SELECT {_typed_orders()}, {BD} AS partition_date FROM bronze_orders "
    f"WHERE {BD} = (SELECT max({BD}) FROM bronze_orders)")

NULL_KEY_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS dataset, {BD} AS partition_date, count(*) AS null_key_rows FROM bronze_{n} "
    f"WHERE {BD} IS NOT NULL AND {KEYS[n]} IS NULL GROUP BY ALL" for n in DATASETS)

DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS dataset, {KEYS[n]} AS record_key, sum(c)::BIGINT AS copies, count(*) AS distinct_rows,
  min(partition_date) AS first_batch_date, max(partition_date) AS last_batch_date
FROM (SELECT {_cols(n)}, source_file, {BD} AS partition_date, count(*) AS c FROM bronze_{n}
      WHERE {BD} IS NOT NULL AND {KEYS[n]} IS NOT NULL GROUP BY ALL)
GROUP BY {KEYS[n]} HAVING sum(c) >= 2""" for n in DATASETS)

EXACT_DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS dataset, {KEYS[n]} AS record_key, source_file, created_at, count(*) AS copies
FROM bronze_{n} GROUP BY {_cols(n)}, source_file HAVING count(*) >= 2""" for n in DATASETS)

DEDUPE_ORDERS_BY_KEY_SQL = f"""SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {_order_by('orders', first=('created_at',), last=('partition_date',))}) AS _rn
  FROM ({BRONZE_ORDERS_TYPED_READ_SQL}) WHERE order_id IS NOT NULL) WHERE _rn = 1"""

CUSTOMER_TEXT_STANDARDIZE_SQL = (
    f"SELECT customer_id, {title_sql('customer_name')} AS customer_name, {title_sql('city')} AS city, "
    f"{title_sql('state')} AS state FROM bronze_customers")

EMAIL_VALIDATION_SQL = (
    f"SELECT customer_id, email, {email_norm_sql('email')} AS normalized_email, "
    f"{email_valid_sql(email_norm_sql('email'))} AS is_valid FROM bronze_customers WHERE {BD} IS NOT NULL")

VOCAB_VALUE_MAP_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS dataset, '{c}' AS column_name, {c} AS raw_value, {canonical_sql(c, m)} AS canonical,
  {known_sql(c, m)} AS known, count(*) AS rows FROM bronze_{n} WHERE {BD} IS NOT NULL GROUP BY {c}"""
    for n in DATASETS for c, m in VOCAB_COLUMNS[n].items())


def _profile(n: str, c: str, dbl: bool) -> str:
    nan = f"isnan({c})" if dbl else "false"
    inf = f"isinf({c})" if dbl else "false"
    fin = f"({c} IS NOT NULL AND NOT {nan} AND NOT {inf})"
    return f"""SELECT '{n}' AS dataset, '{c}' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE {c} IS NULL) AS null_rows, count(*) FILTER (WHERE {c} IS NOT NULL AND {nan}) AS nan_rows,
  count(*) FILTER (WHERE {c} IS NOT NULL AND {inf}) AS infinite_rows, count(*) FILTER (WHERE {fin} AND {c} = 0) AS zero_rows,
  count(*) FILTER (WHERE {fin} AND {c} < 0) AS negative_rows, count(*) FILTER (WHERE {fin} AND {c} > 0) AS positive_rows
FROM bronze_{n} WHERE {BD} IS NOT NULL"""


NONPOSITIVE_AMOUNTS_SQL = "\nUNION ALL\n".join([
    _profile("products", "cost_price", True), _profile("products", "selling_price", True),
    _profile("orders", "quantity", False), _profile("orders", "total_amount", True),
    _profile("payments", "amount", True), _profile("returns", "refund_amount", True)])

SELLING_PRICE_RECOMPUTE_SQL = f"""SELECT *, selling_price = expected_selling_price AS matches FROM (
  SELECT product_id, {BD} AS partition_date, {money_sql('cost_price')} AS cost_price, margin_percent,
    {money_sql('selling_price')} AS selling_price,
    TRY_CAST(round({money_sql('cost_price')} * CAST(100 + margin_percent AS DECIMAL(20,0)) / 100, 2) AS DECIMAL(12,2))
      AS expected_selling_price
  FROM bronze_products WHERE {BD} IS NOT NULL AND product_id IS NOT NULL)"""

ORDER_TOTAL_RECOMPUTE_SQL = f"""SELECT *, total_amount = expected_total AS matches FROM (
  SELECT order_id, {BD} AS partition_date, quantity, {money_sql('unit_price')} AS unit_price,
    {money_sql('total_amount')} AS total_amount,
    TRY_CAST(CAST(quantity AS DECIMAL(20,0)) * {money_sql('unit_price')} AS DECIMAL(12,2)) AS expected_total
  FROM bronze_orders WHERE {BD} IS NOT NULL AND order_id IS NOT NULL)"""

LATE_RESENT_ORDERS_SQL = f"""WITH std AS (
  SELECT {std_select('orders')}, {BD} AS partition_date FROM bronze_orders WHERE {BD} IS NOT NULL AND order_id IS NOT NULL),
surv AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, partition_date
          ORDER BY {_order_by('orders', first=('created_at',))}) AS _rn FROM std) WHERE _rn = 1)
SELECT order_id, min(partition_date) AS first_batch_date, max(partition_date) AS last_batch_date,
  count(*) AS batches, (list(order_status ORDER BY partition_date))[1] AS first_status,
  (list(order_status ORDER BY partition_date DESC))[1] AS last_status
FROM surv GROUP BY order_id HAVING count(*) >= 2"""

ORPHAN_ORDERS_SQL = silver_ctes(("customers", "products")) + f""",
o AS (SELECT DISTINCT order_id, {BD} AS partition_date, customer_id, product_id FROM bronze_orders
      WHERE {BD} IS NOT NULL AND order_id IS NOT NULL),
st AS (
  SELECT o.*,
    CASE WHEN o.customer_id IS NULL THEN 'null' WHEN c.partition_date IS NULL THEN 'unknown'
         WHEN c.partition_date > o.partition_date THEN 'late' ELSE 'ok' END AS customer_state,
    CASE WHEN o.product_id IS NULL THEN 'null' WHEN p.partition_date IS NULL THEN 'unknown'
         WHEN p.partition_date > o.partition_date THEN 'late' ELSE 'ok' END AS product_state
  FROM o LEFT JOIN silver_customers c ON o.customer_id = c.customer_id
         LEFT JOIN silver_products p ON o.product_id = p.product_id)
SELECT * FROM st WHERE customer_state <> 'ok' OR product_state <> 'ok'"""


def dedupe_by_key_sql(name: str) -> str:
    """Typed dated rows with a key, one per key: earliest created_at, then the other columns."""
    cols = []
    for f in BRONZE_SCHEMAS[name].fields:
        cols.append(f"{money_sql(f.name)} AS {f.name}" if f.name in MONEY_COLUMNS[name] else f.name)
    return f"""SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {KEYS[name]} ORDER BY {_order_by(name, first=('created_at',), last=('partition_date',))}) AS _rn
  FROM (SELECT {', '.join(cols)}, {BD} AS partition_date FROM bronze_{name}
        WHERE {BD} IS NOT NULL AND {KEYS[name]} IS NOT NULL)) WHERE _rn = 1"""


PAYMENTS_DEDUPE_SQL = dedupe_by_key_sql("payments")

REJECTED_PAYMENTS_SQL = f"""SELECT payment_id, {BD} AS partition_date, source_file, created_at, amount,
  list_filter([CASE WHEN payment_id IS NULL THEN 'null_key' END,
               CASE WHEN NOT coalesce({money_sql('amount')} > 0, false) THEN 'bad_amount' END], lambda x: x IS NOT NULL) AS reasons
FROM bronze_payments
WHERE {BD} IS NOT NULL AND (payment_id IS NULL OR NOT coalesce({money_sql('amount')} > 0, false))"""
