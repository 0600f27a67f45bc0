"""Reference SQL (DuckDB dialect) for the Silver tables and the jobs built on them.

These statements restate the cleaning rules in plain SQL over the raw views
``bronze_customers`` ... ``bronze_returns`` so tests can check the Spark plans
against an independent formulation. Survivors here use ``row_number()``
windows, whereas the Spark plans use a partial ``min(struct)`` aggregate.
"""

from __future__ import annotations

from retaillake.plans.cleaning import RULES_BY_DATASET
from retaillake.schemas import (
    BRONZE_SCHEMAS, DATASETS, KEYS, MONEY_COLUMNS, TITLE_COLUMNS, VOCAB_COLUMNS,
)

WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
EMAIL_RE = r"[a-z0-9._%+-]+@[a-z0-9-]+(\.[a-z0-9-]+)*\.[a-z]{2,}"


def batch_date_sql(col: str = "source_file") -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[.]parquet') "
            f"THEN CAST(try_strptime(substr({col}, 1, 10), '%Y-%m-%d') AS DATE) END")


def tidy_sql(x: str) -> str:
    return f"nullif(trim(regexp_replace({x}, '{WS}+', ' ', 'g'), ' '), '')"


def title_sql(x: str) -> str:
    return (f"array_to_string(list_transform(string_split({tidy_sql(x)}, ' '), "
            f"lambda w: upper(w[1]) || lower(w[2:])), ' ')")


def vocab_key_sql(x: str) -> str:
    return f"lower(regexp_replace({x}, '[^A-Za-z0-9]', '', 'g'))"


def _key(m: str) -> str:
    return "".join(ch for ch in m if ch.isascii() and ch.isalnum()).lower()


def canonical_sql(x: str, members) -> str:
    whens = " ".join(f"WHEN '{_key(m)}' THEN '{m}'" for m in members)
    return f"CASE {vocab_key_sql(x)} {whens} ELSE {tidy_sql(x)} END"


def known_sql(x: str, members) -> str:
    keys = ", ".join(f"'{_key(m)}'" for m in members)
    return f"coalesce({vocab_key_sql(x)} IN ({keys}), false)"


def email_norm_sql(x: str) -> str:
    return f"lower(regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g'))"


def email_valid_sql(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '{EMAIL_RE}'), false)"


def money_sql(x: str) -> str:
    return f"TRY_CAST({x} AS DECIMAL(12,2))"


def positive_sql(x: str) -> str:
    return f"coalesce({x} > 0, false)"


def std_select(name: str) -> str:
    """Standardized columns of one dataset, as in Silver."""
    out = []
    for f in BRONZE_SCHEMAS[name].fields:
        c = f.name
        if c in TITLE_COLUMNS[name]:
            out.append(f"{title_sql(c)} AS {c}")
        elif c == "email":
            out.append(f"{email_norm_sql(c)} AS {c}")
        elif c in VOCAB_COLUMNS[name]:
            out.append(f"{canonical_sql(c, VOCAB_COLUMNS[name][c])} AS {c}")
        elif c in MONEY_COLUMNS[name]:
            out.append(f"{money_sql(c)} AS {c}")
        elif c == "rating":
            out.append(f"TRY_CAST({c} AS DECIMAL(2,1)) AS {c}")
        else:
            out.append(c)
    return ", ".join(out)


def _rule_exprs(name: str) -> dict[str, str]:
    k = KEYS[name]
    return {
        "null_key": f"{k} IS NULL",
        "bad_email": f"NOT {email_valid_sql('email')}",
        "bad_cost_price": f"NOT {positive_sql('cost_price')}",
        "bad_selling_price": f"NOT {positive_sql('selling_price')}",
        "bad_quantity": f"NOT {positive_sql('quantity')}",
        "bad_total_amount": f"NOT {positive_sql('total_amount')}",
        "unknown_customer": "NOT coalesce((SELECT min(s.partition_date) FROM silver_customers s "
                            "WHERE s.customer_id = f.customer_id) <= f.partition_date, false)",
        "unknown_product": "NOT coalesce((SELECT min(s.partition_date) FROM silver_products s "
                           "WHERE s.product_id = f.product_id) <= f.partition_date, false)",
        "bad_amount": f"NOT {positive_sql('amount')}",
        "bad_refund_amount": f"NOT {positive_sql('refund_amount')}",
    }


def _order_by(name: str, first=("partition_date", "created_at"), last=()) -> str:
    cols = [f.name for f in BRONZE_SCHEMAS[name].fields]
    rest = [c for c in cols if c != KEYS[name] and c not in first and c not in last]
    return ", ".join(f"{c} ASC NULLS LAST" for c in list(first) + rest + list(last))


def silver_ctes(names=DATASETS) -> str:
    """CTEs ``<d>_std`` (flagged rows) and ``silver_<d>`` for the given datasets."""
    parts = []
    for n in names:
        rules = _rule_exprs(n)
        flags = ", ".join(f"({rules[r]}) AS {r}" for r in RULES_BY_DATASET[n])
        valid = " AND ".join(f"NOT {r}" for r in RULES_BY_DATASET[n])
        cols = ", ".join([f.name for f in BRONZE_SCHEMAS[n].fields] + ["partition_date"])
        parts.append(f"""{n}_std AS (
  SELECT {std_select(n)}, {batch_date_sql()} AS partition_date, source_file FROM bronze_{n}
  WHERE {batch_date_sql()} IS NOT NULL),
{n}_flagged AS (SELECT f.*, {flags} FROM {n}_std f),
{n}_flags AS (SELECT *, ({valid}) AS _valid FROM {n}_flagged),
silver_{n} AS (
  SELECT {cols} FROM (
    SELECT *, row_number() OVER (PARTITION BY {KEYS[n]} ORDER BY {_order_by(n)}) AS _rn
    FROM {n}_flags WHERE _valid) WHERE _rn = 1)""")
    return "WITH " + ",\n".join(parts) + "\n"


def _silver_select(name: str) -> str:
    cols = ", ".join([f.name for f in BRONZE_SCHEMAS[name].fields] + ["partition_date"])
    return f"SELECT {cols} FROM silver_{name}"


SILVER_CUSTOMERS_SQL = silver_ctes(("customers",)) + _silver_select("customers")
SILVER_PRODUCTS_SQL = silver_ctes(("products",)) + _silver_select("products")
SILVER_ORDERS_SQL = silver_ctes(("customers", "products", "orders")) + _silver_select("orders")
SILVER_PAYMENTS_SQL = silver_ctes(("payments",)) + _silver_select("payments")
SILVER_RETURNS_SQL = silver_ctes(("returns",)) + _silver_select("returns")

_BRONZE_DATES = " UNION ALL ".join(
    f"SELECT '{n}' AS dataset, {batch_date_sql()} AS partition_date FROM bronze_{n}" for n in DATASETS)
_SILVER_DATES = " UNION ALL ".join(f"SELECT '{n}' AS dataset, partition_date FROM silver_{n}" for n in DATASETS)

# Bronze and Silver rows per dataset and batch date after a full rebuild.
SILVER_HISTORY_REBUILD_SQL = silver_ctes() + f""",
b AS (SELECT dataset, partition_date, count(*) AS bronze_rows FROM ({_BRONZE_DATES})
      WHERE partition_date IS NOT NULL GROUP BY ALL),
s AS (SELECT dataset, partition_date, count(*) AS silver_rows FROM ({_SILVER_DATES}) GROUP BY ALL)
SELECT b.dataset, b.partition_date, b.bronze_rows, coalesce(s.silver_rows, 0)::BIGINT AS silver_rows
FROM b LEFT JOIN s USING (dataset, partition_date)
"""

# Silver rows per dataset and date (resumed or backfilled rebuilds end the same).
SILVER_ROWS_PER_DATE_SQL = silver_ctes() + f""",
b AS (SELECT DISTINCT dataset, partition_date FROM ({_BRONZE_DATES}) WHERE partition_date IS NOT NULL),
s AS (SELECT dataset, partition_date, count(*) AS silver_rows FROM ({_SILVER_DATES}) GROUP BY ALL)
SELECT b.dataset, b.partition_date, coalesce(s.silver_rows, 0)::BIGINT AS silver_rows
FROM b LEFT JOIN s USING (dataset, partition_date)
"""

# Bronze and Silver rows at each dataset's newest batch date.
SILVER_NEWEST_DAY_PROMOTE_SQL = f"""SELECT h.dataset, h.partition_date, h.bronze_rows, h.silver_rows
FROM ({SILVER_HISTORY_REBUILD_SQL}) h
WHERE h.partition_date = (SELECT max(h2.partition_date) FROM ({SILVER_HISTORY_REBUILD_SQL}) h2
                          WHERE h2.dataset = h.dataset)
"""


def _audit(n: str) -> str:
    k = KEYS[n]
    return f"""SELECT '{n}' AS dataset, a.partition_date, a.rows_before, a.null_key, a.invalid,
  (a.valid_rows - coalesce(s.survivors, 0))::BIGINT AS duplicate,
  (coalesce(s.survivors, 0) - coalesce(s.rows_after, 0))::BIGINT AS seen_earlier,
  coalesce(s.rows_after, 0)::BIGINT AS rows_after
FROM (SELECT partition_date, count(*) AS rows_before, count(*) FILTER (WHERE null_key) AS null_key,
        count(*) FILTER (WHERE NOT null_key AND NOT _valid) AS invalid, count(*) FILTER (WHERE _valid) AS valid_rows
      FROM {n}_flags GROUP BY partition_date) a
LEFT JOIN (
  SELECT kd.partition_date, count(*) AS survivors,
         count(*) FILTER (WHERE kd.partition_date = fd.first_date) AS rows_after
  FROM (SELECT DISTINCT {k}, partition_date FROM {n}_flags WHERE _valid) kd
  JOIN (SELECT {k}, min(partition_date) AS first_date FROM {n}_flags WHERE _valid GROUP BY {k}) fd USING ({k})
  GROUP BY kd.partition_date) s USING (partition_date)"""


CLEANING_AUDIT_SQL = silver_ctes() + "\nUNION ALL\n".join(_audit(n) for n in DATASETS)


def _rejected(n: str) -> str:
    rules = [r for r in RULES_BY_DATASET[n]]
    arr = ", ".join(f"CASE WHEN {r} THEN '{r}' END" for r in rules)
    return (f"SELECT '{n}' AS dataset, partition_date, {KEYS[n]} AS record_key, created_at, source_file, "
            f"list_filter([{arr}], lambda x: x IS NOT NULL) AS reasons FROM {n}_flags WHERE NOT _valid")


REJECTED_ROWS_QUARANTINE_SQL = silver_ctes() + "\nUNION ALL\n".join(_rejected(n) for n in DATASETS)

_ORDER_COLS = [f.name for f in BRONZE_SCHEMAS["orders"].fields]

# Latest valid version of each order after merging dates in ascending order.
ORDERS_PER_DATE = silver_ctes(("customers", "products", "orders")) + f""",
per_date AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, partition_date
                                 ORDER BY {_order_by('orders', first=('created_at',))}) AS _rn
    FROM orders_flags WHERE _valid) WHERE _rn = 1),
"""

ORDERS_CURRENT_STATE_MERGE_SQL = ORDERS_PER_DATE + f"""ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY partition_date DESC) AS _latest,
         min(partition_date) OVER (PARTITION BY order_id) AS first_batch_date
  FROM per_date)
SELECT {', '.join(_ORDER_COLS)}, partition_date, first_batch_date FROM ranked WHERE _latest = 1
"""

ORDER_STATUS_HISTORY_SQL = ORDERS_PER_DATE + """changes AS (
  SELECT * FROM (
    SELECT order_id, partition_date, order_status, row_number() OVER w AS _n, lag(order_status) OVER w AS _before
    FROM per_date WINDOW w AS (PARTITION BY order_id ORDER BY partition_date))
  WHERE _n = 1 OR _before IS DISTINCT FROM order_status)
SELECT order_id, partition_date AS valid_from, lead(partition_date) OVER w AS valid_to, order_status,
       lead(partition_date) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY order_id ORDER BY partition_date)
"""
