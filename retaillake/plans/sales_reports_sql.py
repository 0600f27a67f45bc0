"""Reference SQL (DuckDB dialect) for the sales reports, over the raw views."""

from __future__ import annotations

from retaillake.plans.silver_sql import ORDERS_PER_DATE, _order_by, canonical_sql, silver_ctes, title_sql
from retaillake.schemas import CATEGORIES

COP = silver_ctes(("customers", "products", "orders"))

ORDER_PRICE_AS_OF_SQL = COP + f"""SELECT order_id, o.product_id, unit_price, p.partition_date AS price_date,
  selling_price AS list_price, unit_price = selling_price AS matches
FROM silver_orders o ASOF LEFT JOIN (
  SELECT * FROM products_flags WHERE _valid QUALIFY 1 =
    row_number() OVER (PARTITION BY product_id, partition_date ORDER BY {_order_by('products')})) p
ON o.product_id = p.product_id AND o.partition_date >= p.partition_date"""

SALES_CUBE_SQL = COP + f"""SELECT grouping(partition_date) = 0 AS by_date, grouping(kind) = 0 AS by_category,
  grouping(town) = 0 AS by_city, partition_date, kind AS category, town AS city, count(*) AS orders,
  sum(quantity)::BIGINT AS units, sum(total_amount)::DECIMAL(22,2) AS revenue, count(DISTINCT customer_id) AS customers
FROM (SELECT *, {canonical_sql('category', CATEGORIES)} AS kind, {title_sql('city')} AS town FROM silver_orders)
GROUP BY CUBE (partition_date, kind, town)"""

PRODUCTS_BOUGHT_TOGETHER_SQL = COP + """, baskets AS MATERIALIZED (SELECT DISTINCT customer_id, product_id FROM silver_orders),
buyers AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS customers
  FROM baskets a JOIN baskets b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
  GROUP BY ALL HAVING count(*) >= 5)
SELECT product_a, product_b, customers,
  customers * (SELECT count(DISTINCT customer_id) FROM baskets)::DOUBLE / (a.n * b.n) AS lift
FROM pairs JOIN buyers a ON product_a = a.product_id JOIN buyers b ON product_b = b.product_id"""

UNPAID_ORDERS_SQL = silver_ctes(("customers", "products", "orders", "payments")) + """
SELECT order_id, customer_id, partition_date, total_amount FROM silver_orders o
WHERE partition_date + 2 < (SELECT max(partition_date) FROM payments_std)
  AND NOT EXISTS (FROM silver_payments p WHERE p.order_id = o.order_id AND p.partition_date <= o.partition_date + 2)"""

PURCHASE_SPELLS_SQL = COP + """SELECT customer_id, min(order_date) AS first_date, max(order_date) AS last_date,
  count(*) AS orders, sum(total_amount)::DECIMAL(22,2) AS spent
FROM (SELECT *, count(*) FILTER (new) OVER (PARTITION BY customer_id ORDER BY order_date) AS spell
  FROM (SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) > 7 AS new
    FROM silver_orders WHERE order_date IS NOT NULL))
GROUP BY customer_id, spell"""


# Orders still under way at the end of the day on which they were due.
STUCK_ORDERS_SQL = ORDERS_PER_DATE + """due AS (
  SELECT order_id, partition_date + estimated_delivery_days::INTEGER AS due_date
  FROM silver_orders WHERE estimated_delivery_days >= 0)
SELECT d.order_id, due_date, order_status
FROM due d ASOF JOIN per_date p ON d.order_id = p.order_id AND d.due_date >= p.partition_date
WHERE due_date < (SELECT max(partition_date) FROM orders_std)
  AND coalesce(order_status NOT IN ('Delivered', 'Cancelled'), true)"""

# The median of the same weekday in the eight weeks known before the forecast.
DEMAND_FORECAST_SQL = COP + f""", sold AS MATERIALIZED (
  SELECT {canonical_sql('category', CATEGORIES)} AS category, partition_date AS day, sum(quantity) AS units
  FROM silver_orders GROUP BY ALL),
days AS (SELECT g.category, g.day::DATE AS day, coalesce(units, 0)::BIGINT AS units, last
  FROM (SELECT unnest({list(CATEGORIES)}) AS category, day, last
        FROM (SELECT last, unnest(generate_series(first, last + 14, INTERVAL 1 DAY)) AS day
              FROM (SELECT min(day) AS first, max(day) AS last FROM sold))) g
  LEFT JOIN sold USING (category, day))
SELECT t.category, t.day AS forecast_date, CASE WHEN t.day <= t.last THEN t.units END AS units,
  coalesce((SELECT median(p.units) FROM days p
            WHERE p.category = t.category AND (t.day - p.day) % 7 = 0
              AND p.day <= CASE WHEN t.day > t.last THEN t.last ELSE t.last - 14 END
              AND p.day > CASE WHEN t.day > t.last THEN t.last ELSE t.last - 14 END - 56), 0)::DOUBLE AS forecast_units
FROM days t WHERE t.day > t.last - 14"""
