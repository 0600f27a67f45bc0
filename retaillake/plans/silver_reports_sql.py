"""Reference SQL (DuckDB dialect) for the Silver reports, over the raw views."""

from __future__ import annotations

from retaillake.plans.silver_sql import canonical_sql, silver_ctes, title_sql
from retaillake.schemas import BRANDS, CATEGORIES

ALL = silver_ctes()
COP = silver_ctes(("customers", "products", "orders"))

DELIVERED_ORDERS_SQL = COP + (
    "SELECT order_id, partition_date, customer_id, product_id, total_amount FROM silver_orders "
    "WHERE order_status = 'Delivered'")

ORDER_COPY_CONSISTENCY_SQL = COP + f"""SELECT order_id, mismatched FROM (
  SELECT o.order_id, list_filter([
    CASE WHEN {title_sql('o.customer_name')} IS DISTINCT FROM c.customer_name THEN 'customer_name' END,
    CASE WHEN {title_sql('o.city')} IS DISTINCT FROM c.city THEN 'city' END,
    CASE WHEN {title_sql('o.state')} IS DISTINCT FROM c.state THEN 'state' END,
    CASE WHEN o.product_name IS DISTINCT FROM p.product_name THEN 'product_name' END,
    CASE WHEN {canonical_sql('o.category', CATEGORIES)} IS DISTINCT FROM p.category THEN 'category' END,
    CASE WHEN {canonical_sql('o.brand', BRANDS)} IS DISTINCT FROM p.brand THEN 'brand' END], lambda x: x IS NOT NULL) AS mismatched
  FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id
  JOIN silver_products p ON o.product_id = p.product_id) WHERE len(mismatched) > 0"""

PAYMENT_ORDER_CONSISTENCY_SQL = ALL + """SELECT payment_id, order_id, mismatched FROM (
  SELECT p.payment_id, p.order_id, list_filter([
    CASE WHEN p.amount IS DISTINCT FROM o.total_amount THEN 'amount' END,
    CASE WHEN p.payment_date IS DISTINCT FROM o.order_date THEN 'payment_date' END,
    CASE WHEN p.customer_id IS DISTINCT FROM o.customer_id THEN 'customer_id' END], lambda x: x IS NOT NULL) AS mismatched
  FROM silver_payments p JOIN silver_orders o ON p.order_id = o.order_id) WHERE len(mismatched) > 0"""

REFUND_ORDER_CONSISTENCY_SQL = ALL + """SELECT return_id, order_id, failed FROM (
  SELECT r.return_id, r.order_id, CASE WHEN o.order_id IS NULL THEN ['no_order'] ELSE list_filter([
    CASE WHEN o.order_status IS DISTINCT FROM 'Delivered' THEN 'not_delivered' END,
    CASE WHEN r.refund_amount IS DISTINCT FROM o.total_amount THEN 'refund_amount' END,
    CASE WHEN r.customer_id IS DISTINCT FROM o.customer_id THEN 'customer_id' END,
    CASE WHEN r.product_id IS DISTINCT FROM o.product_id THEN 'product_id' END], lambda x: x IS NOT NULL) END AS failed
  FROM silver_returns r LEFT JOIN silver_orders o ON r.order_id = o.order_id) WHERE len(failed) > 0"""

DATE_ORDER_ANOMALIES_SQL = ALL + """
SELECT 'return_before_order' AS kind, r.return_id AS record_key, r.return_date AS earlier_date, o.order_date AS later_date
FROM silver_returns r JOIN silver_orders o ON r.order_id = o.order_id WHERE r.return_date < o.order_date
UNION ALL
SELECT 'order_before_signup', o.order_id, o.order_date, c.signup_date
FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id WHERE o.order_date < c.signup_date
UNION ALL
SELECT 'order_before_launch', o.order_id, o.order_date, p.launch_date
FROM silver_orders o JOIN silver_products p ON o.product_id = p.product_id WHERE o.order_date < p.launch_date"""

ORDERS_WITHOUT_PAYMENT_SQL = ALL + """SELECT order_id, partition_date, order_status, total_amount FROM silver_orders o
WHERE NOT EXISTS (SELECT 1 FROM silver_payments p WHERE p.order_id = o.order_id)"""

PAYMENTS_WITHOUT_ORDER_SQL = ALL + """SELECT payment_id, order_id, partition_date, amount FROM silver_payments p
WHERE p.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id = p.order_id)"""

REPEAT_PAYMENTS_PER_ORDER_SQL = silver_ctes(("payments",)) + """SELECT order_id, count(*) AS payments,
  list_sort(list(payment_id)) AS payment_ids, CAST(sum(amount) AS DECIMAL(12,2)) AS total_paid,
  min(partition_date) AS first_payment_date, max(partition_date) AS last_payment_date
FROM silver_payments WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2"""

SKU_COLLISIONS_SQL = silver_ctes(("products",)) + """SELECT sku, count(*) AS products, list_sort(list(product_id)) AS product_ids
FROM silver_products WHERE sku IS NOT NULL GROUP BY sku HAVING count(*) >= 2"""

TRANSACTION_ID_COLLISIONS_SQL = silver_ctes(("payments",)) + """SELECT transaction_id, count(*) AS payments,
  list_sort(list(payment_id)) AS payment_ids
FROM silver_payments WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) >= 2"""

SHARED_EMAILS_SQL = silver_ctes(("customers",)) + """SELECT email, count(*) AS customers, list_sort(list(customer_id)) AS customer_ids
FROM silver_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) >= 2"""

PAYMENT_STATUS_COUNTS_SQL = silver_ctes(("payments",)) + """SELECT payment_status, count(*) AS payments,
  count(*) / sum(count(*)) OVER () AS share FROM silver_payments GROUP BY payment_status"""

ORDER_STATUS_DAILY_COUNTS_SQL = COP + """SELECT partition_date, order_status, count(*) AS orders
FROM silver_orders GROUP BY ALL"""

DAILY_RETURN_RATE_SQL = ALL + """SELECT partition_date, count(*) AS delivered_orders,
  count(*) FILTER (WHERE order_id IN (SELECT order_id FROM silver_returns WHERE order_id IS NOT NULL)) AS returned_orders,
  returned_orders / delivered_orders AS return_rate
FROM silver_orders WHERE order_status = 'Delivered' GROUP BY partition_date"""

CUSTOMER_ORDER_SUMMARY_SQL = ALL + """SELECT c.customer_id, coalesce(o.orders, 0) AS orders,
  coalesce(o.spent, 0)::DECIMAL(22,2) AS spent, coalesce(r.returns, 0) AS returns,
  coalesce(r.refunded, 0)::DECIMAL(22,2) AS refunded, o.first_order_date, o.last_order_date
FROM silver_customers c
LEFT JOIN (SELECT customer_id, count(*) AS orders, sum(total_amount) AS spent, min(order_date) AS first_order_date,
                  max(order_date) AS last_order_date FROM silver_orders GROUP BY customer_id) o USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS returns, sum(refund_amount) AS refunded FROM silver_returns
           GROUP BY customer_id) r USING (customer_id)"""

TOP_CUSTOMERS_BY_ORDERS_SQL = COP + """SELECT CAST(row_number() OVER (ORDER BY orders DESC, customer_id) AS INTEGER) AS rank,
  customer_id, customer_name, orders, orders / (SELECT count(*) FROM silver_orders) AS share
FROM (SELECT o.customer_id, c.customer_name, count(*) AS orders FROM silver_orders o
      LEFT JOIN silver_customers c USING (customer_id) GROUP BY ALL)
ORDER BY orders DESC, customer_id LIMIT 10"""

DAILY_CATEGORY_REVENUE_SQL = COP + f"""SELECT partition_date, {canonical_sql('category', CATEGORIES)} AS category,
  count(*) AS orders, sum(quantity)::BIGINT AS units, sum(total_amount)::DECIMAL(22,2) AS revenue
FROM silver_orders GROUP BY ALL"""

REFUND_TOTALS_BY_REASON_SQL = silver_ctes(("returns",)) + """SELECT return_reason, refund_status, count(*) AS returns,
  sum(refund_amount)::DECIMAL(22,2) AS refunded FROM silver_returns GROUP BY ALL"""

CUSTOMER_REPEAT_PURCHASE_RATE_SQL = COP + """SELECT date_trunc('month', signup_date)::DATE AS signup_month,
  count(*) AS customers, count(*) FILTER (orders >= 2) AS repeat_customers,
  count(*) FILTER (orders >= 2) / count(*) AS repeat_rate
FROM silver_customers LEFT JOIN (SELECT customer_id, count(*) AS orders FROM silver_orders GROUP BY 1) USING (customer_id)
GROUP BY 1"""

ORDER_SETTLEMENT_SQL = ALL + """SELECT order_id, total_amount, coalesce(paid, 0)::DECIMAL(22,2) AS paid,
  coalesce(refunded, 0)::DECIMAL(22,2) AS refunded, (coalesce(paid, 0) - coalesce(refunded, 0))::DECIMAL(22,2) AS kept,
  (total_amount - coalesce(paid, 0))::DECIMAL(22,2) AS open_amount
FROM silver_orders
LEFT JOIN (SELECT order_id, sum(amount) AS paid FROM silver_payments WHERE payment_status = 'Success' GROUP BY 1)
  USING (order_id)
LEFT JOIN (SELECT order_id, sum(refund_amount) AS refunded FROM silver_returns GROUP BY 1) USING (order_id)"""

PRODUCT_STOCK_RUNOUT_SQL = COP + """, taking AS (
  SELECT product_id, partition_date, quantity FROM silver_orders WHERE order_status IS DISTINCT FROM 'Cancelled')
SELECT product_id, stock_quantity,
  (SELECT coalesce(sum(quantity), 0) FROM taking t WHERE t.product_id = p.product_id)::BIGINT AS units_ordered,
  (SELECT min(d.partition_date) FROM taking d WHERE d.product_id = p.product_id
   AND (SELECT sum(quantity) FROM taking t WHERE t.product_id = p.product_id
        AND t.partition_date <= d.partition_date) > p.stock_quantity) AS runout_date
FROM silver_products p"""
