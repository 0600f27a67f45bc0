"""Every query with a reference SQL statement returns the same rows as DuckDB."""

import os

import pytest

from compare import diff, duck
from retaillake.plans import bronze_reports as B
from retaillake.plans import bronze_reports_sql as BSQL
from retaillake.plans import demand
from retaillake.plans import sales_reports as P
from retaillake.plans import sales_reports_sql as PSQL
from retaillake.plans import silver as S
from retaillake.plans import silver_reports as R
from retaillake.plans import silver_reports_sql as RSQL
from retaillake.plans import silver_sql as SSQL

CASES = {
    "bronze_partitioned_write": (B.bronze_partitioned_write, BSQL.BRONZE_PARTITIONED_WRITE_SQL),
    "bronze_orders_typed_read": (B.bronze_orders_typed_read, BSQL.BRONZE_ORDERS_TYPED_READ_SQL),
    "latest_partition_dates": (B.latest_partition_dates, BSQL.LATEST_PARTITION_DATES_SQL),
    "newest_orders_batch": (B.newest_orders_batch, BSQL.NEWEST_ORDERS_BATCH_SQL),
    "partition_row_counts": (B.partition_row_counts, BSQL.PARTITION_ROW_COUNTS_SQL),
    "stray_file_rows": (B.stray_file_rows, BSQL.STRAY_FILE_ROWS_SQL),
    "null_key_rows": (B.null_key_rows, BSQL.NULL_KEY_ROWS_SQL),
    "duplicate_key_report": (B.duplicate_key_report, BSQL.DUPLICATE_KEY_REPORT_SQL),
    "exact_duplicate_rows": (B.exact_duplicate_rows, BSQL.EXACT_DUPLICATE_ROWS_SQL),
    "dedupe_orders_by_key": (B.dedupe_orders_by_key, BSQL.DEDUPE_ORDERS_BY_KEY_SQL),
    "customer_text_standardize": (B.customer_text_standardize, BSQL.CUSTOMER_TEXT_STANDARDIZE_SQL),
    "vocab_value_map": (B.vocab_value_map, BSQL.VOCAB_VALUE_MAP_SQL),
    "email_validation": (B.email_validation, BSQL.EMAIL_VALIDATION_SQL),
    "nonpositive_amounts": (B.nonpositive_amounts, BSQL.NONPOSITIVE_AMOUNTS_SQL),
    "selling_price_recompute": (B.selling_price_recompute, BSQL.SELLING_PRICE_RECOMPUTE_SQL),
    "order_total_recompute": (B.order_total_recompute, BSQL.ORDER_TOTAL_RECOMPUTE_SQL),
    "late_resent_orders": (B.late_resent_orders, BSQL.LATE_RESENT_ORDERS_SQL),
    "orphan_orders": (B.orphan_orders, BSQL.ORPHAN_ORDERS_SQL),
    "delivered_orders": (R.delivered_orders, RSQL.DELIVERED_ORDERS_SQL),
    "order_copy_consistency": (R.order_copy_consistency, RSQL.ORDER_COPY_CONSISTENCY_SQL),
    "payment_order_consistency": (R.payment_order_consistency, RSQL.PAYMENT_ORDER_CONSISTENCY_SQL),
    "refund_order_consistency": (R.refund_order_consistency, RSQL.REFUND_ORDER_CONSISTENCY_SQL),
    "date_order_anomalies": (R.date_order_anomalies, RSQL.DATE_ORDER_ANOMALIES_SQL),
    "orders_without_payment": (R.orders_without_payment, RSQL.ORDERS_WITHOUT_PAYMENT_SQL),
    "payments_without_order": (R.payments_without_order, RSQL.PAYMENTS_WITHOUT_ORDER_SQL),
    "repeat_payments_per_order": (R.repeat_payments_per_order, RSQL.REPEAT_PAYMENTS_PER_ORDER_SQL),
    "sku_collisions": (R.sku_collisions, RSQL.SKU_COLLISIONS_SQL),
    "transaction_id_collisions": (R.transaction_id_collisions, RSQL.TRANSACTION_ID_COLLISIONS_SQL),
    "shared_emails": (R.shared_emails, RSQL.SHARED_EMAILS_SQL),
    "payment_status_counts": (R.payment_status_counts, RSQL.PAYMENT_STATUS_COUNTS_SQL),
    "order_status_daily_counts": (R.order_status_daily_counts, RSQL.ORDER_STATUS_DAILY_COUNTS_SQL),
    "daily_return_rate": (R.daily_return_rate, RSQL.DAILY_RETURN_RATE_SQL),
    "customer_order_summary": (R.customer_order_summary, RSQL.CUSTOMER_ORDER_SUMMARY_SQL),
    "top_customers_by_orders": (R.top_customers_by_orders, RSQL.TOP_CUSTOMERS_BY_ORDERS_SQL),
    "daily_category_revenue": (R.daily_category_revenue, RSQL.DAILY_CATEGORY_REVENUE_SQL),
    "refund_totals_by_reason": (R.refund_totals_by_reason, RSQL.REFUND_TOTALS_BY_REASON_SQL),
    "customer_repeat_purchase_rate": (R.customer_repeat_purchase_rate, RSQL.CUSTOMER_REPEAT_PURCHASE_RATE_SQL),
    "category_demand_forecast": (demand.category_demand_forecast, PSQL.DEMAND_FORECAST_SQL),
    "order_price_as_of": (P.order_price_as_of, PSQL.ORDER_PRICE_AS_OF_SQL),
    "sales_cube": (P.sales_cube, PSQL.SALES_CUBE_SQL),
    "products_bought_together": (P.products_bought_together, PSQL.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "order_settlement": (R.order_settlement, RSQL.ORDER_SETTLEMENT_SQL),
    "product_stock_runout": (R.product_stock_runout, RSQL.PRODUCT_STOCK_RUNOUT_SQL),
    "order_status_history": (S.order_status_history, SSQL.ORDER_STATUS_HISTORY_SQL),
    "silver_customers_clean": (S.silver_customers_clean, SSQL.SILVER_CUSTOMERS_SQL),
    "silver_products_clean": (S.silver_products_clean, SSQL.SILVER_PRODUCTS_SQL),
    "silver_orders_clean": (S.silver_orders_clean, SSQL.SILVER_ORDERS_SQL),
    "silver_payments_clean": (S.silver_payments_clean, SSQL.SILVER_PAYMENTS_SQL),
    "silver_returns_clean": (S.silver_returns_clean, SSQL.SILVER_RETURNS_SQL),
    "silver_history_rebuild": (S.silver_history_rebuild, SSQL.SILVER_HISTORY_REBUILD_SQL),
    "cleaning_audit": (S.cleaning_audit, SSQL.CLEANING_AUDIT_SQL),
    "rejected_rows_quarantine": (S.rejected_rows_quarantine, SSQL.REJECTED_ROWS_QUARANTINE_SQL),
    "orders_current_state_merge": (S.orders_current_state, SSQL.ORDERS_CURRENT_STATE_MERGE_SQL),
}


@pytest.fixture(scope="module")
def duck_sf0001(sf0001):
    return duck(sf0001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf0001, duck_sf0001, name):
    fn, sql = CASES[name]
    got = fn(spark, sf0001).collect()
    want = duck_sf0001.execute(sql).fetchall()
    assert not diff(got, want), diff(got, want)


ODD_CASES = ["silver_orders_clean", "cleaning_audit", "rejected_rows_quarantine", "late_resent_orders",
             "duplicate_key_report", "vocab_value_map", "customer_text_standardize", "refund_order_consistency"]


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    odd = os.path.join(data_dir, "odd")
    fn, sql = CASES[name]
    got = fn(spark, odd).collect()
    want = duck(odd).execute(sql).fetchall()
    assert not diff(got, want), diff(got, want)


def test_reports_read_a_stored_lake(spark, sf0001, tmp_path_factory):
    """Reports over a promoted lake equal the same reports computed from the raw exports."""
    import tempfile

    from retaillake.plans.lake import Lake, append_bronze, rebuild_history
    from retaillake.plans.tables import LakeTables, Tables
    from retaillake.schemas import DATASETS

    lake = Lake(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    t = Tables(spark, sf0001)
    for n in DATASETS:
        append_bronze(t.raw(n), lake, n)
    rebuild_history(spark, t.raw_of, lake)
    stored = LakeTables(spark, lake)
    for name in ("customer_order_summary", "order_copy_consistency", "refund_order_consistency",
                 "daily_return_rate", "orphan_orders", "late_resent_orders", "cleaning_audit"):
        fn = CASES[name][0]
        assert not diff(fn(spark, stored).collect(), fn(spark, sf0001).collect()), name
