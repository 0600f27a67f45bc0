"""Queries whose rows are not fixed: checked against exact answers and their stated bounds."""

import os

from pyspark.sql import functions as F

from retaillake.operators.sampling import exact_size
from retaillake.plans import bronze_reports as B
from retaillake.plans import silver_reports as R
from retaillake.plans.tables import Tables


def test_distinct_customer_estimates_within_bound(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    est = {r["partition_date"]: r["estimated_customers"] for r in B.approx_distinct_customers_per_day(spark, src).collect()}
    exact = {r["partition_date"]: r["n"] for r in Tables(spark, src).dated("orders")
             .groupBy("partition_date").agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n + 2, (d, est[d], n)


def test_order_total_quantiles_within_rank_error(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    got = {r["category"]: r for r in R.approx_order_total_quantiles(spark, src).collect()}
    orders = R.Tables(spark, src).silver("orders").withColumn("category", R.category_of())
    totals: dict = {}
    for r in orders.select("category", F.col("total_amount").cast("double").alias("t")).collect():
        totals.setdefault(r["category"], []).append(r["t"])
    assert set(got) == set(totals)
    for cat, values in totals.items():
        n = len(values)
        assert got[cat]["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[cat][col]
            assert v in values
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n, (cat, col)


def test_returns_sample_on_delivered_orders(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    pop = R.delivered_orders(spark, src)
    n = pop.count()
    five = R.returns_exact_sample(spark, src, 0.05, seed=9)
    two = R.returns_exact_sample(spark, src, 0.02, seed=9)
    five_rows = five.collect()
    assert len(five_rows) == exact_size(0.05, n)
    assert {r["order_id"] for r in two.collect()} <= {r["order_id"] for r in five_rows}
    members = {tuple(r) for r in pop.collect()}
    assert all(tuple(r) in members for r in five_rows)
