"""Physical plan shapes that matter at scale."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retaillake.functions.draws import date_between, h
from retaillake.operators.sampling import exact_sample
from retaillake.plans import bronze_reports as B
from retaillake.plans import silver_reports as R
from retaillake.plans.tables import Tables
from retaillake.sources.bronze import latest_batch_date, read_batch


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_batch_scan_pushes_the_file_filter(spark, sf0001):
    raw = Tables(spark, sf0001).raw("orders")
    plan = _plan(read_batch(raw, latest_batch_date(raw)))
    assert "PushedFilters: [IsNotNull(source_file), EqualTo(source_file," in plan


def test_no_python_evaluation(spark, sf0001):
    for fn in (R.customer_order_summary, R.order_copy_consistency, B.late_resent_orders, B.vocab_value_map):
        plan = _plan(fn(spark, sf0001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_projection_is_pruned_at_the_scan(spark, sf0001):
    plan = _plan(B.null_key_rows(spark, sf0001))
    assert "ReadSchema: struct<customer_id:string,source_file:string>" in plan


def test_exact_sample_ranks_within_buckets(spark):
    df = spark.range(10000).select(F.col("id").cast("string").alias("k"))
    plan = _plan(exact_sample(df, h(1, "s", F.col("k")), ["k"], 0.1))
    assert "hashpartitioning(_bucket" in plan
    # The only single-partition step orders the (at most 4,096) bucket counts.
    assert plan.count("SinglePartition") <= 1


def test_date_between_equal_ends(spark):
    d = dt.date(2024, 1, 15)
    got = spark.range(50).select(date_between(F.lit(d), F.lit(d), h(1, "d", F.col("id"))).alias("d")).collect()
    assert {r["d"] for r in got} == {d}


def test_latest_dates_fail_without_a_dated_file(spark, scratch):
    from rows import customer, write_exports

    src = write_exports(scratch, customers=[customer("c1", file="tmp.parquet")])
    with pytest.raises(Exception, match="no dated Bronze file for"):
        B.latest_partition_dates(spark, src).collect()


@pytest.mark.parametrize("report", [R.delivered_orders, R.approx_order_total_quantiles, R.daily_category_revenue,
                                    R.order_status_daily_counts])
def test_whole_orders_are_shuffled_once_and_sorted_after_it(spark, scratch, report):
    from rows import customer, order, product, write_exports

    src = write_exports(scratch, customers=[customer("c1"), customer("c2", file="2024-01-02.parquet")], products=[product("p1")],
                        orders=[order("o1"), order("o2", cid="c2"), order("o3", cid=None), order("o4", pid="gone"),
                                order("o5", cid="c2", file="2024-01-03.parquet")])
    df = report(spark, src)
    plan = _plan(df)
    # Neither customers nor products deal out the orders, and what a task has read isn't sorted.
    assert "hashpartitioning(customer_id" not in plan and "hashpartitioning(product_id" not in plan
    assert plan.count("hashpartitioning(order_id") == 1
    assert plan.rindex("Sort [order_id") < plan.index("hashpartitioning(order_id")
    if report is R.delivered_orders:
        assert {r["order_id"] for r in df.collect()} == {"o1", "o5"}


def test_a_days_promotion_does_not_shuffle_the_history(spark, scratch, monkeypatch):
    from retaillake.plans import lake as L
    from rows import customer, write_exports

    days = [f"2024-01-0{d}.parquet" for d in range(1, 5)]
    src = write_exports(scratch, customers=[customer(f"c{i}", file=f) for f in days for i in range(3)]
                        + [customer(f"{f}-{i}", file=f) for f in days for i in range(3)])
    lake = L.Lake(f"{scratch}/lake")
    L.append_bronze(Tables(spark, src).raw("customers"), lake, "customers")
    L.promote(spark, L.store_raw_of(spark, lake), lake, "customers")
    kept = []
    monkeypatch.setattr(L, "stored", lambda df, label: kept.append((label, df)) or df)
    last = dt.date(2024, 1, 4)
    L.promote(spark, L.store_raw_of(spark, lake), lake, "customers", last, last)
    seen = dict(kept)["seen-earlier"]
    assert {r[0] for r in seen.collect()} == {"c0", "c1", "c2"}
    assert "Exchange hashpartitioning" not in _plan(seen)
    silver = L.read_silver(spark, lake, "customers")
    assert {r[0] for r in silver.where(F.col("partition_date") == last).select("customer_id").collect()} == {
        f"2024-01-04.parquet-{i}" for i in range(3)}
    # Silver is written from Bronze that is stored by date, and both are compressed well.
    assert silver.count() == 15 and all(f.endswith(".zstd.parquet") for f in silver.where("partition_date < '2024-01-04'").inputFiles())
