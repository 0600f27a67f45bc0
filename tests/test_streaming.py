"""Streaming jobs over landing folders of small made-up daily files."""

import datetime as dt
import os
import time

from retaillake.plans.lake import Lake, promote, read_silver
from retaillake.plans.tables import Tables
from retaillake.streaming import bronze_stream as S
from rows import customer, order, payment, product, write_daily_file, write_exports


def _land(folder, name, files, base):
    for i, (fname, rows) in enumerate(files):
        write_daily_file(folder, name, fname, rows)
        os.utime(os.path.join(folder, fname), (base + i, base + i))


def test_payment_streams_survive_restart(spark, scratch):
    land = scratch + "/landing"
    base = time.time() - 10000
    t0 = dt.datetime(2024, 1, 1, 8)
    wave1 = [("2024-01-01.parquet", [payment("a", created=t0), payment("a", created=t0 + dt.timedelta(hours=1)),
                                     payment(None), payment("b", amount=float("nan"))]),
             ("tmp.parquet", [payment("z")])]
    wave2 = [("2024-01-02.parquet", [payment("a", created=t0 - dt.timedelta(hours=5), amount=7.0),
                                     payment("c", amount=-2.0), payment("d")])]
    _land(land, "payments", wave1, base)
    S.run_payments_dedupe(spark, land, scratch + "/dedupe", scratch + "/ck1")
    S.run_rejected_payments(spark, land, scratch + "/alerts", scratch + "/ck2")
    _land(land, "payments", wave2, base + 100)
    S.run_payments_dedupe(spark, land, scratch + "/dedupe", scratch + "/ck1")
    S.run_rejected_payments(spark, land, scratch + "/alerts", scratch + "/ck2")
    S.run_rejected_payments(spark, land, scratch + "/alerts", scratch + "/ck2")
    best = {r["payment_id"]: r for r in S.read_payments_dedupe(spark, scratch + "/dedupe").collect()}
    assert set(best) == {"a", "b", "c", "d"}
    assert float(best["a"]["amount"]) == 7.0 and best["a"]["partition_date"] == dt.date(2024, 1, 2)
    assert best["b"]["amount"] is None
    alerts = sorted((r["payment_id"] or "", tuple(r["reasons"])) for r in
                    spark.read.schema(S.ALERT_SCHEMA).parquet(scratch + "/alerts").collect())
    assert alerts == [("", ("null_key",)), ("b", ("bad_amount",)), ("c", ("bad_amount",))]


def test_row_counts_count_late_files(spark, scratch):
    base = time.time() - 10000
    lands = {n: f"{scratch}/landing/{n}" for n in ("customers", "payments")}
    _land(lands["customers"], "customers", [("2024-01-02.parquet", [customer("c1"), customer("c1")])], base)
    _land(lands["payments"], "payments", [("2024-01-01.parquet", [payment("p")])], base)
    S.run_row_counts(spark, lands, scratch + "/counts", scratch + "/ck")
    _land(lands["customers"], "customers", [("2024-01-01.parquet", [customer("c0")]), ("junk.parquet", [customer("x")])],
          base + 50)
    S.run_row_counts(spark, lands, scratch + "/counts", scratch + "/ck")
    got = sorted(tuple(r) for r in S.read_row_counts(spark, scratch + "/counts").collect())
    assert got == [("customers", dt.date(2024, 1, 1), 1), ("customers", dt.date(2024, 1, 2), 2),
                   ("payments", dt.date(2024, 1, 1), 1)]


def test_orders_stream_matches_batch_promotion(spark, scratch):
    d1, d2, d3 = "2024-01-01.parquet", "2024-01-02.parquet", "2024-01-03.parquet"
    customers = [customer("c1", file=d1), customer("c2", file=d2)]
    products = [product("p1", file=d1)]
    orders = {d1: [order("o1", "c1", "p1", file=d1), order("o2", "c2", "p1", file=d1)],
              d2: [order("o2", "c2", "p1", file=d2), order("o3", "c1", "p1", file=d2, qty=0)],
              d3: [order("o1", "c1", "p1", file=d3, status="Shipped"), order("o3", "c1", "p1", file=d3)]}
    src = write_exports(scratch + "/src", customers=customers, products=products,
                        orders=[r for rows in orders.values() for r in rows])
    t = Tables(spark, src)
    lake = Lake(scratch + "/lake")
    for name in ("customers", "products"):
        promote(spark, t.raw_of, lake, name)
    root = scratch + "/landing"
    land = root + "/orders"
    base = time.time() - 10000
    # The newest file lands first and the oldest one last; o1 and o2 then move to their first dates.
    _land(land, "orders", [(d3, orders[d3]), ("tmp.parquet", orders[d1])], base)
    S.run_promotion(spark, root, lake, scratch + "/ck", ("orders",))
    assert {r[-1] for r in read_silver(spark, lake, "orders").collect()} == {dt.date(2024, 1, 3)}
    _land(land, "orders", [(d2, orders[d2]), (d1, orders[d1])], base + 10)
    S.run_promotion(spark, root, lake, scratch + "/ck", ("orders",))
    got = sorted(map(tuple, read_silver(spark, lake, "orders").collect()))
    want = sorted(map(tuple, t.silver("orders").collect()))
    assert got == want
    assert sorted((r[0], r[-1]) for r in got) == [("o1", dt.date(2024, 1, 1)), ("o2", dt.date(2024, 1, 2)),
                                                  ("o3", dt.date(2024, 1, 3))]
