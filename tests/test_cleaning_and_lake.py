"""Cleaning rules and lake jobs on small made-up batches, including dirty rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retaillake.plans import cleaning
from retaillake.plans.lake import (
    Lake, append_bronze, bronze_partition_counts, promote, read_manifest, read_silver, rebuild_history,
    repromote_from, resume_rebuild,
)
from retaillake.plans.landing import landed_rows, load_landing
from retaillake.plans.tables import Tables
from retaillake.sources.bronze import latest_batch_date, read_daily_files, read_raw
from rows import T0, customer, order, payment, product, write_daily_file, write_exports

D1, D2 = "2024-01-01.parquet", "2024-01-02.parquet"


def _silver(spark, src, name):
    return {r[0]: r for r in Tables(spark, src).silver(name).collect()}


def test_later_valid_copy_wins_over_earlier_invalid(spark, scratch):
    src = write_exports(scratch, customers=[
        customer("c1", email="bad-address", created=T0),
        customer("c1", email=" Good@Example.com ", created=T0 + dt.timedelta(hours=1)),
        customer(None), customer("c2", file="tmp.parquet"),
    ])
    got = _silver(spark, src, "customers")
    assert set(got) == {"c1"}
    assert got["c1"]["email"] == "good@example.com"


def test_earliest_date_with_a_valid_row_wins(spark, scratch):
    src = write_exports(scratch, customers=[
        customer("c1", file=D2, created=T0 - dt.timedelta(days=1)),
        customer("c1", file=D1, name="  FIRST  one", created=T0 + dt.timedelta(days=3)),
    ])
    got = _silver(spark, src, "customers")
    assert got["c1"]["customer_name"] == "First One"
    assert got["c1"]["partition_date"] == dt.date(2024, 1, 1)


def test_orders_need_parents_at_or_before_their_date(spark, scratch):
    src = write_exports(
        scratch,
        customers=[customer("c1", file=D1), customer("c2", file=D2), customer("c3", file=D1, email="nope")],
        products=[product("p1", file=D1), product("p1", file=D1), product("p0", file=D1, cost=float("nan"))],
        orders=[order("o1", "c1", "p1", file=D2), order("o2", "c2", "p1", file=D1),
                order("o3", "c3", "p1", file=D1), order("o4", None, "p1", file=D1),
                order("o5", "c1", "p0", file=D1), order("o6", "missing", "p1", file=D1),
                order("o7", "c1", "p1", file=D1, qty=0), order("o8", "c1", "p1", file=D1, total=float("inf"))],
    )
    got = _silver(spark, src, "orders")
    assert set(got) == {"o1"}
    reasons = {r["record_key"]: r["reasons"] for r in
               cleaning.rejected(Tables(spark, src).flagged("orders"), "orders").collect()}
    assert reasons == {"o2": ["unknown_customer"], "o3": ["unknown_customer"], "o4": ["unknown_customer"],
                       "o5": ["unknown_product"], "o6": ["unknown_customer"], "o7": ["bad_quantity"],
                       "o8": ["bad_total_amount"]}


def test_audit_law_holds(spark, scratch):
    from rows import payment

    src = write_exports(scratch, payments=[
        payment("a", file=D1), payment("a", file=D1), payment("a", file=D2), payment(None, file=D1),
        payment("b", amount=-1.0, file=D1), payment("b", amount=3.0, file=D2)])
    audit = {r["partition_date"]: r.asDict() for r in
             cleaning.audit_counts(Tables(spark, src).flagged("payments"), "payments").collect()}
    d1, d2 = audit[dt.date(2024, 1, 1)], audit[dt.date(2024, 1, 2)]
    assert (d1["rows_before"], d1["null_key"], d1["invalid"], d1["duplicate"], d1["seen_earlier"], d1["rows_after"]) \
        == (4, 1, 1, 1, 0, 1)
    assert (d2["rows_before"], d2["null_key"], d2["invalid"], d2["duplicate"], d2["seen_earlier"], d2["rows_after"]) \
        == (2, 0, 0, 0, 1, 1)


def test_promotion_reruns_and_empties(spark, scratch):
    src = write_exports(scratch + "/a", customers=[customer("c1", file=D1), customer("c1", file=D2),
                                                   customer("c2", file=D2)])
    lake = Lake(scratch + "/lake")
    t = Tables(spark, src)
    promote(spark, t.raw_of, lake, "customers", start=dt.date(2024, 1, 1), end=dt.date(2024, 1, 1))
    promote(spark, t.raw_of, lake, "customers", start=dt.date(2024, 1, 2), end=dt.date(2024, 1, 2))
    first = sorted(map(tuple, read_silver(spark, lake, "customers").collect()))
    assert [(r[0], r[-1]) for r in first] == [("c1", dt.date(2024, 1, 1)), ("c2", dt.date(2024, 1, 2))]
    promote(spark, t.raw_of, lake, "customers", start=dt.date(2024, 1, 2), end=dt.date(2024, 1, 2))
    assert sorted(map(tuple, read_silver(spark, lake, "customers").collect())) == first
    # Day 2 arrives again with every row invalid: its partition becomes empty.
    src2 = write_exports(scratch + "/b", customers=[customer("c1", file=D1), customer("c2", file=D2, email="x")])
    promote(spark, Tables(spark, src2).raw_of, lake, "customers", start=dt.date(2024, 1, 2), end=dt.date(2024, 1, 2))
    after = read_silver(spark, lake, "customers").collect()
    assert [(r[0], r[-1]) for r in after] == [("c1", dt.date(2024, 1, 1))]


def _full_tables(scratch):
    return write_exports(
        scratch,
        customers=[customer("c1", file=D1), customer("c2", file=D2), customer("c3", file="2024-01-03.parquet")],
        products=[product("p1", file=D1)],
        orders=[order("o1", "c1", "p1", file=D1), order("o2", "c2", "p1", file=D2),
                order("o3", "c3", "p1", file="2024-01-03.parquet"), order("o2", "c2", "p1", file="2024-01-03.parquet")],
    )


def _silver_counts(spark, lake):
    return sorted((r["dataset"], r["partition_date"], r["silver_rows"]) for r in read_manifest(spark, lake).collect())


def test_rebuild_resume_and_backfill_agree(spark, scratch):
    src = _full_tables(scratch + "/src")
    t = Tables(spark, src)
    full = Lake(scratch + "/full")
    rebuild_history(spark, t.raw_of, full)
    want = _silver_counts(spark, full)
    assert ("orders", dt.date(2024, 1, 3), 1) in want
    for name in ("customers", "products", "orders"):
        assert sorted(map(tuple, read_silver(spark, full, name).collect())) == \
            sorted(map(tuple, t.silver(name).collect()))

    stopped = Lake(scratch + "/stopped")
    for name in ("customers", "products", "orders", "payments", "returns"):
        promote(spark, t.raw_of, stopped, name, end=dt.date(2024, 1, 1))
    stale = t.silver("orders").where(F.col("partition_date") == dt.date(2024, 1, 3)).drop("partition_date")
    stale.unionByName(stale).write.mode("append").parquet(f"{stopped.silver('orders')}/partition_date=2024-01-02")
    resume_rebuild(spark, t.raw_of, stopped)
    assert _silver_counts(spark, stopped) == want

    back = Lake(scratch + "/back")
    withheld = lambda n: t.raw(n).where(F.col("source_file") != D2)
    rebuild_history(spark, withheld, back)
    before = sorted(map(tuple, read_silver(spark, back, "customers").where("partition_date < '2024-01-02'").collect()))
    repromote_from(spark, t.raw_of, back, dt.date(2024, 1, 2))
    assert _silver_counts(spark, back) == want
    assert before == sorted(map(tuple, read_silver(spark, back, "customers")
                                .where("partition_date < '2024-01-02'").collect()))


def test_bronze_append_doubles_and_latest_ignores_stray(spark, scratch):
    src = write_exports(scratch + "/src", customers=[customer("c1", file=D1), customer("c2", file=D1),
                                                     customer("c3", file=D1), customer("c4", file="tmp.parquet")])
    lake = Lake(scratch + "/lake")
    raw = read_raw(spark, src, "customers")
    append_bronze(raw, lake, "customers")
    assert [r["rows"] for r in bronze_partition_counts(spark, lake, ["customers"]).collect()] == [3]
    append_bronze(raw, lake, "customers")
    assert [r["rows"] for r in bronze_partition_counts(spark, lake, ["customers"]).collect()] == [6]
    assert latest_batch_date(raw) == dt.date(2024, 1, 1)
    with pytest.raises(FileNotFoundError):
        latest_batch_date(raw.where(F.col("source_file") == "tmp.parquet"))
    with pytest.raises(FileNotFoundError):
        read_raw(spark, scratch + "/nowhere", "customers")


def test_daily_files_with_nanosecond_timestamps(spark, scratch):
    import pandas as pd

    folder = scratch + "/landing/customers"
    write_daily_file(folder, "customers", "2024-01-29.parquet", [customer("c1")])
    frame = pd.DataFrame([customer("c2")]).drop(columns=["source_file"])
    frame["created_at"] = pd.to_datetime(["2024-01-30 10:00:00.123456789"])
    frame.to_parquet(folder + "/2024-01-30.parquet")
    write_daily_file(folder, "customers", "tmp.parquet", [customer("c3")])
    rows = {r["customer_id"]: r for r in read_daily_files(spark, folder, "customers").collect()}
    assert rows["c2"]["created_at"] == dt.datetime(2024, 1, 30, 10, 0, 0, 123456)
    assert rows["c3"]["source_file"] == "tmp.parquet"
    assert latest_batch_date(read_daily_files(spark, folder, "customers")) == dt.date(2024, 1, 30)
    lake = Lake(scratch + "/lake")
    load_landing(spark, scratch + "/landing", lake, ["customers"])
    assert sorted((r["partition_date"], r["rows"]) for r in bronze_partition_counts(spark, lake, ["customers"]).collect()) \
        == [(dt.date(2024, 1, 29), 1), (dt.date(2024, 1, 30), 1)]
    with pytest.raises(FileNotFoundError):
        read_daily_files(spark, scratch + "/missing", "customers")


def test_current_state_merge_day_by_day(spark, scratch):
    from retaillake.plans.silver import current_orders, merge_orders_day

    d = ["2024-01-0%d.parquet" % i for i in (1, 2, 3, 4)]
    src = write_exports(
        scratch + "/src", customers=[customer("c1", file=d[0])], products=[product("p1", file=d[0])],
        orders=[order("o1", "c1", "p1", file=d[0], status="Placed"), order("o2", "c1", "p1", file=d[0]),
                order("o1", "c1", "p1", file=d[1], status="shipped"),
                order("o1", "c1", "p1", file=d[2], qty=0, status="Cancelled"),
                order("o3", "c1", "p1", file=d[3]), order("o2", "c1", "p1", file=d[3], status="Delivered ")])
    flagged = Tables(spark, src).flagged("orders")
    store = scratch + "/current"
    for i in (1, 2, 3, 4):
        merged = merge_orders_day(spark, flagged, store, dt.date(2024, 1, i)).collect()
    merged_again = merge_orders_day(spark, flagged, store, dt.date(2024, 1, 4)).collect()
    want = sorted(map(tuple, current_orders(flagged).collect()))
    assert sorted(map(tuple, merged)) == want
    assert sorted(map(tuple, merged_again)) == want
    state = {r["order_id"]: r for r in merged}
    assert state["o1"]["order_status"] == "Shipped" and state["o1"]["first_batch_date"] == dt.date(2024, 1, 1)
    assert state["o2"]["partition_date"] == dt.date(2024, 1, 4) and state["o2"]["first_batch_date"] == dt.date(2024, 1, 1)


def test_manifest_records_the_audit(spark, scratch):
    from retaillake.plans.lake import read_audit, read_quarantine
    from rows import payment

    src = write_exports(scratch + "/src", payments=[
        payment("a", file=D1), payment("a", file=D1), payment("a", file=D2), payment(None, file=D1),
        payment("b", amount=-1.0, file=D1), payment("b", amount=3.0, file=D2)])
    lake = Lake(scratch + "/lake")
    t = Tables(spark, src)
    promote(spark, t.raw_of, lake, "payments")
    got = sorted(tuple(r) for r in read_audit(spark, lake, ["payments"]).collect())
    # Date, rows, null keys, invalid, copies, seen earlier, kept.
    assert got == [("payments", dt.date(2024, 1, 1), 4, 1, 1, 1, 0, 1), ("payments", dt.date(2024, 1, 2), 2, 0, 0, 0, 1, 1)]
    counted = cleaning.audit_counts(t.flagged("payments"), "payments").collect()
    assert sorted(("payments", *r) for r in counted) == got
    rejected = read_quarantine(spark, lake).collect()
    assert sorted((r["record_key"] or "", r["partition_date"], r["reasons"]) for r in rejected) == [
        ("", dt.date(2024, 1, 1), ["null_key"]), ("b", dt.date(2024, 1, 1), ["bad_amount"])]
    # The day comes again without faults: its quarantine is empty.
    clean = write_exports(scratch + "/clean", payments=[payment("a", file=D1), payment("b", file=D1)])
    promote(spark, Tables(spark, clean).raw_of, lake, "payments")
    assert read_quarantine(spark, lake).count() == 0


def test_daily_job_over_the_bronze_store_prunes_partitions(spark, scratch):
    from retaillake.plans.lake import promote_newest, store_raw_of
    from retaillake.plans.tables import LakeTables

    src = _full_tables(scratch + "/src")
    t = Tables(spark, src)
    lake = Lake(scratch + "/lake")
    for n in ("customers", "products", "orders", "payments", "returns"):
        append_bronze(t.raw(n), lake, n)
    raw_of = store_raw_of(spark, lake)
    for n in ("customers", "products", "orders"):
        promote(spark, raw_of, lake, n, end=dt.date(2024, 1, 2))
    plan = LakeTables(spark, lake).dated("orders").where(F.col("partition_date") == dt.date(2024, 1, 3))
    assert "PartitionFilters: [isnotnull(partition_date" in plan._jdf.queryExecution().executedPlan().toString()
    # The stored store has no payments or returns rows: promote the three that have dates.
    for n in ("customers", "products", "orders"):
        promote(spark, raw_of, lake, n, start=dt.date(2024, 1, 3), end=dt.date(2024, 1, 3))
    got = sorted(map(tuple, read_silver(spark, lake, "orders").collect()))
    assert got == sorted(map(tuple, t.silver("orders").collect()))
    with pytest.raises(FileNotFoundError):
        promote_newest(spark, raw_of, lake)


def test_command_line_daily_job(spark, scratch):
    from retaillake.__main__ import main

    src = _full_tables(scratch + "/src")
    lake = scratch + "/lake"
    main(["rebuild", "--lake", lake, "--exports", src])
    main(["backfill", "--lake", lake, "--exports", src, "--date", "2024-01-02"])
    got = sorted((r["dataset"], r["partition_date"], r["silver_rows"]) for r in read_manifest(spark, Lake(lake)).collect())
    assert ("orders", dt.date(2024, 1, 3), 1) in got


def test_empty_landing_folder_is_an_error(spark, scratch):
    import os

    os.makedirs(scratch + "/empty")
    with pytest.raises(FileNotFoundError):
        read_daily_files(spark, scratch + "/empty", "orders")


@pytest.mark.parametrize("name", ["customers", "products", "orders", "payments", "returns"])
def test_cleaning_twice_equals_once(spark, sf0001, name):
    from retaillake.functions.batch import file_name_of
    from retaillake.schemas import BRONZE_SCHEMAS

    t = Tables(spark, sf0001)
    once = t.silver(name)
    parents = {"customers": t.key_dates("customers"), "products": t.key_dates("products")} if name == "orders" else {}
    as_raw = once.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in BRONZE_SCHEMAS[name].fields],
                         file_name_of(F.col("partition_date")).alias("source_file"))
    twice = cleaning.clean(as_raw.withColumn("partition_date", F.to_date(F.substring("source_file", 1, 10))), name,
                           **parents)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_silver_laws_on_sf001(spark, data_dir):
    import os

    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    orders = t.silver("orders").select("order_id", "customer_id", "product_id", "partition_date")
    c = t.silver("customers").select("customer_id", F.col("partition_date").alias("c_date"))
    p = t.silver("products").select("product_id", F.col("partition_date").alias("p_date"))
    joined = orders.join(c, "customer_id", "left").join(p, "product_id", "left")
    bad = joined.where(F.col("c_date").isNull() | F.col("p_date").isNull()
                       | (F.col("c_date") > F.col("partition_date")) | (F.col("p_date") > F.col("partition_date")))
    assert bad.count() == 0
    for name, key in (("customers", "customer_id"), ("orders", "order_id"), ("payments", "payment_id")):
        s = t.silver(name)
        assert s.count() == s.select(key).distinct().count()
        assert s.where(F.col(key).isNull()).count() == 0


def test_amounts_are_judged_before_they_are_typed(spark, scratch):
    src = write_exports(scratch, customers=[customer("c1")], products=[product("p1")], orders=[
        order("huge", total=2e10), order("tiny", total=0.004), order("nan", total=float("nan")),
        order("minus", total=-1.0)])
    got = _silver(spark, src, "orders")
    assert {k: r["total_amount"] for k, r in got.items()} == {"huge": None, "tiny": 0}


def test_lost_write_metrics_never_empty_a_partition(spark, scratch, monkeypatch):
    from retaillake.plans import lake as lake_jobs

    class Lost(lake_jobs.Observation):
        @property
        def get(self):
            raise RuntimeError("metrics are gone")

    monkeypatch.setattr(lake_jobs, "Observation", Lost)
    src = write_exports(scratch, customers=[customer("c1", file=D1), customer("c2", file=D2, email="bad")])
    lake = Lake(scratch + "/lake")
    promote(spark, Tables(spark, src).raw_of, lake, "customers")
    assert [r["customer_id"] for r in read_silver(spark, lake, "customers").collect()] == ["c1"]


def test_bronze_follows_the_landing_folders(spark, scratch):
    import os

    import pandas as pd

    root, lake = scratch + "/landing", Lake(scratch + "/lake")
    folder = root + "/shop 1+2/customers"
    write_daily_file(folder, "customers", D1, [customer("c1"), customer("c1"), customer(None)])
    write_daily_file(root + "/shop-3/customers", "customers", D1, [customer("c1")])
    write_daily_file(folder, "customers", "copy of 2024-01-01.parquet", [customer("c9")])
    with open(folder + "/tmp.parquet", "wb") as half:
        half.write(b"PAR1 half-written, made up for the test")
    pd.DataFrame().to_parquet(folder + "/2024-01-05.parquet")
    append_bronze(read_raw(spark, write_exports(scratch + "/src", customers=[customer("c0")]), "customers"), lake, "customers")

    def loaded():
        load_landing(spark, root, lake, ["customers"])
        return sorted((r["record_key"] or "", r["file_path"]) for r in landed_rows(spark, lake).collect())

    first, other = "shop 1+2/customers/" + D1, "shop-3/customers/" + D1
    assert loaded() == loaded() == [("", first), ("c1", first), ("c1", first), ("c1", other)]
    # A day's file grows, a new one lands, and another one loses all of its rows.
    write_daily_file(folder, "customers", D1, [customer("c1"), customer("c2")])
    write_daily_file(folder, "customers", D2, [customer("c3")])
    pd.DataFrame().to_parquet(f"{root}/{other}")
    assert loaded() == [("c1", first), ("c2", first), ("c3", "shop 1+2/customers/" + D2)]
    os.remove(f"{folder}/{D2}")
    assert loaded() == [("c1", first), ("c2", first)]
    assert [r["rows"] for r in bronze_partition_counts(spark, lake, ["customers"]).collect()] == [3]
    with pytest.raises(FileNotFoundError):
        load_landing(spark, root, lake, ["customers", "orders"])


def test_stopped_jobs_continue_at_the_first_open_date(spark, scratch, monkeypatch):
    import glob
    import os

    from retaillake.plans import lake as lake_jobs

    src = _full_tables(scratch + "/src")
    t, lake, fresh = Tables(spark, src), Lake(scratch + "/lake"), Lake(scratch + "/fresh")
    rebuild_history(spark, t.raw_of, fresh)
    for n in ("customers", "products"):
        promote(spark, t.raw_of, lake, n)
    record = lake_jobs._record

    def stop_on(day):
        def stop(spark, lake, name, rows):
            if rows[0][3] and rows[0][1] == day:
                raise KeyboardInterrupt
            record(spark, lake, name, rows)
        monkeypatch.setattr(lake_jobs, "_record", stop)

    def files(day):
        return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{lake.silver('orders')}/partition_date={day}/*.parquet")}

    # A rebuild in steps of one date stops on the second one.
    stop_on(dt.date(2024, 1, 2))
    with pytest.raises(KeyboardInterrupt):
        promote(spark, t.raw_of, lake, "orders", rows_per_step=1)
    done = files("2024-01-01")
    monkeypatch.setattr(lake_jobs, "_record", record)
    resume_rebuild(spark, t.raw_of, lake)
    assert files("2024-01-01") == done and _silver_counts(spark, lake) == _silver_counts(spark, fresh)
    # A repromotion stops too: its dates are open, although they were complete once.
    stop_on(dt.date(2024, 1, 2))
    with pytest.raises(KeyboardInterrupt):
        promote(spark, t.raw_of, lake, "orders", start=dt.date(2024, 1, 2))
    monkeypatch.setattr(lake_jobs, "_record", record)
    assert lake_jobs.first_incomplete_date(spark, t.raw_of, lake, "orders") == dt.date(2024, 1, 2)
    resume_rebuild(spark, t.raw_of, lake)
    assert files("2024-01-01") == done and _silver_counts(spark, lake) == _silver_counts(spark, fresh)
    assert sorted(map(tuple, read_silver(spark, lake, "orders").collect())) == \
        sorted(map(tuple, read_silver(spark, fresh, "orders").collect()))


def test_nanoseconds_are_exact(spark, scratch):
    import pandas as pd

    times = pd.to_datetime(["2024-01-30 10:00:00"] * 300) + pd.to_timedelta(range(1, 301), unit="us")
    frame = pd.DataFrame([customer(f"c{i}") for i in range(300)]).drop(columns=["source_file"])
    frame["created_at"] = times.astype("datetime64[ns]")
    import os
    os.makedirs(scratch + "/landing")
    frame.to_parquet(scratch + "/landing/2024-01-30.parquet")
    got = {r["customer_id"]: r["created_at"] for r in read_daily_files(spark, scratch + "/landing", "customers").collect()}
    assert got == {f"c{i}": t.to_pydatetime() for i, t in enumerate(times)}


def test_settlement_and_stock_by_hand(spark, scratch):
    from decimal import Decimal as D

    from retaillake.plans.silver_reports import customer_repeat_purchase_rate, order_settlement, product_stock_runout
    from rows import payment, ret

    src = write_exports(
        scratch, customers=[customer("c1"), customer("c2", signup_date=None)],
        products=[product("p1", stock_quantity=4), product("p2", stock_quantity=None), product("p3")],
        orders=[order("o1", qty=3, file=D1), order("o2", qty=9, file=D1, status="Cancelled"),
                order("o3", qty=2, file=D2), order("o4", pid="p2", file=D2)],
        payments=[payment("a", "o1"), payment("b", "o1"), payment("c", "o3", payment_status="Failed")],
        returns=[ret("r1", "o1", refund=10.0), ret("r2", "o1", refund=5.0)])
    settled = {r[0]: tuple(r[1:]) for r in order_settlement(spark, src).collect()}
    assert settled["o1"] == (D(110), D(220), D(15), D(205), D(-110))
    assert settled["o3"] == (D(110), D(0), D(0), D(0), D(110)) and len(settled) == 4
    stock = {r[0]: tuple(r[1:]) for r in product_stock_runout(spark, src).collect()}
    assert stock == {"p1": (4, 5, dt.date(2024, 1, 2)), "p2": (None, 1, None), "p3": (50, 0, None)}
    rates = {r[0]: tuple(r[1:]) for r in customer_repeat_purchase_rate(spark, src).collect()}
    assert rates == {dt.date(2023, 6, 1): (1, 1, 1.0), None: (1, 0, 0.0)}


def test_promotion_keeps_no_copy_of_bronze(spark, scratch):
    import glob

    from retaillake.session import shared_dir

    def copies():
        return set(glob.glob(shared_dir(spark).removeprefix("file:") + "/checked-rows-*"))

    before = copies()
    t = Tables(spark, write_exports(scratch + "/in", payments=[payment("a"), payment("b", amount=-1.0)]))
    lake = Lake(scratch + "/lake")
    promote(spark, t.raw_of, lake, "payments")
    assert copies() == before
    assert [r.payment_id for r in read_silver(spark, lake, "payments").collect()] == ["a"]
