"""The demand forecast, the masked copy and alerts for late orders on rows worked out by hand."""

import datetime as dt
import glob
import hashlib
import hmac

from rows import customer, order, payment, product, ret, write_daily_file, write_exports

from retaillake.plans import demand, masking
from retaillake.plans.lake import Lake, promote
from retaillake.plans.tables import Tables
from retaillake.streaming import order_alerts

FIRST = dt.date(2024, 1, 1)


def _day(n):
    return FIRST + dt.timedelta(n)


def test_forecast_is_the_median_of_the_weekday(spark):
    # Ten weeks of 10 a day and 20 on the first day of a week, but for one day of sale.
    units = {n: 500 if n == 42 else 20 if n % 7 == 0 else 10 for n in range(70)}
    sold = spark.createDataFrame([("Books", _day(n), u) for n, u in units.items()],
                                 "category string, partition_date date, units long")
    got = {(r.category, (r.forecast_date - FIRST).days): (r.units, r.forecast_units) for r in demand.forecast(sold).collect()}
    assert len(got) == 5 * 28
    for n in range(56, 84):
        assert got["Books", n] == (units.get(n), 20.0 if n % 7 == 0 else 10.0)
        assert got["Sports", n] == (0 if n < 70 else None, 0.0)
    assert demand.forecast(sold.limit(0)).count() == 0


def test_forecast_beats_the_week_before(spark, data_dir):
    rows = demand.category_demand_forecast(spark, f"{data_dir}/sf0.01").collect()
    units = {(r.category, r.forecast_date): r.units for r in rows if r.units is not None}
    last = max(d for _, d in units)
    orders = Tables(spark, f"{data_dir}/sf0.01").silver("orders").selectExpr("partition_date d", "category", "quantity q")
    from retaillake.functions.text import canonical
    from retaillake.schemas import CATEGORIES

    known = {(r.c, r.d): r.q for r in orders.groupBy("d", canonical("category", CATEGORIES).alias("c")).agg({"q": "sum"})
             .toDF("d", "c", "q").collect()}
    week_before = lambda c, d: known.get((c, d - dt.timedelta(14 if (last - d).days < 7 else 7)), 0)
    error = sum(abs(r.forecast_units - r.units) for r in rows if r.units is not None)
    assert error < sum(abs(week_before(c, d) - u) for (c, d), u in units.items())


def test_masked_copy_hides_customers_and_still_joins(spark, scratch):
    # The ids and the secrets are made up for the test.
    source = write_exports(scratch, customers=[customer("c-one"), customer("C-ONE")], products=[product("p")],
                           orders=[order("o1", "c-one", "p"), order("o2", "C-ONE", "p")],
                           payments=[payment("x", customer_id="c-one"), payment("y", customer_id="nobody"),
                                     payment("z", customer_id=None)], returns=[ret("r", customer_id="C-ONE")])
    for secret in (b"of the test", b"long " * 20):
        got = {r.record_key: (r.customer_ref, r.customer_known) for r in masking.masked_lake_copy(spark, source, secret).collect()}
        ref = {c: hmac.new(secret, c.encode(), hashlib.sha256).hexdigest() for c in ("c-one", "C-ONE", "nobody")}
        assert got == {"o1": (ref["c-one"], True), "o2": (ref["C-ONE"], True), "x": (ref["c-one"], True),
                       "y": (ref["nobody"], False), "z": (None, False), "r": (ref["C-ONE"], True)}
    a, b = (masking.masked_lake_copy(spark, source).where("record_key = 'o1'").first().customer_ref for _ in "ab")
    assert a != b


def test_files_of_the_masked_copy_hold_no_personal_columns(spark, scratch):
    tables = Tables(spark, write_exports(scratch + "/in", customers=[customer("c-one", name="Asha Rao")]))
    lake = Lake(scratch + "/lake")
    for name in ("customers", "products", "orders", "payments", "returns"):
        promote(spark, tables.raw_of, lake, name)
    plan = masking.masked_rows(spark, lake, "customers", b"of the test")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "REBALANCE" not in plan
    masking.write_masked(spark, lake, scratch + "/copy", b"of the test")
    assert len(glob.glob(scratch + "/copy/customers/partition_date=*/*.parquet")) == 1
    assert masking.read_masked(spark, scratch + "/copy", "customers").first().city == "Pune"
    files = glob.glob(scratch + "/copy/**/*.parquet", recursive=True)
    assert files
    for f in files:
        data = open(f, "rb").read()
        assert not any(x in data for x in (b"c-one", b"Asha", b"asha@", b"98765", b"of the test"))


def test_late_orders_give_one_alert_each(spark, scratch):
    names = [f"2024-01-0{d}.parquet" for d in range(1, 8)]
    tables = Tables(spark, write_exports(scratch + "/in", customers=[customer("c")], products=[product("p")]))
    lake = Lake(scratch + "/lake")
    for name in ("customers", "products"):
        promote(spark, tables.raw_of, lake, name)

    def land(day, *orders):
        write_daily_file(scratch + "/orders", "orders", names[day - 1], [
            order(i, "c", "p", status=status, estimated_delivery_days=days, **kw) for i, status, days, kw in orders])

    def alerts():
        order_alerts.run_stuck_orders(spark, scratch + "/orders", lake, scratch + "/sink", scratch + "/checkpoint")
        rows = spark.read.schema(order_alerts.STUCK).parquet(scratch + "/sink").collect()
        return sorted((r.order_id, r.due_date.day, r.order_status) for r in rows)

    bad = dict(qty=0)
    land(1, ("silent", "Placed", 1, {}), ("arrives", "Placed", 2, {}), ("slow", "Placed", 2, {}), ("none", "Placed", None, {}),
         ("below", "Placed", -1, {}), ("gone", "Cancelled", 0, {}), ("odd", None, 0, {}), ("far", "Placed", 2**62, {}),
         ("twice", "Packed", 0, dict(created=dt.datetime(2024, 1, 1, 10))), ("twice", "Shipped", 0, {}), (None, "Placed", 0, {}))
    assert alerts() == []
    # Only rows that break a rule, yet the day is over.
    land(2, ("broken", "Placed", 0, bad))
    assert alerts() == [("odd", 1, None), ("twice", 1, "Shipped")]
    land(3, ("arrives", "Delivered", 9, {}), ("slow", "Shipped", 9, {}), ("slow", "Delivered", 9, bad))
    land(4, ("slow", "Delivered", 0, {}), ("twice", "Placed", 0, {}))
    want = [("odd", 1, None), ("silent", 2, "Placed"), ("slow", 3, "Shipped"), ("twice", 1, "Shipped")]
    assert alerts() == want
    assert alerts() == want
    land(7, ("silent", "Placed", 0, {}))
    assert alerts() == want


def test_late_orders_of_one_bucket_have_their_own_days(spark, scratch, monkeypatch):
    monkeypatch.setattr(order_alerts.stuck_orders, "__defaults__", (1,))
    tables = Tables(spark, write_exports(scratch + "/in", customers=[customer("c")], products=[product("p")]))
    lake = Lake(scratch + "/lake")
    for name in ("customers", "products"):
        promote(spark, tables.raw_of, lake, name)
    for day, rows in ((1, [("a", 1), ("b", 2), ("c", 8)]), (3, [("d", 1)]), (5, [("e", 9)])):
        write_daily_file(scratch + "/orders", "orders", f"2024-01-0{day}.parquet", [
            order(i, "c", "p", status="Placed", estimated_delivery_days=days) for i, days in rows])
        order_alerts.run_stuck_orders(spark, scratch + "/orders", lake, scratch + "/sink", scratch + "/checkpoint")
    rows = spark.read.schema(order_alerts.STUCK).parquet(scratch + "/sink").collect()
    assert sorted((r.order_id, r.due_date.day) for r in rows) == [("a", 2), ("b", 3), ("d", 4)]
