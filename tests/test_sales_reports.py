"""Sales reports, customer groups, compaction, published versions and order streams on rows worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from rows import customer, order, payment, product, write_exports

from retaillake.plans import compaction, sales_reports
from retaillake.plans.customer_groups import same_customer_groups
from retaillake.plans.lake import Lake, promote
from retaillake.plans.publishing import publish, read_version, versions
from retaillake.plans.tables import Tables
from retaillake.streaming.order_stream import purchase_spells, unpaid_orders

DAYS = [f"2024-01-0{d}.parquet" for d in range(1, 8)]


@pytest.fixture(scope="module")
def tables(spark):
    import tempfile

    names = {"a": "Asha Rao", "b": "asha  rao", "c": "Asha Raoo", "d": "Asha Raoop", "e": "Usha Rao", "f": "Ravi Rao"}
    places = {"g": dict(name="Asha Rao", city="Delhi"), "h": dict(name="Asha Rao", city=None)}
    day = dt.date(2024, 1, 1)
    return Tables(spark, write_exports(
        tempfile.mkdtemp(prefix="run-", dir="/tmp"),
        customers=[customer(i, name=n) for i, n in names.items()] + [customer(i, **kw) for i, kw in places.items()],
        products=[product("p", price=110.0), product("p", price=120.0, file=DAYS[2]), product("q", price=50.0)],
        orders=[order("o1", "a", "p", DAYS[0], order_date=day), order("o2", "a", "q", DAYS[1], order_date=day + dt.timedelta(7)),
                order("o3", "a", "p", DAYS[2], order_date=day + dt.timedelta(15)),
                order("o4", "b", "p", DAYS[3], order_date=None), order("o5", "b", "q", DAYS[3], order_date=day)],
        payments=[payment("x", "o1", DAYS[2]), payment("y", "o2", DAYS[4]), payment("z", "o5", DAYS[0])]))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_price_on_the_day_of_the_order(spark, tables):
    got = {r.order_id: (r.price_date.day, r.list_price, r.matches) for r in sales_reports.order_price_as_of(spark, tables).collect()}
    assert got == {"o1": (1, D("110"), True), "o2": (1, D("50"), False), "o3": (3, D("120"), False),
                   "o4": (3, D("120"), False), "o5": (1, D("50"), False)}


def test_names_one_typing_error_apart_form_groups(spark, tables):
    # "Asha Raoop" is two errors from "Asha Rao" and joins through "Asha Raoo".
    assert _rows(same_customer_groups(spark, tables)) == [(i, "a", 5) for i in "abcde"]


def test_pairs_count_customers_set_apart(spark, tables):
    got = sales_reports.products_bought_together(spark, tables, least=2)
    assert _rows(got) == [("p", "q", 2, 1.0)]
    assert sales_reports.products_bought_together(spark, tables, least=3).count() == 0


def test_rare_pairs_are_dropped_where_they_are_counted(spark, tables):
    plan = sales_reports.products_bought_together(spark, tables, least=2)._jdf.queryExecution().executedPlan().toString()
    # Pairs are counted by numbers and filtered before they meet a product's long id.
    assert "hashpartitioning(product_" not in plan and "hashpartitioning(a#" in plan
    # Products 1 and 2 share the buyer of bit 1, who isn't in the baskets; 1 and 3 share none.
    bits = {1: 0b11, 2: 0b01, 3: 0b00}
    baskets = spark.createDataFrame([(c, n, bits[n]) for c, ns in {"x": [3, 1, 2], "y": [1, 3]}.items() for n in ns],
                                    "customer_id string, number long, bits long")
    assert _rows(sales_reports.frequent_pairs(baskets, 2)) == [(1, 2, 2), (1, 3, 2)]
    assert _rows(sales_reports.frequent_pairs(baskets, 3)) == []


def test_cube_totals(spark, tables):
    cube = sales_reports.sales_cube(spark, tables)
    total, = cube.where("not by_date and not by_category and not by_city").collect()
    assert (total.orders, total.units, total.revenue, total.customers) == (5, 5, D("550"), 2)
    assert {r[0] for r in cube.groupBy("by_date", "by_category", "by_city").agg(F.sum("orders")).select("sum(orders)").collect()} == {5}


def test_summaries_of_other_days_stay(spark, tables, scratch):
    sales_reports.store_daily_buyers(tables.raw("orders"), scratch + "/s")
    sales_reports.store_daily_buyers(tables.raw("orders").where("customer_id = 'b'"), scratch + "/s", [dt.date(2024, 1, 4)])
    got = {(r[0].day, r[1].day): r[2] for r in sales_reports.buyers_of_any_range(spark, scratch + "/s").collect()}
    assert len(got) == 10 and got[1, 4] == 2 and got[1, 3] == 1 and got[4, 4] == 1


def test_spells_and_unpaid_orders(tables):
    first = dt.date(2024, 1, 1)
    assert _rows(purchase_spells(tables.silver("orders"))) == [
        ("a", first, dt.date(2024, 1, 8), 2, D("220")), ("a", dt.date(2024, 1, 16), dt.date(2024, 1, 16), 1, D("110")),
        ("b", first, first, 1, D("110"))]
    # o1 is paid on the last day that counts, o2 a day too late and o5 before its batch.
    assert {r.order_id for r in unpaid_orders(tables.silver("orders"), tables.silver("payments")).collect()} == {"o2", "o3", "o4"}


def test_slabs_of_dates():
    days = {dt.date(2024, 1, d): n for d, n in enumerate([10] * 16, 1)}
    slabs = compaction.date_slabs(days, 16)
    assert [len(d) for d, _ in slabs] == [4] * 4 and sum(n for _, n in slabs) <= 16
    assert compaction.date_slabs({}, 16) == []


def test_versions_stay_as_published(spark, tables, scratch, monkeypatch):
    from retaillake.plans import publishing

    lake, names = Lake(scratch + "/lake"), ("customers",)
    early = lambda n: tables.raw(n).where("customer_id < 'c'")
    with pytest.raises(ValueError):
        read_version(spark, lake, "customers")
    promote(spark, early, lake, "customers")
    assert publish(spark, lake, names) == 0
    promote(spark, tables.raw_of, lake, "customers")
    # A run that stops before its marker exists never shows.
    with monkeypatch.context() as stopped:
        stopped.setattr(publishing, "_mark", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            publish(spark, lake, names)
    assert versions(spark, lake) == [0] and read_version(spark, lake, "customers").count() == 2
    newest = publish(spark, lake, names)
    assert versions(spark, lake) == [0, newest]
    assert [read_version(spark, lake, "customers", v).count() for v in (0, newest)] == [2, 8]
