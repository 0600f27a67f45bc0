"""Reports on a few made-up rows, with the expected results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from retaillake.plans import bronze_reports as B
from retaillake.plans import silver_reports as R
from rows import T0, customer, order, payment, product, ret, write_exports

D1, D2, D3 = (dt.date(2024, 1, d) for d in (1, 2, 3))
F1, F2, F3 = (f"{d}.parquet" for d in (D1, D2, D3))
LATER = T0 + dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Three days of a shop: o1 is sent three times, o4 and o5 have no sound parents, o6 has no key."""
    return write_exports(
        str(tmp_path_factory.mktemp("shop")),
        customers=[customer("c1"), customer("c2", email="C2@example.com"), customer("c3", file=F3),
                   customer("c4", email="nobody")],
        products=[product("p1"), product("p2", price=0.0)],
        orders=[order("o1", status="Placed"), order("o1", status="Cancelled", created=LATER),
                order("o1", file=F2, status="packed"), order("o1", file=F3, status=None),
                order("o2", total=50.0, order_date=D2), order("o3", "c2", file=F2, total=20.5),
                order("o4", "c3", file=F2), order("o5", "c4", "p2", file=F2), order("o5", None, "P1", file=F3),
                order(None, "c9"), order("o7", "c9", file="tmp.parquet")],
        payments=[payment("y1", "o1"), payment("y2", "o1", file=F2, amount=10.0), payment("y3", "o9"),
                  payment("y4", None), payment("y5", "o2", amount=float("nan"))],
        returns=[ret("r1", "o2", refund=50.0), ret("r2", "o2", file=F2, refund=49.0, customer_id=None),
                 ret("r3", "o1"), ret("r4", "o9", product_id="p9"), ret("r5", None, customer_id="c2"),
                 ret("r6", "o3", refund=0.0)])


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_customer_order_summary(spark, shop):
    # c3 only has an order from before it was known; c4 has no valid e-mail.
    assert _rows(R.customer_order_summary(spark, shop)) == [
        ("c1", 2, Decimal("160.00"), 3, Decimal("270.00"), D1, D2),
        ("c2", 1, Decimal("20.50"), 1, Decimal("110.00"), D1, D1),
        ("c3", 0, Decimal("0.00"), 0, Decimal("0.00"), None, None)]


def test_orphan_orders(spark, shop):
    assert _rows(B.orphan_orders(spark, shop)) == [
        ("o4", D2, "c3", "p1", "late", "ok"),
        ("o5", D2, "c4", "p2", "unknown", "unknown"),
        ("o5", D3, None, "P1", "null", "unknown")]


def test_late_resent_orders(spark, shop):
    # Of the first day's two copies of o1 the earlier counts; the last one has no status.
    assert _rows(B.late_resent_orders(spark, shop)) == [
        ("o1", D1, D3, 3, "Placed", None), ("o5", D2, D3, 2, "Delivered", "Delivered")]


def test_refund_order_consistency(spark, shop):
    assert _rows(R.refund_order_consistency(spark, shop)) == [
        ("r2", "o2", ["refund_amount", "customer_id"]), ("r3", "o1", ["not_delivered"]),
        ("r4", "o9", ["no_order"]), ("r5", None, ["no_order"])]


def test_daily_return_rate(spark, shop):
    # o2 was returned twice and counts once; the return of o3 has no refund.
    assert _rows(R.daily_return_rate(spark, shop)) == [(D1, 1, 1, 1.0), (D2, 1, 0, 0.0)]


def test_payment_reports(spark, shop):
    assert _rows(R.repeat_payments_per_order(spark, shop)) == [("o1", 2, ["y1", "y2"], Decimal("120.00"), D1, D2)]
    assert [r[0] for r in _rows(R.payments_without_order(spark, shop))] == ["y3", "y4"]
    assert [r[0] for r in _rows(R.orders_without_payment(spark, shop))] == ["o2", "o3"]
    assert _rows(R.payment_status_counts(spark, shop)) == [("Success", 4, 1.0)]


def test_top_customers_and_copies(spark, shop):
    assert _rows(R.top_customers_by_orders(spark, shop)) == [
        (1, "c1", "Asha Rao", 2, 2 / 3), (2, "c2", "Asha Rao", 1, 1 / 3)]
    got = {(r["dataset"], r["record_key"]): tuple(r)[2:] for r in B.duplicate_key_report(spark, shop).collect()}
    assert got == {("orders", "o1"): (4, 4, D1, D3), ("orders", "o5"): (2, 2, D2, D3)}


def test_rows_that_differ_in_the_place_of_a_null_are_not_copies(spark, tmp_path):
    src = write_exports(str(tmp_path), customers=[
        customer("c1", city=None, state="Goa"), customer("c1", city="Goa", state=None), customer("c2"), customer("c2")])
    assert _rows(B.exact_duplicate_rows(spark, src)) == [("customers", "c2", F1, T0, 2)]
