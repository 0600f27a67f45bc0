"""Batch builders on small made-up parent batches (values invented for the tests)."""

import datetime as dt
import re

from retaillake.operators.sampling import exact_size
from retaillake.plans.batch_builds import build_orders, build_payments, build_returns, default_return_rate
from retaillake.plans.lake import Lake
from retaillake.plans.batch_builds import append_batch
from retaillake.sources.bronze import read_raw
from rows import customer, order, product, write_exports

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
AS_OF = dt.datetime(2024, 2, 10, 12, 0, 0)


def _parents(scratch):
    customers = [customer(f"c{i}", file="2024-01-02.parquet", name=f"Name {i}") for i in range(30)]
    customers += [customer("old", file="2024-01-01.parquet"), customer("stray", file="tmp.parquet")]
    products = [product(f"p{i}", file="2024-01-05.parquet", price=100.0 + i) for i in range(12)]
    products += [product("p-old", file="2024-01-01.parquet")]
    return write_exports(scratch, customers=customers, products=products)


def test_orders_build(spark, scratch):
    src = _parents(scratch)
    cust, prod = read_raw(spark, src, "customers"), read_raw(spark, src, "products")
    built = build_orders(spark, cust, prod, n=2000, seed=5, batch_id="b1", as_of=AS_OF)
    rows = built.collect()
    assert len(rows) == 2000
    assert len({r["order_id"] for r in rows}) == 2000 and all(UUID4.match(r["order_id"]) for r in rows)
    customers = {f"c{i}": f"Name {i}" for i in range(30)}
    assert {r["customer_id"] for r in rows} == set(customers)
    assert all(customers[r["customer_id"]] == r["customer_name"] for r in rows)
    assert {r["product_id"] for r in rows} == {f"p{i}" for i in range(12)}
    assert all(float(r["unit_price"]) == 100.0 + int(r["product_id"][1:]) for r in rows)
    assert all(r["total_amount"] == r["quantity"] * r["unit_price"] for r in rows)
    assert {r["quantity"] for r in rows} == {1, 2, 3, 4, 5}
    assert all(dt.date(2024, 1, 1) <= r["order_date"] <= AS_OF.date() for r in rows)
    assert all(r["created_at"] == AS_OF and r["partition_date"] == AS_OF.date() for r in rows)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = build_orders(spark, cust.repartition(4), prod.repartition(2), n=2000, seed=5, batch_id="b1",
                             as_of=AS_OF).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
    other = build_orders(spark, cust, prod, n=10, seed=5, batch_id="b2", as_of=AS_OF).collect()
    assert not {r["order_id"] for r in other} & {r["order_id"] for r in rows}
    lake = Lake(scratch + "/lake")
    stored = append_batch(built, lake, "orders", AS_OF.date())
    assert stored.count() == 2000


def test_orders_build_needs_parents(spark, scratch):
    import pytest

    src = write_exports(scratch, customers=[customer("c1", file="tmp.parquet")], products=[product("p1")])
    with pytest.raises(FileNotFoundError):
        build_orders(spark, read_raw(spark, src, "customers"), read_raw(spark, src, "products"), n=5)


def _orders_export(scratch, n_delivered=400):
    orders = [order(f"o{i}", file="2024-02-10.parquet", status="Delivered", total=10.0 + i) for i in range(n_delivered)]
    orders += [order("lower", file="2024-02-10.parquet", status=" delivered "),
               order("cancel", file="2024-02-10.parquet", status="Cancelled"),
               order(None, file="2024-02-10.parquet"),
               order("old", file="2024-02-09.parquet")]
    return write_exports(scratch, orders=orders)


def test_payments_build(spark, scratch):
    src = _orders_export(scratch)
    raw = read_raw(spark, src, "orders")
    rows = build_payments(raw, seed=3, as_of=AS_OF).collect()
    assert len(rows) == 402
    assert {r["order_id"] for r in rows} == {f"o{i}" for i in range(400)} | {"lower", "cancel"}
    assert all(UUID4.match(r["payment_id"]) for r in rows)
    assert len({r["payment_id"] for r in rows}) == 402
    again = build_payments(raw.repartition(5), seed=3, as_of=AS_OF).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
    assert all(re.match(r"^TXN[0-9]{8}$", r["transaction_id"]) for r in rows)


def test_returns_build_exact_and_nested(spark, scratch):
    src = _orders_export(scratch)
    raw = read_raw(spark, src, "orders")
    small = build_returns(raw, seed=3, as_of=AS_OF, rate=0.02).collect()
    large = build_returns(raw.repartition(3), seed=3, as_of=AS_OF, rate=0.08).collect()
    # 400 keyed delivered rows plus one delivered row with a null key.
    assert len(small) == exact_size(0.02, 401) and len(large) == exact_size(0.08, 401)
    assert {r["return_id"] for r in small} <= {r["return_id"] for r in large}
    assert {r["order_id"] for r in small} <= {r["order_id"] for r in large}
    assert all(r["order_id"] is None or r["order_id"].startswith("o") for r in large)
    assert len({r["return_id"] for r in large}) == len(large)
    assert all(AS_OF.date().replace(day=1) <= r["return_date"] <= AS_OF.date() for r in large)
    assert all(r["refund_amount"] == 10 + int(r["order_id"][1:]) for r in large if r["order_id"])
    rate = default_return_rate(3, AS_OF)
    assert 0.02 <= rate <= 0.08
    assert len(build_returns(raw, seed=3, as_of=AS_OF).collect()) == exact_size(rate, 401)


def test_returns_build_without_delivered_orders(spark, scratch):
    src = write_exports(scratch, orders=[order("o1", file="2024-02-10.parquet", status="Placed")])
    out = build_returns(read_raw(spark, src, "orders"), seed=1, as_of=AS_OF)
    assert out.count() == 0
    assert out.columns == ["return_id", "order_id", "customer_id", "product_id", "return_reason", "refund_amount",
                           "refund_status", "return_date", "created_at", "partition_date"]


def test_sales_day_is_built_once(spark, scratch):
    from retaillake.plans.batch_builds import build_sales_day
    from retaillake.plans.lake import append_bronze, bronze_partition_counts

    src, lake = _parents(scratch), Lake(scratch + "/lake")
    for name in ("customers", "products"):
        append_bronze(read_raw(spark, src, name), lake, name)
    built = [sorted(map(tuple, build_sales_day(spark, lake, AS_OF, n=200, rate=0.1).collect()), key=str) for _ in "ab"]
    assert built[0] == built[1] and len(built[0]) == 200
    delivered = [r for r in built[0] if r[1] == "Delivered"]
    assert len([r for r in built[0] if r[5]]) == exact_size(0.1, len(delivered))
    stored = {r["dataset"]: r["rows"] for r in bronze_partition_counts(spark, lake, ["orders", "payments", "returns"]).collect()}
    assert stored == {"orders": 200, "payments": 200, "returns": exact_size(0.1, len(delivered))}


def test_return_ids_follow_the_order(spark, scratch):
    batches = []
    for shop in ("a", "b"):
        src = write_exports(f"{scratch}/{shop}", orders=[order(f"{shop}{i}", file="2024-02-10.parquet") for i in range(50)])
        rows = build_returns(read_raw(spark, src, "orders"), seed=3, as_of=AS_OF, rate=0.2).collect()
        batches.append({r["return_id"] for r in rows})
    assert len(batches[0]) == len(batches[1]) == 10 and not batches[0] & batches[1]
