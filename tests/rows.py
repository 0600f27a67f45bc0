"""Small hand-made Bronze rows for tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from retaillake.schemas import BRONZE_SCHEMAS

_ARROW = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64(), "date": pa.date32(),
          "timestamp_ntz": pa.timestamp("us")}

T0 = dt.datetime(2024, 1, 1, 9, 0, 0)


def customer(cid, file="2024-01-01.parquet", name="Asha Rao", email="asha@example.com", created=T0, **kw):
    row = dict(customer_id=cid, customer_name=name, email=email, phone="98765", city="Pune", state="Maharashtra",
               country="India", loyalty_level="Gold", signup_date=dt.date(2023, 6, 1), created_at=created,
               source_file=file)
    row.update(kw)
    return row


def product(pid, file="2024-01-01.parquet", cost=100.0, price=110.0, created=T0, **kw):
    row = dict(product_id=pid, sku="SKU-00001", product_name="Laptop", category="Electronics", brand="TechMax",
               supplier="ABC Distributors", cost_price=cost, selling_price=price, margin_percent=10,
               stock_quantity=50, rating=4.5, launch_date=dt.date(2023, 1, 1), created_at=created, source_file=file)
    row.update(kw)
    return row


def order(oid, cid="c1", pid="p1", file="2024-01-01.parquet", qty=1, total=110.0, status="Delivered",
          created=T0, **kw):
    row = dict(order_id=oid, customer_id=cid, product_id=pid, customer_name="Asha Rao", city="Pune",
               state="Maharashtra", product_name="Laptop", category="Electronics", brand="TechMax", quantity=qty,
               unit_price=110.0, total_amount=total, order_status=status, payment_status="Success",
               estimated_delivery_days=3, order_date=dt.date(2024, 1, 1), created_at=created, source_file=file)
    row.update(kw)
    return row


def payment(pay_id, oid="o1", file="2024-01-01.parquet", amount=110.0, created=T0, **kw):
    row = dict(payment_id=pay_id, transaction_id="TXN00000001", order_id=oid, customer_id="c1",
               payment_method="UPI", payment_status="Success", amount=amount, payment_date=dt.date(2024, 1, 1),
               created_at=created, source_file=file)
    row.update(kw)
    return row


def ret(rid, oid="o1", file="2024-01-01.parquet", refund=110.0, created=T0, **kw):
    row = dict(return_id=rid, order_id=oid, customer_id="c1", product_id="p1", return_reason="Wrong Item",
               refund_amount=refund, refund_status="Pending", return_date=dt.date(2024, 1, 2), created_at=created,
               source_file=file)
    row.update(kw)
    return row


def arrow_schema(name: str, with_source: bool = True) -> pa.Schema:
    fields = [(f.name, _ARROW[f.dataType.simpleString()]) for f in BRONZE_SCHEMAS[name].fields]
    if with_source:
        fields.append(("source_file", pa.string()))
    return pa.schema(fields)


def write_export(folder: str, name: str, rows: list[dict]) -> None:
    """Writes rows as ``<folder>/bronze_<name>.parquet`` (the export layout)."""
    os.makedirs(folder, exist_ok=True)
    schema = arrow_schema(name)
    table = pa.Table.from_pylist(rows, schema=schema)
    pq.write_table(table, os.path.join(folder, f"bronze_{name}.parquet"))


def write_exports(folder: str, **tables: list[dict]) -> str:
    """Writes all five export tables, empty unless given."""
    for name in ("customers", "products", "orders", "payments", "returns"):
        write_export(folder, name, tables.get(name, []))
    return folder


def write_daily_file(folder: str, name: str, file_name: str, rows: list[dict]) -> None:
    """Writes rows (without source_file) as one landing file named ``file_name``."""
    os.makedirs(folder, exist_ok=True)
    schema = arrow_schema(name, with_source=False)
    clean = [{k: v for k, v in r.items() if k != "source_file"} for r in rows]
    pq.write_table(pa.Table.from_pylist(clean, schema=schema), os.path.join(folder, file_name))
