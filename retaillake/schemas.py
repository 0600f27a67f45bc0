"""Declared schemas, keys and vocabularies of the five retail datasets.

Bronze rows are always read with these schemas (every column nullable), so a
file that misses a column, or carries a column of another type, never changes
the shape of a job. Money is declared as ``double`` in Bronze, exactly as the
source writes it, and becomes ``decimal(12,2)`` in Silver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DateType()
DBL = T.DoubleType()
TS = T.TimestampNTZType()

MONEY = T.DecimalType(12, 2)
RATING = T.DecimalType(2, 1)
# Sums of money over many rows.
MONEY_SUM = T.DecimalType(22, 2)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Raw column layout of each dataset, in stored order (key first).
BRONZE_SCHEMAS: dict[str, T.StructType] = {
    "customers": _struct(
        ("customer_id", S), ("customer_name", S), ("email", S), ("phone", S),
        ("city", S), ("state", S), ("country", S), ("loyalty_level", S),
        ("signup_date", D), ("created_at", TS),
    ),
    "products": _struct(
        ("product_id", S), ("sku", S), ("product_name", S), ("category", S),
        ("brand", S), ("supplier", S), ("cost_price", DBL), ("selling_price", DBL),
        ("margin_percent", L), ("stock_quantity", L), ("rating", DBL),
        ("launch_date", D), ("created_at", TS),
    ),
    "orders": _struct(
        ("order_id", S), ("customer_id", S), ("product_id", S),
        ("customer_name", S), ("city", S), ("state", S), ("product_name", S),
        ("category", S), ("brand", S), ("quantity", L), ("unit_price", DBL),
        ("total_amount", DBL), ("order_status", S), ("payment_status", S),
        ("estimated_delivery_days", L), ("order_date", D), ("created_at", TS),
    ),
    "payments": _struct(
        ("payment_id", S), ("transaction_id", S), ("order_id", S),
        ("customer_id", S), ("payment_method", S), ("payment_status", S),
        ("amount", DBL), ("payment_date", D), ("created_at", TS),
    ),
    "returns": _struct(
        ("return_id", S), ("order_id", S), ("customer_id", S), ("product_id", S),
        ("return_reason", S), ("refund_amount", DBL), ("refund_status", S),
        ("return_date", D), ("created_at", TS),
    ),
}

# Dependency order: orders check customers and products of the same date.
DATASETS: tuple[str, ...] = ("customers", "products", "orders", "payments", "returns")

KEYS: dict[str, str] = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "payments": "payment_id",
    "returns": "return_id",
}

# Columns that hold money (double in Bronze, decimal(12,2) once typed).
MONEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": (),
    "products": ("cost_price", "selling_price"),
    "orders": ("unit_price", "total_amount"),
    "payments": ("amount",),
    "returns": ("refund_amount",),
}

# Canonical spellings of the enumerated columns, in the source's order.
CATEGORIES = ("Electronics", "Home Appliances", "Fashion", "Books", "Sports")
BRANDS = ("TechMax", "PrimeTech", "EliteStore", "FutureTech", "SmartCart", "MegaBrand", "UltraGear", "NextGen")
ORDER_STATUSES = ("Placed", "Confirmed", "Packed", "Shipped", "Delivered", "Cancelled")
PAYMENT_STATUSES = ("Success", "Pending", "Failed", "Refunded")
# Weights of the payment statuses above, in percent.
PAYMENT_STATUS_WEIGHTS = (85, 7, 5, 3)
PAYMENT_METHODS = ("UPI", "Credit Card", "Debit Card", "Net Banking", "Wallet")
RETURN_REASONS = (
    "Damaged Product", "Wrong Item", "Defective Product", "Customer Changed Mind",
    "Late Delivery", "Quality Issue", "Size Issue",
)
REFUND_STATUSES = ("Pending", "Approved", "Processed", "Completed")

# Columns mapped to a vocabulary during cleaning.
VOCAB_COLUMNS: dict[str, dict[str, tuple[str, ...]]] = {
    "customers": {},
    "products": {"category": CATEGORIES, "brand": BRANDS},
    "orders": {"order_status": ORDER_STATUSES},
    "payments": {"payment_method": PAYMENT_METHODS, "payment_status": PAYMENT_STATUSES},
    "returns": {"return_reason": RETURN_REASONS, "refund_status": REFUND_STATUSES},
}

# Free-text columns put into title case during cleaning.
TITLE_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_name", "city", "state"),
    "products": (),
    "orders": (),
    "payments": (),
    "returns": (),
}


@dataclass(frozen=True)
class Dataset:
    """Everything a job needs to know about one dataset."""

    name: str
    key: str
    bronze: T.StructType
    money: tuple[str, ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.bronze.fields]

    @property
    def typed(self) -> T.StructType:
        """Schema after typing: money as decimal(12,2), rating as decimal(2,1)."""
        out = []
        for f in self.bronze.fields:
            if f.name in self.money:
                out.append(T.StructField(f.name, MONEY, True))
            elif f.name == "rating":
                out.append(T.StructField(f.name, RATING, True))
            else:
                out.append(f)
        return T.StructType(out)


def dataset(name: str) -> Dataset:
    if name not in BRONZE_SCHEMAS:
        raise ValueError(f"unknown dataset {name!r}; expected one of {DATASETS}")
    return Dataset(name, KEYS[name], BRONZE_SCHEMAS[name], MONEY_COLUMNS[name])
