"""Sort keys with nulls last, usable inside ``min(struct(...))``.

Spark orders a null struct field before any value. Pairing each column with
its null flag (false sorts first) moves nulls last while keeping ascending
order, so one ``min`` over the struct picks a survivor deterministically,
whatever the partitioning or arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_fields(columns: Sequence[str], prefix: str = "") -> list[Column]:
    """For each column, a ``<name>__null`` flag followed by the value itself."""
    out: list[Column] = []
    for c in columns:
        out.append(F.col(c).isNull().alias(f"{prefix}{c}__null"))
        out.append(F.col(c).alias(f"{prefix}{c}"))
    return out
