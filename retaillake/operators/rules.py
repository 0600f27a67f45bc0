"""Row filters used by cleaning and batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_by_status(df: DataFrame, status: str = "Delivered", column: str = "order_status") -> DataFrame:
    """Rows whose status equals ``status`` exactly (case and spaces matter)."""
    return df.where(F.col(column) == F.lit(status))


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose primary key is present; an empty string is a key."""
    return df.where(F.col(key).isNotNull())


def require_reference(df: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Rows whose foreign key names a parent row; a null key never matches.

    A semi join: each child row is kept once however many parent rows share
    the key, and no parent column is carried.
    """
    parent_key = parent_key or key
    keys = parent.select(F.col(parent_key).alias("_ref")).where(F.col("_ref").isNotNull())
    return df.join(keys, F.col(key) == F.col("_ref"), "left_semi")


def orphans(df: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Rows whose foreign key is null or names no parent row (the complement of the above)."""
    parent_key = parent_key or key
    keys = parent.select(F.col(parent_key).alias("_ref")).where(F.col("_ref").isNotNull())
    return df.join(keys, F.col(key) == F.col("_ref"), "left_anti")
