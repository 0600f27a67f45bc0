"""Typed money and positivity checks.

The source writes money as binary doubles rounded to 2 places. Silver keeps it
as ``decimal(12,2)``; ``try_cast`` turns NaN, infinities and out-of-range values
into null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retaillake.schemas import MONEY, RATING


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_money(col: str | Column) -> Column:
    return _c(col).try_cast(MONEY)


def to_rating(col: str | Column) -> Column:
    return _c(col).try_cast(RATING)


def is_positive(col: str | Column) -> Column:
    """Non-null, finite and above zero; never null itself."""
    return F.coalesce(_c(col) > 0, F.lit(False))


def is_positive_money(col: str | Column) -> Column:
    """A raw amount that is non-null, finite and above zero, however large or small; never null itself.

    Judged before typing: an amount beyond ``decimal(12,2)`` is typed as null but is no error.
    """
    raw = _c(col).cast("double")
    return F.coalesce((raw > 0) & (raw < F.lit(float("inf"))), F.lit(False))


def with_selling_price(df: DataFrame, name: str = "selling_price") -> DataFrame:
    """Adds ``cost_price`` plus the whole-percent markup ``margin_percent``, half up to 2 places."""
    markup = (F.lit(100) + F.col("margin_percent")).cast("decimal(20,0)")
    price = F.round(F.col("cost_price") * markup * F.lit(0.01).cast("decimal(3,2)"), 2)
    return df.withColumn(name, price.try_cast(MONEY))
