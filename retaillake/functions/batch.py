"""Batch dates taken from daily file names.

A Bronze file is a batch only when its name is exactly ``YYYY-MM-DD.parquet``
and names a real calendar date; ``tmp.parquet``, ``2024-3-05.parquet`` or
``2024-02-30.parquet`` are stray files whose rows belong to no batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATED_FILE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[.]parquet\z"


def batch_date(file_name: str | Column = "source_file") -> Column:
    """The batch date of a file name, or null for a stray file."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    parsed = F.try_to_date(F.substr(name, F.lit(1), F.lit(10)), "yyyy-MM-dd")
    return F.when(name.rlike(DATED_FILE_PATTERN), parsed)


def file_name_of(day: Column) -> Column:
    """The daily file name that holds a batch date."""
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(".parquet"))
