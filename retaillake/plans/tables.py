"""Lazy frames over one raw source folder: raw, flagged and Silver tables.

Each frame is built once per :class:`Tables` object and reused, so a report
that needs Silver orders and Silver customers plans the customer cleaning
once; Catalyst reuses the shared exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retaillake.plans import cleaning
from retaillake.schemas import KEYS
from retaillake.sources.bronze import dated, read_raw


class Tables:
    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._memo: dict[tuple[str, str], DataFrame] = {}

    def _get(self, kind: str, name: str, build) -> DataFrame:
        k = (kind, name)
        if k not in self._memo:
            self._memo[k] = build()
        return self._memo[k]

    def raw(self, name: str) -> DataFrame:
        """Declared columns plus source_file, every row (stray files too)."""
        return self._get("raw", name, lambda: read_raw(self.spark, self.source_dir, name))

    def dated(self, name: str) -> DataFrame:
        """Raw rows of dated files with partition_date."""
        return self._get("dated", name, lambda: dated(self.raw(name)))

    def standardized(self, name: str) -> DataFrame:
        return self._get("std", name, lambda: cleaning.standardize(self.dated(name), name))

    def key_dates(self, name: str) -> DataFrame:
        """Silver key and partition_date only."""
        return self._get("keydates", name, lambda: cleaning.silver_key_dates(self.flagged(name), name))

    def flagged(self, name: str) -> DataFrame:
        def build():
            parents = {}
            if name == "orders":
                parents = {"customers": self.key_dates("customers"), "products": self.key_dates("products")}
            return cleaning.with_rules(self.standardized(name), name, **parents)

        return self._get("flagged", name, build)

    def silver(self, name: str) -> DataFrame:
        """Silver rows: typed, standardized, one per key, with partition_date."""
        return self._get("silver", name, lambda: cleaning.silver_rows(self.flagged(name), name))

    def raw_of(self, name: str) -> DataFrame:
        return self.raw(name)


class LakeTables(Tables):
    """The same frames over a stored lake: Silver is read from its partitions.

    Reports given a :class:`LakeTables` read the promoted Silver tables
    instead of recomputing the cleaning, and raw rows come from the
    partitioned Bronze store.
    """

    def __init__(self, spark: SparkSession, lake):
        super().__init__(spark, lake.root)
        self.lake = lake

    def raw(self, name: str) -> DataFrame:
        from retaillake.plans.lake import read_bronze_store

        return self._get("raw", name, lambda: read_bronze_store(self.spark, self.lake, name))

    def key_dates(self, name: str) -> DataFrame:
        key = KEYS[name]
        return self._get("keydates", name, lambda: self.silver(name).select(key, "partition_date"))

    def silver(self, name: str) -> DataFrame:
        from retaillake.plans.lake import read_silver

        return self._get("silver", name, lambda: read_silver(self.spark, self.lake, name))


def as_tables(spark: SparkSession, source) -> Tables:
    """``source`` as tables: a folder of raw exports, or an existing :class:`Tables`."""
    return source if isinstance(source, Tables) else Tables(spark, source)
