"""How many units each category will sell in the coming two weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retaillake.plans.silver_reports import category_of
from retaillake.plans.tables import as_tables
from retaillake.schemas import CATEGORIES
from retaillake.session import stored

AHEAD, WEEKS = 14, 8


def forecast(sold: DataFrame, ahead: int = AHEAD, weeks: int = WEEKS) -> DataFrame:
    """Daily units of each category for the last ``ahead`` known days and as many to come.

    ``sold`` has category, partition_date and units, one row for each category and day with
    orders. A forecast is the median of the same weekday in the ``weeks`` weeks known when it is
    made, so sales of a few days and other odd days hardly move it. The last known days are
    forecast from what was known before them, which shows the error to expect.
    """
    span = sold.agg(F.min("partition_date").alias("first"), F.max("partition_date").alias("last"))
    grid = (span.select("last", F.explode(F.sequence("first", F.date_add("last", ahead))).alias("partition_date"))
            .select("*", F.explode(F.array(*map(F.lit, CATEGORIES))).alias("category")))
    days = grid.join(sold, ["partition_date", "category"], "left").select(
        "category", F.col("partition_date").alias("day"), F.dayofweek("partition_date").alias("weekday"), "last",
        F.when(F.col("partition_date") <= F.col("last"), F.coalesce("units", F.lit(0))).alias("units"))
    wanted = days.where(F.col("day") > F.date_sub("last", ahead)).select(
        "category", "weekday", F.col("day").alias("forecast_date"), "units",
        F.when(F.col("day") > F.col("last"), F.col("last")).otherwise(F.date_sub("last", ahead)).alias("known"))
    past = days.select("category", "weekday", "day", F.col("units").alias("before"))
    usable = (F.col("day") <= F.col("known")) & (F.col("day") > F.date_sub("known", 7 * weeks))
    return wanted.join(past, ["category", "weekday"]).groupBy("category", "forecast_date", "units").agg(
        F.coalesce(F.median(F.when(usable, F.col("before"))), F.lit(0.0)).alias("forecast_units"))


def category_demand_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecasts from all Silver orders, which are first added up by day and category."""
    orders = as_tables(spark, source).silver("orders")
    return forecast(stored(orders.groupBy("partition_date", category_of().alias("category")).agg(
        F.sum("quantity").cast("bigint").alias("units")), "daily-units"))
