"""Customers who seem to have registered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retaillake.operators.groups import linked_groups
from retaillake.plans.tables import as_tables
from retaillake.session import stored


def one_edit_links(names: DataFrame) -> DataFrame:
    """Links (a, b) that join all names of one place at most one added, dropped or changed character apart.

    ``names`` has place, name and node, one row for each name of a place. Every name is hashed once without each
    of its characters. Names of equal length that agree without the same character differ
    in that one alone, and a name that another one becomes without a character is one edit away. Both are plain
    equalities, so no two names are ever compared, and names with a common beginning don't meet unless they are close.
    """
    def digest(text: F.Column) -> F.Column:
        return F.struct(F.xxhash64(text), F.xxhash64(F.lit(1), text))

    size = F.length("name")
    without = F.transform(F.sequence(F.lit(1), size), lambda i: digest(
        F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, size))))
    cut = stored(names.where(size > 0).select("place", "node", F.posexplode(without).alias("at", "rest")), "names-cut")
    hubs = cut.groupBy("place", "at", "rest").agg(F.min("node").alias("hub"), F.count("node").alias("n")).where("n > 1")
    changed = cut.join(hubs, ["place", "at", "rest"]).where("node != hub").select("node", "hub")
    whole = names.select("place", F.col("node").alias("hub"), digest(F.col("name")).alias("rest"))
    return changed.union(cut.join(whole, ["place", "rest"]).select("node", "hub")).distinct()


def same_customer_groups(spark: SparkSession, source: str) -> DataFrame:
    """Silver customers of the same place whose names are equal or linked by single typing errors.

    Equal names are brought together first, so a common name is one node however many customers have it.
    """
    place = F.struct("city", "state")
    customers = stored(as_tables(spark, source).silver("customers").where(
        "customer_name is not null and city is not null and state is not null").select(
        "customer_id", place.alias("place"), F.lower("customer_name").alias("name")), "customers")
    names = stored(customers.groupBy("place", "name").agg(
        F.min("customer_id").alias("node"), F.count("customer_id").alias("n")), "names")
    roots = linked_groups(one_edit_links(names))
    rooted = names.join(roots, "node", "left").withColumn("group_id", F.coalesce("root", "node"))
    sizes = rooted.groupBy("group_id").agg(F.sum("n").alias("group_size")).where("group_size > 1")
    return (customers.join(rooted.join(sizes, "group_id").select("place", "name", "group_id", "group_size"), ["place", "name"])
            .select("customer_id", "group_id", "group_size"))
