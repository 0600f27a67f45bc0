"""retaillake: Bronze-to-Silver retail data pipelines on Spark.

The library reads raw daily batches of an online shop (customers, products,
orders, payments and returns), stores them as date-partitioned Bronze
datasets, promotes each batch date to a cleaned Silver layer, and answers
data-quality and business questions over both layers. Every job is a lazy
Spark DataFrame plan built from built-in functions, so Catalyst prunes,
pushes down and codegens it, and the same code runs on a laptop or a
cluster.
"""

__all__ = ["schemas"]
