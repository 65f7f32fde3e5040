"""tallyspark: retail sales analytics on Spark.

The package turns a denormalized, tab-separated customer order feed into a
normalized sales store (region, country, customer, product category, product
and order line tables) and answers sales, customer and data-quality questions
over that store.  Every job is a DataFrame transformation: Spark plans,
partitions and shuffles the work.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
