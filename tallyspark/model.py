"""Data model: the raw feed's schema and the six tables of the sales store."""

from __future__ import annotations

import os
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The eleven text fields of a feed line, in file order.  Item i of each of the
# last six ';' lists describes purchase i of the line.
FEED_TEXT_FIELDS = [
    "name", "address", "city", "country", "region",
    "product_names", "product_categories", "category_descriptions",
    "unit_prices", "quantities", "order_dates",
]
LIST_FIELDS = FEED_TEXT_FIELDS[5:]

# Header names carried by line 0 of every delivered file, in field order.
FEED_HEADER = [
    "Name", "Address", "City", "Country", "Region", "ProductName",
    "ProductCategory", "ProductCategoryDescription", "ProductUnitPrice",
    "QuantityOrdered", "OrderDate",
]

# A landed feed: one row per line of a delivered file.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("received_at", T.TimestampType(), False),
    ]
    + [T.StructField(name, T.StringType(), True) for name in FEED_TEXT_FIELDS]
)

REGION_SCHEMA = T.StructType([
    T.StructField("region_id", T.LongType(), False),
    T.StructField("region", T.StringType(), False),
])
COUNTRY_SCHEMA = T.StructType([
    T.StructField("country_id", T.LongType(), False),
    T.StructField("country", T.StringType(), False),
    T.StructField("region_id", T.LongType(), False),
])
CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("first_name", T.StringType(), False),
    T.StructField("last_name", T.StringType(), False),
    T.StructField("address", T.StringType(), False),
    T.StructField("city", T.StringType(), False),
    T.StructField("country_id", T.LongType(), False),
])
CATEGORY_SCHEMA = T.StructType([
    T.StructField("category_id", T.LongType(), False),
    T.StructField("category", T.StringType(), False),
    T.StructField("category_description", T.StringType(), False),
])
PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType(), False),
    T.StructField("product_name", T.StringType(), False),
    T.StructField("unit_price", T.DoubleType(), False),
    T.StructField("category_id", T.LongType(), False),
])
ORDER_DETAIL_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType(), False),
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("product_id", T.LongType(), False),
    T.StructField("order_date", T.DateType(), False),
    T.StructField("quantity", T.LongType(), False),
])

# Store table name -> (schema, primary key).
STORE_TABLES = {
    "region_dim": (REGION_SCHEMA, "region_id"),
    "country_dim": (COUNTRY_SCHEMA, "country_id"),
    "customer_dim": (CUSTOMER_SCHEMA, "customer_id"),
    "category_dim": (CATEGORY_SCHEMA, "category_id"),
    "product_dim": (PRODUCT_SCHEMA, "product_id"),
    "order_detail": (ORDER_DETAIL_SCHEMA, "order_id"),
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("country_dim", "region_id", "region_dim", "region_id"),
    ("customer_dim", "country_id", "country_dim", "country_id"),
    ("product_dim", "category_id", "category_dim", "category_id"),
    ("order_detail", "customer_id", "customer_dim", "customer_id"),
    ("order_detail", "product_id", "product_dim", "product_id"),
]


@dataclass(frozen=True)
class Store:
    """The six tables of the sales store."""

    region_dim: DataFrame
    country_dim: DataFrame
    customer_dim: DataFrame
    category_dim: DataFrame
    product_dim: DataFrame
    order_detail: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def register_views(self, prefix: str = "") -> None:
        """Expose every table as a temporary view named ``prefix + name``."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(prefix + name)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``: ``name.parquet`` if present."""
    if "://" not in folder and not os.path.exists(os.path.join(folder, name + ".parquet")) \
            and os.path.exists(os.path.join(folder, name)):
        return os.path.join(folder, name)
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read store table ``name`` with its declared schema (no inference)."""
    return read_parts(spark, [table_path(folder, name)], name)


def read_parts(spark: SparkSession, paths: list[str], name: str) -> DataFrame:
    """Read store table ``name`` from the data sets that make it up."""
    schema, _ = STORE_TABLES[name]
    df = spark.read.parquet(*paths)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema])


def load_store(spark: SparkSession, folder: str) -> Store:
    """The store whose tables are Parquet data sets in ``folder``."""
    return Store(**{name: read_table(spark, folder, name) for name in STORE_TABLES})
