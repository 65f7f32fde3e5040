"""Normalize accepted feed lines into the six store tables.

Ids are dense, 1-based and follow a documented sort order, so a rebuilt
table is identical whatever the partitioning of the input.  Feed order
(feed_file, then line_no, then purchase position) breaks ties and decides
which line "comes first".
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import first_name, full_name, last_name
from tallyspark.model import Store
from tallyspark.operators.dense_ids import assign_dense_ids, running_total
from tallyspark.operators.keymap import key_map
from tallyspark.operators.lookup import required
from tallyspark.plans import feed as feedplan


def build_region(lines: DataFrame) -> DataFrame:
    """Distinct region texts of accepted lines, ids in binary name order."""
    return assign_dense_ids(lines.select("region").distinct(), ["region"], "region_id")


def build_country(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per country, with the region of its first line in feed order."""
    first_region = lines.groupBy("country").agg(
        F.min_by("region", F.struct("feed_file", "line_no")).alias("region"))
    tied = first_region.join(regions, "region").select("country", "region_id")
    return assign_dense_ids(tied, ["country"], "country_id")


def customer_lines(lines: DataFrame, countries: DataFrame) -> DataFrame:
    """Customers with the feed line each comes from (internal form).

    One customer per accepted line; ids by first name, then feed order.
    ``purchases`` counts what the line bought.
    """
    split = lines.select(
        "feed_file", "line_no", "name",
        first_name("name").alias("first_name"), last_name("name").alias("last_name"),
        "address", "city", "country", F.size("_items").cast("long").alias("purchases"))
    located = split.join(countries.select("country", "country_id"), "country")
    return assign_dense_ids(located, ["first_name", "feed_file", "line_no"], "customer_id")


CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "address", "city", "country_id"]


def build_customer(lines: DataFrame, countries: DataFrame) -> DataFrame:
    return customer_lines(lines, countries).select(*CUSTOMER_COLUMNS)


def build_product_category(purchases: DataFrame) -> DataFrame:
    """Distinct categories with the description of their last purchase."""
    last_desc = purchases.groupBy("category").agg(
        F.max_by("category_description", F.struct("feed_file", "line_no", "pos"))
        .alias("category_description"))
    return assign_dense_ids(last_desc, ["category"], "category_id")


def build_product(purchases: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct (name, price, category id) triples; ids by name, price, category id.

    A purchase whose category is unknown stops the build.
    """
    triples = purchases.select("product_name", "unit_price", "category").distinct()
    keyed = required(triples, categories, "category", "category_id", "category") \
        .select("product_name", "unit_price", "category_id")
    ided = assign_dense_ids(keyed, ["product_name", "unit_price", "category_id"], "product_id")
    return ided.select("product_id", "product_name", "unit_price", "category_id")


def build_order_detail(purchases: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One order line per purchase; ids by customer id, then feed order.

    A line's customer is the highest customer id with the line's full name.
    The name lookup runs once per feed line (not per purchase) and purchases
    then join on the unique line key, so a name shared by a tenth of all
    lines never concentrates purchases in one task.  Only the lines are put in
    order: a line's purchases follow each other, so their ids count on from the
    purchases of earlier lines.  A purchase whose line or product is unknown
    stops the build.
    """
    owners = key_map(customers, full_name("first_name", "last_name"), "customer_id", "name")
    line_owner = customers.select("feed_file", "line_no", "name", "purchases").join(owners, "name")
    starts = running_total(line_owner, ["customer_id", "feed_file", "line_no"], {"_upto": "purchases"}) \
        .select("feed_file", "line_no", "customer_id", (F.col("_upto") - F.col("purchases")).alias("_before"))
    product_ids = key_map(products, "product_name", "product_id")
    bought = purchases.select("feed_file", "line_no", "pos", "name", "product_name", "order_date", "quantity") \
        .join(starts, ["feed_file", "line_no"], "left")
    unknown = F.raise_error(F.concat(F.lit("unknown customer: "), F.col("name"))).cast("bigint")
    owned = bought.withColumn("customer_id", F.when(F.col("customer_id").isNotNull(), F.col("customer_id")).otherwise(unknown))
    resolved = required(owned.drop("name"), product_ids, "product_name", "product_id", "product")
    order_id = (F.col("_before") + F.col("pos") + 1).alias("order_id")
    return resolved.select(order_id, "customer_id", "product_id", "order_date", "quantity")


@dataclass(frozen=True)
class Normalized:
    """The six built tables plus what the load reports about the feed."""

    store: Store
    rejected: DataFrame


def prepare_feed(feed: DataFrame, persist: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Scan and check a feed once: (parsed lines, accepted lines, purchases).

    With ``persist`` the parsed lines are checkpointed, so the six builds
    share one scan and one de-duplication shuffle of the raw feed.
    """
    parsed = feedplan.parse_lines(feedplan.feed_scan(feed))
    if persist:
        parsed = parsed.checkpoint(eager=True)
    accepted = feedplan.accepted_lines(parsed)
    return parsed, accepted, feedplan.purchases(accepted)


def normalize(feed: DataFrame) -> Normalized:
    """Build all six tables from one raw feed."""
    parsed, accepted, bought = prepare_feed(feed)
    regions = build_region(accepted)
    countries = build_country(accepted, regions)
    cust = customer_lines(accepted, countries)
    categories = build_product_category(bought)
    products = build_product(bought, categories)
    orders = build_order_detail(bought, cust, products)
    store = Store(
        region_dim=regions, country_dim=countries, customer_dim=cust.select(*CUSTOMER_COLUMNS),
        category_dim=categories, product_dim=products, order_detail=orders)
    return Normalized(store=store, rejected=feedplan.rejected_lines(parsed))
