"""Repair jobs: a cleaned copy of the store, and purchases saved from rejected feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.text import WHITE_SPACE_CLASS, match_key
from tallyspark.model import Store
from tallyspark.plans import feed as feedplan
from tallyspark.plans.quality import with_missing
from tallyspark.sources.store import read_back, write_table

COUNTER_ID = 1  # walk-in customers, booked under one account


def persons(customer_dim: DataFrame) -> DataFrame:
    """``person_id`` of every customer: the smallest id with the same name, address and city.

    Names and addresses are compared normalized; a customer without an
    address is a person of its own.
    """
    address = F.trim(F.regexp_replace(match_key(F.col("address")), f"{WHITE_SPACE_CLASS}+", " "))
    keyed = customer_dim.select("customer_id", "city", address.alias("_address"),
                                match_key(F.concat_ws(" ", "first_name", "last_name")).alias("_name"))
    same = ["city", "_address", "_name"]
    first = keyed.where("_address != ''").groupBy(*same).agg(F.min("customer_id").alias("person_id"))
    return keyed.join(first, same, "left").select(
        "customer_id", F.coalesce("person_id", "customer_id").alias("person_id"))


def clean_store(store: Store, out: str) -> DataFrame:
    """Write a cleaned store under ``out`` and return its order lines.

    ``order_detail``: lines with a known customer and product, booked under
    one id per person, without repeats.  ``customer_dim``: one row per person.
    ``orphan_lines``: what was missing a customer or product.
    ``repeated_lines``: dropped repeats and the order that stands for each.
    """
    spark = store.order_detail.sparkSession
    people = persons(store.customer_dim).checkpoint(eager=True)
    write_table(store.customer_dim.join(people.where("customer_id = person_id"), "customer_id", "left_semi"),
                f"{out}/customer_dim")

    # Orphans keep their customer.  They and the counter's lines stand for themselves.
    one = people.groupBy("customer_id").agg(F.min("person_id").alias("person_id"))
    lines = with_missing(store, one).withColumn(
        "customer_id", F.when(F.col("missing").isNull(), F.col("person_id")).otherwise(F.col("customer_id"))).drop("person_id")
    alone = F.col("missing").isNotNull() | (F.col("customer_id") == COUNTER_ID)
    alike = Window.partitionBy("customer_id", "product_id", "order_date", "quantity", F.when(alone, F.col("order_id"))).orderBy("order_id")
    lines = lines.select("*", F.first("order_id").over(alike).alias("kept_order_id"),
                         (alone | (F.row_number().over(alike) == 1)).alias("_stays")).checkpoint(eager=True)
    columns = store.order_detail.columns
    write_table(lines.where("missing IS NOT NULL").select(*columns, "missing"), f"{out}/orphan_lines")
    cleaned = lines.where("missing IS NULL AND _stays").select(*columns)
    write_table(cleaned, f"{out}/order_detail")
    write_table(lines.where("missing IS NULL AND order_id != kept_order_id").select(*columns, "kept_order_id"), f"{out}/repeated_lines")
    return read_back(spark, f"{out}/order_detail", like=cleaned)


def _last_price(wanted: DataFrame, purchases: DataFrame) -> DataFrame:
    """``wanted`` lines with the price their product last had before them in feed order.

    Prices are first looked up within the file, then among the last prices of
    earlier files, so no group is longer than a file or the list of files.
    """
    rows = purchases.select("product_name", "feed_file", "line_no", "pos", "unit_price") \
        .join(wanted.select("product_name").distinct(), "product_name", "left_semi") \
        .unionByName(wanted.select("product_name", "feed_file", "line_no", F.lit(-1).cast("long").alias("pos"),
                                   F.lit(None).cast("double").alias("unit_price")).distinct())
    in_file = Window.partitionBy("product_name", "feed_file").orderBy("line_no", "pos") \
        .rowsBetween(Window.unboundedPreceding, -1)
    near = rows.withColumn("near", F.last("unit_price", ignorenulls=True).over(in_file)).where("pos = -1")
    priced = F.when(F.col("unit_price").isNotNull(), F.struct("line_no", "pos", "unit_price"))
    files = rows.groupBy("product_name", "feed_file").agg(F.max(priced)["unit_price"].alias("_last"))
    before = Window.partitionBy("product_name").orderBy("feed_file").rowsBetween(Window.unboundedPreceding, -1)
    far = files.select("product_name", "feed_file", F.last("_last", ignorenulls=True).over(before).alias("far"))
    return near.join(far, ["product_name", "feed_file"]).select(
        "product_name", "feed_file", "line_no", F.coalesce("near", "far").alias("last_price"))


def recovered_purchases(parsed: DataFrame, lost_path: str) -> DataFrame:
    """Good and mendable purchases of rejected lines, typed like accepted ones.

    A dashed date is read as it stands; a bad or missing price becomes the
    product's last accepted price before the line.  Purchases that stay lost
    are written to ``lost_path`` with their faults.
    """
    accepted = feedplan.purchases(feedplan.accepted_lines(parsed))
    reasons = lambda i: F.array_sort(F.array_distinct(F.transform(
        F.filter("_faults", lambda f: f["position"] == i), lambda f: f["reason"])))
    faulty = parsed.where(F.size("_faults") > 0).withColumn(
        "_items", F.transform("_items", lambda item, i: F.struct(item.alias("_item"), reasons(i).alias("_reasons"))))
    rows = faulty.select(
        "feed_file", "line_no", "name", "address", "city", "country", "region", F.posexplode("_items").alias("_pos", "_it"))
    item = lambda c: F.col(f"_it._item.{feedplan.ITEM_LISTS[c]}")
    has = lambda reason: F.array_contains("_it._reasons", reason)
    dashed = F.when(item("order_dates").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(item("order_dates"), "yyyy-MM-dd"))
    others = item("product_categories").isNull() | item("category_descriptions").isNull() \
        | item("quantities").isNull() | item("order_dates").isNull()
    typed = rows.select(
        "feed_file", "line_no", F.col("_pos").cast("long").alias("pos"), "name", "address", "city", "country", "region",
        item("product_names").alias("product_name"), item("product_categories").alias("category"),
        item("category_descriptions").alias("category_description"),
        F.when(~has("bad_price"), item("unit_prices").try_cast("double")).alias("unit_price"),
        item("quantities").try_cast("long").alias("quantity"),
        F.when(has("bad_date"), dashed).otherwise(F.try_to_date(item("order_dates"), "yyyyMMdd")).alias("order_date"),
        F.col("_it._reasons").alias("faults"), has("bad_date").alias("_date"),
        (has("bad_price") | item("unit_prices").isNull()).alias("_price"), (others | has("bad_quantity")).alias("_beyond"))
    wanted = typed.where("_price AND NOT _beyond AND order_date IS NOT NULL")
    mended = typed.join(_last_price(wanted, accepted), ["product_name", "feed_file", "line_no"], "left") \
        .withColumn("unit_price", F.when(F.col("_price"), F.col("last_price")).otherwise(F.col("unit_price"))) \
        .withColumn("_good", ~F.col("_beyond") & F.col("unit_price").isNotNull() & F.col("order_date").isNotNull()) \
        .checkpoint(eager=True)
    write_table(mended.where("NOT _good").select("feed_file", "line_no", "pos", "name", "product_name", "faults"), lost_path)
    how = F.when(F.col("_date") & F.col("_price"), "both").when(F.col("_date"), "date").when(F.col("_price"), "price").otherwise("none")
    return mended.where("_good").select(*feedplan.FEED_LINES_COLUMNS, how.alias("mended"))
