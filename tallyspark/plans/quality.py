"""Data-quality jobs over the raw feed and the store.

Feed-side checks explain the choices the load makes (which region a
country keeps, which price a product keeps, which description a category
keeps).  Store-side checks find repeated and orphaned order lines, names
that need cleaning and broken keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import money
from tallyspark.functions.dates import month_start, utc_date
from tallyspark.functions.text import (
    DOUBLE_WHITE_SPACE, OUTER_WHITE_SPACE, full_name, is_nfc, match_key)
from tallyspark.model import FEED_TEXT_FIELDS, FOREIGN_KEYS, STORE_TABLES, Store
from tallyspark.operators.typing_errors import typing_error_pairs
from tallyspark.plans import feed as feedplan


# Feed-side ---------------------------------------------------------------------

def country_region_conflicts(accepted: DataFrame) -> DataFrame:
    """Countries reported under several regions, with line counts and the first region."""
    pairs = accepted.groupBy("country", "region").agg(
        F.count(F.lit(1)).alias("lines"), F.min(F.struct("feed_file", "line_no")).alias("_first"))
    # A country's window holds one row per region it was reported under.
    per_country = Window.partitionBy("country")
    return pairs.withColumn("_regions", F.count(F.lit(1)).over(per_country)) \
        .withColumn("first", F.col("_first") == F.min("_first").over(per_country)) \
        .where(F.col("_regions") >= 2).select("country", "region", "lines", "first") \
        .orderBy("country", "region")


def product_price_conflicts(purchases: DataFrame) -> DataFrame:
    """Product names sold at several prices or under several categories."""
    per = purchases.groupBy("product_name").agg(
        F.array_sort(F.collect_set("unit_price")).alias("_prices"),
        F.array_sort(F.collect_set("category")).alias("categories"),
        F.count(F.lit(1)).alias("purchases"), F.max("unit_price").alias("_kept"))
    return per.where((F.size("_prices") >= 2) | (F.size("categories") >= 2)).select(
        "product_name", F.col("_prices").alias("prices"),
        "categories", "purchases", F.col("_kept").alias("kept_price"),
    ).orderBy("product_name")


def category_description_conflicts(purchases: DataFrame) -> DataFrame:
    """Categories described in several ways, with the description the load keeps."""
    per = purchases.groupBy("category").agg(
        F.array_sort(F.collect_set("category_description")).alias("descriptions"),
        F.max_by("category_description", F.struct("feed_file", "line_no", "pos")).alias("kept"))
    return per.where(F.size("descriptions") >= 2).orderBy("category")


def late_feed_purchases(purchases_with_arrival: DataFrame, days: int = 7) -> DataFrame:
    """Purchases that arrived more than ``days`` days after their order date."""
    p = purchases_with_arrival.withColumn("received_date", utc_date("received_at"))
    p = p.withColumn("days_late", F.datediff("received_date", "order_date").cast("long"))
    return p.where(F.col("days_late") > days).select(
        "feed_file", "line_no", "pos", "order_date", "received_date", "days_late")


def price_change_history(purchases_with_arrival: DataFrame) -> DataFrame:
    """Each price a product name carried, with its first and last arrival."""
    return purchases_with_arrival.groupBy("product_name", "unit_price").agg(
        F.min("received_at").alias("first_arrival"), F.max("received_at").alias("last_arrival"),
        F.count(F.lit(1)).alias("purchases"))


def load_revenue_reconciliation(purchases: DataFrame) -> DataFrame:
    """Revenue by the prices customers paid against revenue as the store books it, per month.

    The store keeps one price per product name, the highest.  Purchases are
    summed per name, price and month first, which leaves few rows per name.
    """
    per = purchases.groupBy("product_name", "unit_price", month_start("order_date").alias("month")).agg(
        F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("n"))
    per = per.withColumn("_kept", F.max("unit_price").over(Window.partitionBy("product_name")))
    paid, booked = F.sum(money.amount("unit_price", "units")), F.sum(money.amount("_kept", "units"))
    return per.groupBy("month").agg(
        F.sum("n").alias("purchases"),
        F.sum(F.when(F.col("unit_price") != F.col("_kept"), F.col("n")).otherwise(0)).alias("repriced"),
        money.rounded(paid, 2).alias("paid"), money.rounded(booked, 2).alias("booked"),
        money.rounded(booked - paid, 2).alias("difference"))


def column_profile(feed: DataFrame) -> DataFrame:
    """Rows, nulls, empties, distinct values and lengths of every raw text column.

    The eleven columns are unpivoted into (column, value) rows and counted
    per distinct value first, a partial aggregate, then per column.
    """
    long = feed.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in FEED_TEXT_FIELDS
    ])).alias("_cv")).select("_cv.column_name", "_cv.value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    length = F.length("value").cast("long")
    out = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("value") == "", F.col("n")).otherwise(0)).alias("empties"),
        F.count("value").alias("distinct_values"),
        F.min(length).alias("min_length"), F.max(length).alias("max_length"))
    return out.select("column_name", *[F.col(c).cast("long").alias(c) for c in
                                       ["rows", "nulls", "empties", "distinct_values", "min_length", "max_length"]])


def feed_file_summary(feed: DataFrame) -> DataFrame:
    """Per delivered file: deliveries, raw rows, data lines, rejected lines, purchases."""
    raw = feed.groupBy("feed_file").agg(
        F.count_distinct(F.when(F.col("line_no") == 0, F.col("received_at"))).alias("deliveries"),
        F.count(F.lit(1)).alias("raw_rows"), F.min("received_at").alias("first_received"))
    parsed = feedplan.parse_lines(feedplan.feed_scan(feed))
    lines = parsed.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.size("_faults") > 0).alias("rejected"),
        F.sum(F.when(F.size("_faults") == 0, F.size("_items")).otherwise(0)).alias("purchases"))
    zero = F.lit(0).cast("long")
    return raw.join(lines, "feed_file", "left").select(
        "feed_file", F.col("deliveries").cast("long").alias("deliveries"), "raw_rows",
        F.coalesce("data_lines", zero).alias("data_lines"), F.coalesce("rejected", zero).alias("rejected"),
        F.coalesce(F.col("purchases").cast("long"), zero).alias("purchases"), "first_received",
    ).orderBy("feed_file")


# Store-side --------------------------------------------------------------------

def duplicate_order_lines(store: Store) -> DataFrame:
    """(customer, product, date, quantity) held by several order lines."""
    keys = ["customer_id", "product_id", "order_date", "quantity"]
    # Few keys repeat: only their ids are listed.
    copies = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return store.order_detail.dropna(subset=keys).withColumn("copies", copies).where("copies > 1").groupBy(*keys, "copies") \
        .agg(F.array_sort(F.collect_list("order_id")).alias("order_ids")).orderBy(*keys)


def with_missing(store: Store, persons: DataFrame | None = None) -> DataFrame:
    """Order lines with what they lack: ``missing`` is customer, product, both or null.

    With ``persons``, which has one row per customer, a line also gets its customer's ``person_id``.
    The customers are hashed and the lines only stream past them: an account that
    holds a large share of all lines needs no more memory than others.
    """
    known_c = store.customer_dim.select("customer_id").distinct().withColumn("person_id", F.col("customer_id")) if persons is None else persons
    known_p = store.product_dim.select("product_id").distinct().withColumn("_p", F.lit(True))
    j = store.order_detail.join(known_p, "product_id", "left").join(known_c.hint("shuffle_hash"), "customer_id", "left")
    missing = F.when(F.col("person_id").isNull() & F.col("_p").isNull(), "both") \
        .when(F.col("person_id").isNull(), "customer").when(F.col("_p").isNull(), "product")
    return j.select("order_id", "customer_id", "product_id", "order_date", "quantity", missing.alias("missing"),
                    *([] if persons is None else ["person_id"]))


def orphan_order_lines(store: Store) -> DataFrame:
    """Order lines whose customer or product does not exist, with what is missing."""
    return with_missing(store).where(F.col("missing").isNotNull())


def namesake_customers(customer_dim: DataFrame) -> DataFrame:
    """Groups of customers whose names match after normalizing case, spacing and form."""
    keyed = customer_dim.select(
        "customer_id", match_key(F.concat_ws(" ", "first_name", "last_name")).alias("match_key"),
        full_name("first_name", "last_name").alias("_name"))
    per = keyed.groupBy("match_key").agg(
        F.count(F.lit(1)).alias("customers"),
        F.array_sort(F.collect_list("customer_id")).alias("customer_ids"),
        F.countDistinct("_name").alias("spellings"))
    return per.where(F.col("customers") >= 2).orderBy("match_key")


def misspelt_customers(customer_dim: DataFrame) -> DataFrame:
    """Pairs of customers in one city whose names are a single typing error apart.

    Distinct names are compared, so namesakes meet nobody twice.
    """
    place = ["country_id", "city"]
    keyed = customer_dim.select("customer_id", *place, match_key(F.concat_ws(" ", "first_name", "last_name")).alias("name")) \
        .checkpoint(eager=True)
    named = lambda side: keyed.select(*place, F.col("name").alias(f"name_{side}"), F.col("customer_id").alias(side))
    met = typing_error_pairs(keyed, "name", place).join(named("a"), [*place, "name_a"]).join(named("b"), [*place, "name_b"])
    first = F.col("a") < F.col("b")
    either = lambda x, y: F.when(first, F.col(x)).otherwise(F.col(y))
    return met.select(F.least("a", "b").alias("customer_a"), F.greatest("a", "b").alias("customer_b"),
                      either("name_a", "name_b").alias("name_a"), either("name_b", "name_a").alias("name_b")) \
        .orderBy("customer_a", "customer_b")


def non_normalized_names(customer_dim: DataFrame) -> DataFrame:
    """Customers whose names are not NFC, carry outer or doubled spaces, or lack a first name."""
    first, last = F.col("first_name"), F.col("last_name")
    issues = F.array(
        F.when(~is_nfc(first) | ~is_nfc(last), F.lit("not_nfc")),
        F.when(first.rlike(OUTER_WHITE_SPACE) | last.rlike(OUTER_WHITE_SPACE), F.lit("outer_space")),
        F.when(first.rlike(DOUBLE_WHITE_SPACE) | last.rlike(DOUBLE_WHITE_SPACE), F.lit("double_space")),
        F.when(first == "", F.lit("empty_first")),
    )
    return customer_dim.select("customer_id", "first_name", "last_name",
                               F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue")) \
        .orderBy("customer_id", "issue")


def order_line_checks(store: Store) -> DataFrame:
    """One row, from one scan: whether order ids may repeat, rows with a null, and rows with unmatched customers and products.

    Lines are counted per customer, per product and per 64 order ids, whose bits tell
    how many distinct ones there are.  Only these counts are shuffled and looked up, so an
    account that holds a large share of all lines is one row.
    """
    lines = store.order_detail
    ids, customers, products = range(3)
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in lines.columns])
    key = lambda kind, col: F.struct(F.lit(kind).alias("kind"), col.alias("key"))
    counts = lines.select(
        "order_id", any_null.alias("_null"),
        F.explode(F.array(key(ids, F.shiftright("order_id", 6)), key(customers, F.col("customer_id")), key(products, F.col("product_id")))).alias("_k")) \
        .groupBy("_k.kind", "_k.key").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if("_null").alias("nulls"),
            F.bit_or(F.expr("shiftleft(1L, cast(order_id & 63 AS int))")).alias("bits"))
    known = store.customer_dim.select(F.lit(customers).alias("kind"), F.col("customer_id").alias("key")) \
        .unionByName(store.product_dim.select(F.lit(products).alias("kind"), F.col("product_id").alias("key"))).distinct().withColumn("_known", F.lit(True))
    total = lambda which, what: F.coalesce(F.sum(F.when(which, F.col(what))), F.lit(0))
    lost = lambda kind: (F.col("kind") == kind) & F.col("key").isNotNull() & F.col("_known").isNull()
    crowded = (F.col("kind") == ids) & (F.col("rows") > F.coalesce(F.bit_count("bits"), F.lit(0)))
    return counts.join(known, ["kind", "key"], "left").agg(
        F.coalesce(F.bool_or(crowded), F.lit(False)).alias("crowded"), total(F.col("kind") == ids, "nulls").alias("nulls"),
        total(lost(customers), "rows").alias("fk:customer_id"), total(lost(products), "rows").alias("fk:product_id"))


def _order_line_violations(store: Store) -> list[tuple[str, str, int]]:
    fks = ["fk:customer_id", "fk:product_id"]
    total = order_line_checks(store).first()
    # Ids are looked at one by one only if some range holds fewer of them than rows.
    repeated = 0
    if total["crowded"]:
        copies = store.order_detail.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        repeated = copies.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return [("order_detail", "pk_unique", repeated), ("order_detail", "not_null", total["nulls"]), *[("order_detail", c, total[c]) for c in fks]]


def integrity_audit(store: Store) -> DataFrame:
    """Primary-key, not-null and foreign-key violations per table and rule."""
    tables = store.tables()
    parts = [store.order_detail.sparkSession.createDataFrame(
        _order_line_violations(store), "table_name string, rule string, violations bigint")]
    for name, (schema, pk) in STORE_TABLES.items():
        if name == "order_detail":
            continue
        df = tables[name]
        any_null = reduce(lambda a, b: a | b, [F.col(f.name).isNull() for f in schema])
        per_key = df.groupBy(pk).agg(F.count(F.lit(1)).alias("n"), F.count_if(any_null).alias("nulls"))
        zero = F.lit(0).cast("long")
        parts.append(per_key.agg(
            F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), zero).alias("repeated"),
            F.coalesce(F.sum("nulls"), zero).alias("nulls"),
        ).select(F.lit(name).alias("table_name"), F.stack(
            F.lit(2), F.lit("pk_unique"), F.col("repeated"), F.lit("not_null"), F.col("nulls")).alias("rule", "violations")))
    for child, col, parent, pcol in FOREIGN_KEYS:
        if child == "order_detail":
            continue
        keys = tables[parent].select(F.col(pcol).alias(col)).distinct()
        missing = tables[child].where(F.col(col).isNotNull()).join(keys, col, "left_anti") \
            .agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
                F.lit(child).alias("table_name"), F.lit(f"fk:{col}").alias("rule"), "violations")
        parts.append(missing)
    return reduce(DataFrame.unionByName, parts)
