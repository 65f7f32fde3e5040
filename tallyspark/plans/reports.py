"""The eleven sales reports over the store.

Revenue is always ``unit_price * quantity`` of a line whose product exists,
summed exactly as decimals and rounded half away from zero at the end.

Reports that need a customer's country or region first sum lines per
customer (and per period where the report needs one), then join the much
smaller per-customer sums to the customer's geography.  The aggregation is
partial on the map side, so the counter account, which holds about a tenth
of all lines, reaches the shuffle as one row per task and never skews a
join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import dates, money
from tallyspark.functions.text import full_name
from tallyspark.model import Store


def priced_lines(store: Store) -> DataFrame:
    """Order lines whose product exists, with exact ``amount`` and ``price``."""
    prices = store.product_dim.select("product_id", money.price("unit_price").alias("price"))
    return store.order_detail.join(prices, "product_id").withColumn(
        "amount", money.amount("price", "quantity"))


def customer_geography(store: Store) -> DataFrame:
    """customer_id with its country and region names (inner joins)."""
    countries = store.country_dim.join(store.region_dim, "region_id").select(
        "country_id", "country", "region")
    return store.customer_dim.select("customer_id", "country_id").join(countries, "country_id") \
        .select("customer_id", "country", "region")


def sales_by_customer(store: Store, *keys, extra: dict | None = None) -> DataFrame:
    """Priced lines summed per customer and ``keys`` (exact amount, line count, units)."""
    aggs = [F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("units")]
    grouped = priced_lines(store)
    if extra:
        grouped = grouped.select("*", *[v.alias(k) for k, v in extra.items()])
    return grouped.groupBy("customer_id", *keys).agg(*aggs)


def daily_sums(lines: DataFrame, product_dim: DataFrame, count: Column | None = None) -> DataFrame:
    """Order lines added up per customer and day: all that the reports over all customers need.

    ``lines`` counts all of them, ``priced`` those with a product; ``amount``
    is their exact sum and ``rounded`` the sum of amounts rounded line by line.
    Sums of several batches may be put together: reports add them up.  Few lines
    share a customer and day, so they are dealt out as they are: adding up
    before the shuffle would fill a task's memory and save little.
    """
    prices = product_dim.select("product_id", money.price("unit_price").alias("price"))
    amount = money.amount("price", "quantity")
    return lines.repartition("customer_id", "order_date").join(prices, "product_id", "left").groupBy("customer_id", "order_date").agg(
        F.sum(F.lit(1) if count is None else count).cast("long").alias("lines"), F.count(amount).alias("priced"),
        F.sum(amount).alias("amount"), F.sum(F.round(amount, 0)).alias("rounded"))


@dataclass(frozen=True)
class Sums:
    """Order lines added up in steps, so that a report reads no more rows than it needs.

    ``days`` are ``daily_sums``; the others hold the exact ``amount`` of priced
    lines per customer and quarter, per customer, and per country with its region.
    """

    days: DataFrame
    quarters: DataFrame
    customers: DataFrame
    countries: DataFrame


def quarter_sums(priced: DataFrame) -> DataFrame:
    """Amounts per customer and quarter; ``order_date`` is the quarter's first day."""
    return priced.groupBy("customer_id", F.trunc("order_date", "quarter").alias("order_date")).agg(F.sum("amount").alias("amount"))


def customer_sums(priced: DataFrame) -> DataFrame:
    return priced.groupBy("customer_id").agg(F.sum("amount").alias("amount"))


def country_sums(store: Store, customers: DataFrame) -> DataFrame:
    return customers.join(customer_geography(store), "customer_id").groupBy("region", "country").agg(F.sum("amount").alias("amount"))


def _geo_totals(store: Store, sums: Sums | None) -> DataFrame:
    return country_sums(store, customer_sums(priced_lines(store))) if sums is None else sums.countries


def geo_sales(store: Store, *keys, extra: dict | None = None) -> DataFrame:
    """Per-customer sums of priced lines joined to country and region."""
    return sales_by_customer(store, *keys, extra=extra).join(customer_geography(store), "customer_id")


def customer_id_for_name(store: Store, name: str) -> int | None:
    """Highest customer id whose full name equals ``name`` exactly.

    The name is matched through every way it can split into first and last
    name, an OR of equalities that reaches the Parquet scan as a filter.
    """
    cond = (F.col("first_name") == name) & (F.col("last_name") == "")
    for k, ch in enumerate(name):
        if ch == " " and name[k + 1:] != "":
            cond = cond | ((F.col("first_name") == name[:k]) & (F.col("last_name") == name[k + 1:]))
    row = store.customer_dim.where(cond).agg(F.max("customer_id").alias("id")).first()
    return None if row is None else row["id"]


def customer_order_lines(store: Store, name: str) -> DataFrame:
    """Every priced line of the customer named ``name``, with its total."""
    cid = customer_id_for_name(store, name)
    od = store.order_detail.where(F.lit(False) if cid is None else (F.col("customer_id") == F.lit(cid)))
    prices = store.product_dim.select("product_id", "product_name", "unit_price")
    return od.join(prices, "product_id").select(
        F.lit(name).alias("Name"),
        F.col("product_name").alias("ProductName"),
        dates.iso_date("order_date").alias("OrderDate"),
        F.col("unit_price").alias("ProductUnitPrice"),
        F.col("quantity").alias("QuantityOrdered"),
        money.rounded(money.amount("unit_price", "quantity"), 2).alias("Total"),
    )


def customer_total(store: Store, name: str) -> DataFrame:
    """Exactly one row: the named customer's spend, or nulls without lines."""
    cid = customer_id_for_name(store, name)
    lines = priced_lines(store).where(
        F.lit(False) if cid is None else (F.col("customer_id") == F.lit(cid)))
    total = F.sum("amount")
    return lines.agg(
        F.when(total.isNotNull(), F.lit(name)).alias("Name"),
        money.rounded(total, 2).alias("Total"))


# The reports below cover all customers.  Given ``sums``, they read those instead of
# the order lines.

def customer_totals(store: Store, sums: Sums | None = None) -> DataFrame:
    """Spend per customer id, named by the customer's full name."""
    per = customer_sums(priced_lines(store)) if sums is None else sums.customers
    names = store.customer_dim.select("customer_id", full_name("first_name", "last_name").alias("Name"))
    return per.join(names, "customer_id").select(
        "Name", money.rounded("amount", 2).alias("Total"), "customer_id"
    ).orderBy(F.desc("Total"), "customer_id").drop("customer_id")


def region_totals(store: Store, sums: Sums | None = None) -> DataFrame:
    return _geo_totals(store, sums).groupBy(F.col("region").alias("Region")).agg(
        money.rounded(F.sum("amount"), 2).alias("Total")).orderBy(F.desc("Total"), "Region")


def country_totals(store: Store, sums: Sums | None = None) -> DataFrame:
    return _geo_totals(store, sums).groupBy(F.col("country").alias("Country")).agg(
        money.rounded(F.sum("amount"), 0).alias("CountryTotal")).orderBy(F.desc("CountryTotal"), "Country")


def country_rank_in_region(store: Store, sums: Sums | None = None) -> DataFrame:
    """Dense rank of countries by rounded revenue within their region.

    The window's partitions hold one region's countries, a few dozen rows.
    """
    totals = _geo_totals(store, sums).groupBy(F.col("region").alias("Region"), F.col("country").alias("Country")) \
        .agg(money.rounded(F.sum("amount"), 0).alias("CountryTotal"))
    rank = F.dense_rank().over(Window.partitionBy("Region").orderBy(F.desc("CountryTotal")))
    return totals.withColumn("CountryRegionalRank", rank.cast("long")).orderBy("Region", "CountryRegionalRank", "Country")


def top_country_per_region(store: Store, sums: Sums | None = None) -> DataFrame:
    return country_rank_in_region(store, sums).where(F.col("CountryRegionalRank") == 1)


def _quarters(store: Store, sums: Sums | None) -> DataFrame:
    return quarter_sums(priced_lines(store)) if sums is None else sums.quarters


def _quarter_names() -> list[Column]:
    """Names for the first day of a quarter, by which rows are sorted and ranked before."""
    return [dates.quarter_label("order_date").alias("Quarter"), dates.year("order_date").alias("Year")]


def customer_quarterly_sales(store: Store, sums: Sums | None = None) -> DataFrame:
    """Spend per customer id per calendar quarter; customers are not looked up."""
    return _quarters(store, sums).orderBy("order_date", "customer_id").select(
        *_quarter_names(), F.col("customer_id").alias("CustomerID"), money.rounded("amount", 0).alias("Total"))


def top_customers_per_quarter(store: Store, sums: Sums | None = None, n: int = 5) -> DataFrame:
    """Best ``n`` customers per quarter by rounded spend, gapped ranks, ties kept.

    A rank filter lets Spark cut each quarter to its top rows inside every
    map task (a window group limit) before the shuffle, so a quarter's
    customers never gather in one task.
    """
    rank = F.rank().over(Window.partitionBy("order_date").orderBy(F.desc("Total")))
    totals = _quarters(store, sums).select("order_date", F.col("customer_id").alias("CustomerID"), money.rounded("amount", 0).alias("Total"))
    return totals.withColumn("CustomerRank", rank.cast("long")).where(F.col("CustomerRank") <= n) \
        .select(*_quarter_names(), "CustomerID", "Total", "CustomerRank").orderBy("Year", "Quarter", "CustomerRank", "CustomerID")


def monthly_sales_rank(store: Store, sums: Sums | None = None) -> DataFrame:
    """Calendar months ranked by sales pooled over years; lines rounded first."""
    lines = priced_lines(store).withColumn("rounded", F.round("amount", 0)) if sums is None else sums.days.where("priced > 0")
    per_day = lines.groupBy("order_date").agg(F.sum("rounded").alias("rounded"))
    per_month = per_day.groupBy(dates.month_name("order_date").alias("Month")).agg(
        F.sum("rounded").cast("double").alias("Total"))
    # At most twelve rows reach this window.
    rank = F.rank().over(Window.orderBy(F.desc("Total")))
    return per_month.withColumn("TotalRank", rank.cast("long"))


# Stands for a missing day, behind all others.
NO_DAY = 2**31 - 1


def max_days_without_order(store: Store, sums: Sums | None = None) -> DataFrame:
    """Each customer's longest gap between consecutive order lines.

    Lines of one day are reduced to one row with their count first: a gap
    between lines of the same day is 0 and the largest gap always lies
    between consecutive distinct dates.  A customer's window then holds at
    most one row per calendar day, however many lines the customer has.
    """
    days = store.order_detail.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("lines")) if sums is None \
        else sums.days.where("lines > 0").select("customer_id", "order_date", "lines")
    prev = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    days = days.withColumn("prev", prev)
    # A first day with several lines holds a zero gap to itself.
    days = days.select(
        "customer_id", "order_date",
        F.when(F.col("prev").isNotNull(), F.col("prev"))
        .when(F.col("lines") > 1, F.col("order_date")).alias("prev"),
        F.when(F.col("prev").isNotNull(), F.datediff("order_date", "prev"))
        .when(F.col("lines") > 1, F.lit(0)).alias("gap"),
    )
    # The longest gap, of equal ones the earliest.  Gap and day share one number, the gap in
    # its upper half (-1: none): its maximum is found without sorting.
    early = F.coalesce(-F.unix_date("order_date"), F.lit(NO_DAY)).cast("long") + 2**31
    best = days.groupBy("customer_id").agg(
        F.max(F.shiftleft(F.coalesce("gap", F.lit(-1)).cast("long"), 32) + early).alias("_best"))
    days_before = F.shiftright("_best", 32).cast("int")
    day = (F.lit(2**31) - F.col("_best").bitwiseAND(F.lit(2**32 - 1))).cast("int")
    best = best.select("customer_id", F.when(days_before >= 0, days_before).alias("gap"),
                       F.when(day != -NO_DAY, F.date_from_unix_date(day)).alias("order_date")) \
        .withColumn("prev", F.date_sub("order_date", F.col("gap")))
    countries = store.country_dim.select("country_id", F.col("country").alias("Country"))
    return (
        best.join(store.customer_dim, "customer_id")
        .join(countries, "country_id", "left")
        .select(
            F.col("customer_id").alias("CustomerID"),
            F.col("first_name").alias("FirstName"),
            F.col("last_name").alias("LastName"),
            "Country",
            dates.iso_date("order_date").alias("OrderDate"),
            dates.iso_date("prev").alias("PreviousOrderDate"),
            F.col("gap").cast("double").alias("MaxDaysWithoutOrder"),
        )
        # Sorting reads its input twice, first to find its ranges.  Behind a shuffle of
        # their own the gaps are not worked out twice.
        .repartition("CustomerID", "OrderDate")
        .orderBy(F.desc_nulls_last("MaxDaysWithoutOrder"), "CustomerID")
    )
