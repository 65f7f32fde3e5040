"""Marketing jobs: customers about to leave, target groups and store traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import dates, money
from tallyspark.model import Store
from tallyspark.operators.dense_ids import count_before
from tallyspark.plans.reports import priced_lines


def customer_churn_risk(store: Store, factor: float = 3.0) -> DataFrame:
    """Customers silent for more than ``factor`` times their usual gap between order days.

    The usual gap is the exact median.  A customer's distinct order days fit
    one array: there are never more than the calendar has.
    """
    lines = store.order_detail
    today = lines.agg(F.max("order_date")).first()[0]
    per = lines.groupBy("customer_id").agg(F.array_sort(F.collect_set("order_date")).alias("_days")) \
        .where(F.size("_days") >= 3)
    later, earlier = F.slice("_days", F.lit(2), F.size("_days") - 1), F.slice("_days", F.lit(1), F.size("_days") - 1)
    per = per.select("customer_id", F.element_at("_days", -1).alias("last_order"),
                     F.array_sort(F.zip_with(later, earlier, F.datediff)).alias("_gaps"))
    middle = lambda up: F.get("_gaps", F.floor((F.size("_gaps") - up) / 2).cast("int"))
    per = per.select("customer_id", "last_order",
                     F.datediff(F.lit(today).cast("date"), "last_order").cast("long").alias("days_since_last"),
                     ((middle(1) + middle(0)) / 2).alias("usual_gap")) \
        .where(F.col("days_since_last") > factor * F.col("usual_gap"))
    countries = store.country_dim.select("country_id", "country")
    return per.join(store.customer_dim, "customer_id").join(countries, "country_id", "left").select(
        "customer_id", "first_name", "last_name", "country", "last_order", "days_since_last", "usual_gap",
        (F.col("days_since_last") / F.col("usual_gap")).alias("overdue_ratio"))


def demographic_segments(store: Store, levels: int = 3) -> DataFrame:
    """Customers by country, city and spend level, with each segment's favourite category.

    Lines are summed per customer and category first.  Each customer then
    carries one small array of category sums, so the segment's size, revenue
    and favourite come from a single pass.
    """
    products = store.product_dim.select("product_id", "category_id", money.price("unit_price").alias("price"))
    sums = store.order_detail.join(products, "product_id") \
        .groupBy("customer_id", "category_id").agg(F.sum(money.amount("price", "quantity")).alias("amount"))
    places = store.customer_dim.select("customer_id", "city", "country_id") \
        .join(store.country_dim, "country_id", "left").join(store.region_dim, "region_id", "left")
    per = sums.groupBy("customer_id").agg(
        F.sum("amount").alias("spend"), F.collect_list(F.struct("category_id", "amount")).alias("_sums")) \
        .join(places.select("customer_id", "region", "country", "city"), "customer_id").checkpoint(eager=True)
    n = per.count()
    level = (F.floor(F.col("_below") * levels / F.lit(max(n, 1))) + 1).cast("long")
    spread = count_before(per, "spend", "_below").select(
        "region", "country", "city", level.alias("spend_level"), F.posexplode("_sums").alias("_i", "_s"))
    place = ["region", "country", "city", "spend_level"]
    by_category = spread.groupBy(*place, F.col("_s.category_id").alias("category_id")).agg(
        F.count_if(F.col("_i") == 0).alias("customers"), F.sum("_s.amount").alias("amount")) \
        .join(store.category_dim.select("category_id", "category"), "category_id", "left")
    best = F.min(F.when(F.col("category").isNotNull(), F.struct((-F.col("amount")).alias("loss"), "category")))
    return by_category.groupBy(*place).agg(
        F.sum("customers").alias("customers"), money.rounded(F.sum("amount"), 2).alias("revenue"),
        best["category"].alias("top_category"))


def store_performance(store: Store, order_store: DataFrame, footfall: DataFrame) -> DataFrame:
    """Sales against visitors per shop and month.

    ``revenue`` and ``lines`` cover all sales of the month.  The two ratios
    compare only days with a visitor count, so a broken counter doesn't
    flatter a shop; they are null where nobody was counted.
    """
    sales = priced_lines(store).join(order_store, "order_id").groupBy("store_id", F.col("order_date").alias("day")).agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n"))
    # A day delivered twice has equal counts.
    counted = footfall.groupBy("store_id", "day").agg(F.max("visitors").alias("visitors"))
    days = sales.join(counted, ["store_id", "day"], "full")
    seen = F.col("visitors").isNotNull()
    zero = F.lit(0).cast(money.PRICE)
    per = days.groupBy("store_id", dates.month_start("day").alias("month")).agg(
        F.coalesce(F.sum("amount"), zero).alias("amount"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("lines"),
        F.sum("visitors").alias("visitors"), F.count("visitors").alias("counted_days"),
        F.coalesce(F.sum(F.when(seen, F.col("amount"))), zero).cast("double").alias("_amount"),
        F.coalesce(F.sum(F.when(seen, F.col("n"))), F.lit(0)).alias("_lines"))
    visitors = F.when(F.col("visitors") > 0, F.col("visitors"))
    return per.select("store_id", "month", money.rounded("amount", 2).alias("revenue"), "lines", "visitors", "counted_days",
                      (F.col("_amount") / visitors).alias("revenue_per_visitor"),
                      (F.col("_lines") / visitors).alias("lines_per_visitor"))
