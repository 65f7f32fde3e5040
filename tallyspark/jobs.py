"""Jobs: each takes a session and the folder holding the tables.

A job reads the Parquet tables it needs (``order_feed`` for the raw feed,
``region_dim`` ... ``order_detail`` for the store) and returns the result
as a DataFrame.  The plans it calls take DataFrames, so the same logic runs
on any source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.model import load_store, table_path
from tallyspark.plans import feed as feedplan
from tallyspark.plans import (
    cleaning, customers, explore, keymaps, level_shifts, loads, marketing, normalize, order_layout, prospects, quality,
    recommendations, reports, returning, sales)
from tallyspark.session import scratch_path
from tallyspark.sources.feed import read_feed
from tallyspark.sources.store import read_back, write_table

# The store's counter account: walk-in sales booked under one customer.
COUNTER_ACCOUNT = "Walkin Counter"


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, table_path(tables_dir, "order_feed"))


# Feed ----------------------------------------------------------------------

def feed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feedplan.feed_scan(_feed(spark, tables_dir))


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the faults of unloadable lines to their own table and return it."""
    found = feedplan.rejected_lines(feedplan.parse_lines(feedplan.feed_scan(_feed(spark, tables_dir))))
    path = scratch_path(spark, "rejected_lines")
    write_table(found, path)
    return read_back(spark, path, like=found)


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feedplan.feed_lines(_feed(spark, tables_dir))


# Normalization ----------------------------------------------------------------

def build_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, accepted, _ = normalize.prepare_feed(_feed(spark, tables_dir), persist=False)
    return normalize.build_region(accepted)


def build_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, accepted, _ = normalize.prepare_feed(_feed(spark, tables_dir))
    return normalize.build_country(accepted, normalize.build_region(accepted))


def build_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, accepted, _ = normalize.prepare_feed(_feed(spark, tables_dir))
    countries = normalize.build_country(accepted, normalize.build_region(accepted))
    return normalize.build_customer(accepted, countries)


def build_product_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, bought = normalize.prepare_feed(_feed(spark, tables_dir), persist=False)
    return normalize.build_product_category(bought)


def build_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, bought = normalize.prepare_feed(_feed(spark, tables_dir))
    return normalize.build_product(bought, normalize.build_product_category(bought))


def build_order_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.normalize(_feed(spark, tables_dir)).store.order_detail


# Key maps ---------------------------------------------------------------------

def region_key_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keymaps.region_key_map(load_store(spark, tables_dir).region_dim)


def country_key_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keymaps.country_key_map(load_store(spark, tables_dir).country_dim)


def customer_key_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keymaps.customer_key_map(load_store(spark, tables_dir).customer_dim)


def category_key_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keymaps.category_key_map(load_store(spark, tables_dir).category_dim)


def product_key_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keymaps.product_key_map(load_store(spark, tables_dir).product_dim)


# Sales reports ----------------------------------------------------------------

def customer_order_lines(spark: SparkSession, tables_dir: str, name: str = COUNTER_ACCOUNT) -> DataFrame:
    return reports.customer_order_lines(load_store(spark, tables_dir), name)


def customer_total(spark: SparkSession, tables_dir: str, name: str = COUNTER_ACCOUNT) -> DataFrame:
    return reports.customer_total(load_store(spark, tables_dir), name)


def customer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_totals(load_store(spark, tables_dir))


def region_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.region_totals(load_store(spark, tables_dir))


def country_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.country_totals(load_store(spark, tables_dir))


def country_rank_in_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.country_rank_in_region(load_store(spark, tables_dir))


def top_country_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_country_per_region(load_store(spark, tables_dir))


def customer_quarterly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_quarterly_sales(load_store(spark, tables_dir))


def top_customers_per_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_customers_per_quarter(load_store(spark, tables_dir))


def monthly_sales_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_sales_rank(load_store(spark, tables_dir))


def max_days_without_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.max_days_without_order(load_store(spark, tables_dir))


# Sales analytics ----------------------------------------------------------------

def _store_job(plan):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return plan(load_store(spark, tables_dir))
    job.__name__ = plan.__name__
    job.__doc__ = plan.__doc__
    return job


daily_sales = _store_job(sales.daily_sales)
monthly_sales_by_year = _store_job(sales.monthly_sales_by_year)
year_over_year_growth = _store_job(sales.year_over_year_growth)
moving_average_sales = _store_job(sales.moving_average_sales)
top_products = _store_job(sales.top_products)
top_products_per_category = _store_job(sales.top_products_per_category)
category_demand = _store_job(sales.category_demand)
category_mix_by_country = _store_job(sales.category_mix_by_country)
revenue_rollup = _store_job(sales.revenue_rollup)
country_quarter_rank = _store_job(sales.country_quarter_rank)
amount_statistics = _store_job(sales.amount_statistics)
sales_anomalies = _store_job(sales.sales_anomalies)
product_lifecycle = _store_job(sales.product_lifecycle)

# Customer analytics -----------------------------------------------------------------

customer_lifetime_summary = _store_job(customers.customer_lifetime_summary)
rfm_segments = _store_job(customers.rfm_segments)
spend_deciles = _store_job(customers.spend_deciles)
pareto_customers = _store_job(customers.pareto_customers)
cohort_retention = _store_job(customers.cohort_retention)
monthly_active_customers = _store_job(customers.monthly_active_customers)
new_vs_returning_revenue = _store_job(customers.new_vs_returning_revenue)
basket_size = _store_job(customers.basket_size)
product_pair_affinity = _store_job(customers.product_pair_affinity)
order_gap_distribution = _store_job(customers.order_gap_distribution)


# Data quality -------------------------------------------------------------------

def country_region_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, accepted, _ = normalize.prepare_feed(_feed(spark, tables_dir), persist=False)
    return quality.country_region_conflicts(accepted)


def product_price_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, bought = normalize.prepare_feed(_feed(spark, tables_dir), persist=False)
    return quality.product_price_conflicts(bought)


def category_description_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, bought = normalize.prepare_feed(_feed(spark, tables_dir), persist=False)
    return quality.category_description_conflicts(bought)


def late_feed_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = feedplan.parse_lines(feedplan.feed_scan(_feed(spark, tables_dir)))
    bought = feedplan.purchases(feedplan.accepted_lines(parsed), keep=("received_at",))
    return quality.late_feed_purchases(bought)


def price_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = feedplan.parse_lines(feedplan.feed_scan(_feed(spark, tables_dir)))
    bought = feedplan.purchases(feedplan.accepted_lines(parsed), keep=("received_at",))
    return quality.price_change_history(bought)


def load_revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.load_revenue_reconciliation(feedplan.feed_lines(_feed(spark, tables_dir)))


def recovered_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases saved from rejected lines; those that stay lost go to their own table."""
    parsed, _, _ = normalize.prepare_feed(_feed(spark, tables_dir))
    return cleaning.recovered_purchases(parsed, scratch_path(spark, "lost_purchases"))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_profile(_feed(spark, tables_dir))


def feed_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.feed_file_summary(_feed(spark, tables_dir))


duplicate_order_lines = _store_job(quality.duplicate_order_lines)
integrity_audit = _store_job(quality.integrity_audit)


def orphan_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine orphaned order lines to their own table and return it."""
    found = quality.orphan_order_lines(load_store(spark, tables_dir))
    path = scratch_path(spark, "orphan_order_lines")
    write_table(found, path, sort_within=["order_id"])
    return read_back(spark, path, like=found)


def namesake_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.namesake_customers(load_store(spark, tables_dir).customer_dim)


def non_normalized_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.non_normalized_names(load_store(spark, tables_dir).customer_dim)


def misspelt_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.misspelt_customers(load_store(spark, tables_dir).customer_dim)


def clean_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_store(load_store(spark, tables_dir), scratch_path(spark, "clean_store"))


# Returning customers and shifting sales ----------------------------------------------

time_to_second_order = _store_job(returning.time_to_second_order)
purchase_sequences = _store_job(returning.purchase_sequences)
sales_level_shifts = _store_job(level_shifts.sales_level_shifts)


# Marketing ------------------------------------------------------------------------

customer_churn_risk = _store_job(marketing.customer_churn_risk)
demographic_segments = _store_job(marketing.demographic_segments)
product_recommendations = _store_job(recommendations.product_recommendations)
campaign_audience = _store_job(prospects.campaign_audience)
customer_spend_forecast = _store_job(prospects.customer_spend_forecast)


def store_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    shops = [spark.read.parquet(table_path(tables_dir, name)) for name in ("order_store", "store_footfall")]
    return marketing.store_performance(load_store(spark, tables_dir), *shops)


# Exploration ----------------------------------------------------------------------

approx_distinct_customers = _store_job(explore.approx_distinct_customers)
approx_amount_quantiles = _store_job(explore.approx_amount_quantiles)
approx_top_products = _store_job(explore.approx_top_products)
stratified_customer_sample = _store_job(explore.stratified_customer_sample)
similar_customers = _store_job(explore.similar_customers)
sales_forecast = _store_job(explore.sales_forecast)
customer_segmentation = _store_job(explore.customer_segmentation)


def customer_identity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.customer_identity_resolution(load_store(spark, tables_dir).customer_dim)


# Loads --------------------------------------------------------------------------------

# An example question for the ad-hoc SQL job: lines and units per category
# for lines of at least :min_quantity units.
ADHOC_EXAMPLE = """
SELECT c.category, count(*) AS lines, sum(od.quantity) AS units
FROM order_detail od
JOIN product_dim p ON od.product_id = p.product_id
JOIN category_dim c ON p.category_id = c.category_id
WHERE od.quantity >= :min_quantity
GROUP BY c.category
"""


def table_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = load_store(spark, tables_dir).order_detail
    return loads.table_roundtrip(df, scratch_path(spark, "table_roundtrip"))


def adhoc_sql(spark: SparkSession, tables_dir: str, sql_text: str = ADHOC_EXAMPLE,
              args: dict | None = None) -> DataFrame:
    return loads.adhoc_sql(spark, load_store(spark, tables_dir), sql_text,
                           args if args is not None else {"min_quantity": 5})


def full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.run_full_load(spark, _feed(spark, tables_dir), scratch_path(spark, "full_load"))


def restart_load(spark: SparkSession, tables_dir: str, stop_after: str = "customer") -> DataFrame:
    """A full load stopped after ``stop_after`` and started again on the same locations."""
    feed = _feed(spark, tables_dir)
    out = scratch_path(spark, "restart_load")
    try:
        loads.run_full_load(spark, feed, out, stop_after=stop_after)
    except loads.LoadInterrupted:
        pass
    return loads.run_full_load(spark, feed, out)


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.run_incremental_load(spark, _feed(spark, tables_dir), tables_dir,
                                      scratch_path(spark, "incremental_load"))


def merge_and_report(spark: SparkSession, tables_dir: str, name: str = COUNTER_ACCOUNT) -> DataFrame:
    out = scratch_path(spark, "merge_and_report")
    return loads.run_merge_and_report(spark, _feed(spark, tables_dir), tables_dir, f"{out}/store", f"{out}/reports", name)


def strict_order_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the feed's purchases to the order lines; the names that the store lacks if that stopped the load."""
    try:
        loads.run_strict_order_load(spark, _feed(spark, tables_dir), tables_dir, scratch_path(spark, "strict_order_load"))
    except loads.UnknownKeys as stopped:
        return stopped.keys
    return spark.createDataFrame([], loads.UNKNOWN_SCHEMA)


def order_lines_by_any_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_layout.lookup_report(load_store(spark, tables_dir).order_detail, scratch_path(spark, "order_lines"))


def report_suite(spark: SparkSession, tables_dir: str, name: str = COUNTER_ACCOUNT) -> DataFrame:
    return loads.run_report_suite(spark, load_store(spark, tables_dir), scratch_path(spark, "report_suite"), name)


def feed_to_reports(spark: SparkSession, tables_dir: str, name: str = COUNTER_ACCOUNT) -> DataFrame:
    return loads.run_feed_to_reports(spark, _feed(spark, tables_dir), scratch_path(spark, "feed_to_reports"), name)
