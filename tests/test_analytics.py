"""Sales and customer analytics against their reference SQL."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from tallyspark import jobs
from tallyspark.model import load_store
from tallyspark.plans import quality
from tallyspark.plans.sql import reference_sql

ANALYTICS = [
    "daily_sales", "monthly_sales_by_year", "year_over_year_growth", "moving_average_sales",
    "top_products", "top_products_per_category", "category_demand", "category_mix_by_country",
    "revenue_rollup", "country_quarter_rank", "amount_statistics", "sales_anomalies",
    "product_lifecycle", "customer_lifetime_summary", "rfm_segments", "spend_deciles",
    "pareto_customers", "cohort_retention", "monthly_active_customers", "new_vs_returning_revenue",
    "basket_size", "product_pair_affinity", "order_gap_distribution",
]


QUALITY = [
    "country_region_conflicts", "product_price_conflicts", "category_description_conflicts",
    "late_feed_purchases", "feed_file_summary", "column_profile", "non_normalized_names",
    "namesake_customers", "duplicate_order_lines", "orphan_order_lines", "integrity_audit",
]


@pytest.mark.parametrize("name", QUALITY)
def test_quality_matches_reference(spark, sf_mid, name):
    df = getattr(jobs, name)(spark, sf_mid)
    assert_same_rows(df, sf_mid, reference_sql(name))


@pytest.mark.parametrize("name", ["feed_file_summary", "column_profile", "non_normalized_names",
                                  "duplicate_order_lines", "orphan_order_lines", "integrity_audit"])
def test_quality_on_odd_tables(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, reference_sql(name))


def test_audit_scans_the_order_lines_once(spark, sf_small):
    store = load_store(spark, sf_small)
    plan = quality.order_line_checks(store)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("order_date#") and plan.count("Relation [order_id#") == 1


def test_audit_sorts_no_order_lines(spark, sf_small):
    plan = quality.order_line_checks(load_store(spark, sf_small))._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan


def test_orphans_are_found_without_sorting_large_accounts(spark, sf_small):
    plan = quality.orphan_order_lines(load_store(spark, sf_small))._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_audit_counts_repeated_ids_and_nulls(spark, sf_small):
    store = load_store(spark, sf_small)
    lines = store.order_detail
    odd = lines.where("order_id <= 3").unionByName(lines.where("order_id = 2")).withColumn("order_date", F.expr("nullif(order_date, order_date)"))
    spoilt = lines.unionByName(odd).withColumn("customer_id", F.when(F.col("order_date").isNull(), -5).otherwise(F.col("customer_id")))
    count = lambda s: {r["rule"]: r["violations"] for r in quality.integrity_audit(s).where("table_name = 'order_detail'").collect()}
    before, after = count(store), count(replace(store, order_detail=spoilt))
    assert after["pk_unique"] == 3 + 4 and after["not_null"] == 4
    assert after["fk:customer_id"] == before["fk:customer_id"] + 4 and before["pk_unique"] == 0
