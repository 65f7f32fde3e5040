"""Physical plans: no cartesian products, no row-at-a-time Python, top-k cut early."""

from __future__ import annotations

import contextlib
import io

import pytest

from tallyspark import jobs

STORE_JOBS = [
    "customer_order_lines", "customer_total", "customer_totals", "region_totals", "country_totals",
    "country_rank_in_region", "top_country_per_region", "customer_quarterly_sales",
    "top_customers_per_quarter", "monthly_sales_rank", "max_days_without_order", "daily_sales",
    "monthly_sales_by_year", "year_over_year_growth", "moving_average_sales", "top_products",
    "top_products_per_category", "category_demand", "category_mix_by_country", "revenue_rollup",
    "country_quarter_rank", "amount_statistics", "sales_anomalies", "product_lifecycle",
    "customer_lifetime_summary", "cohort_retention", "monthly_active_customers",
    "new_vs_returning_revenue", "basket_size", "order_gap_distribution", "duplicate_order_lines",
    "integrity_audit", "namesake_customers", "non_normalized_names", "approx_distinct_customers",
    "approx_amount_quantiles", "stratified_customer_sample", "feed_scan", "feed_lines", "rejected_lines",
    "column_profile", "feed_file_summary",
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", STORE_JOBS)
def test_plan_has_no_cartesian_product_or_row_udf(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, (name, bad)


@pytest.mark.parametrize("name", ["top_customers_per_quarter", "top_products", "feed_scan"])
def test_top_k_is_cut_before_the_shuffle(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_name_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(jobs.customer_order_lines(spark, sf_small))
    assert "PushedFilters: [IsNotNull(customer_id), EqualTo(customer_id," in plan


@pytest.mark.parametrize("name", ["cohort_retention", "monthly_active_customers", "duplicate_order_lines"])
def test_order_lines_are_read_once(spark, sf_small, name):
    df = getattr(jobs, name)(spark, sf_small)
    assert df._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
