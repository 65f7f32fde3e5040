"""The eleven sales reports against their reference SQL, plus row-order checks."""

from __future__ import annotations

import datetime

import pytest
from tallyspark import jobs
from tallyspark.model import STORE_TABLES, Store
from tallyspark.plans import reports

REPORTS = [
    "customer_order_lines", "customer_total", "customer_totals", "region_totals",
    "country_totals", "country_rank_in_region", "top_country_per_region",
    "customer_quarterly_sales", "top_customers_per_quarter", "monthly_sales_rank",
    "max_days_without_order",
]


def test_unknown_customer_gives_one_null_row(spark, sf_small):
    rows = jobs.customer_total(spark, sf_small, name="Nobody Here").collect()
    assert len(rows) == 1 and rows[0]["Name"] is None and rows[0]["Total"] is None
    assert jobs.customer_order_lines(spark, sf_small, name="Nobody Here").count() == 0


def test_region_totals_sorted_descending(spark, sf_small):
    totals = [r["Total"] for r in jobs.region_totals(spark, sf_small).collect()]
    assert totals == sorted(totals, reverse=True)


def _tiny_store(spark) -> Store:
    day = datetime.date
    rows = {
        "region_dim": [(1, "North")], "country_dim": [(1, "Aland", 1), (2, "Bland", 1)],
        "customer_dim": [(1, "Ann", "", "x", "y", 1), (2, "Bo", "", "x", "y", 2), (3, "Cy", "", "x", "y", 2), (4, "Di", "", "x", "y", 1)],
        "category_dim": [(1, "c", "d")], "product_dim": [(1, "p", 0.45, 1), (2, "q", 10.5, 1)],
        "order_detail": [
            (1, 1, 1, day(2022, 1, 1), 1), (2, 1, 2, day(2022, 1, 11), 3), (3, 1, 1, day(2022, 1, 21), 1), (4, 1, 1, day(2022, 4, 1), 2),
            (5, 2, 1, day(2022, 1, 1), 1), (6, 2, 1, day(2022, 1, 1), 1), (7, 3, 2, day(2022, 5, 5), 1), (8, 4, 9, day(2022, 5, 5), 1),
            (9, 2, 2, day(2022, 1, 11), 1), (10, 2, 2, day(2022, 1, 21), 1), (11, 4, 9, day(2022, 5, 5), 1)],
    }
    return Store(**{name: spark.createDataFrame(found, STORE_TABLES[name][0]) for name, found in rows.items()})


def test_reports_from_sums_equal_those_from_lines_and_read_only_their_own_step(spark):
    store = _tiny_store(spark)
    # Two batches, which share customers and days.
    days = reports.daily_sums(store.order_detail.where("order_id % 2 = 0"), store.product_dim).unionByName(
        reports.daily_sums(store.order_detail.where("order_id % 2 = 1"), store.product_dim))
    quarters = reports.quarter_sums(days.where("priced > 0"))
    customers = reports.customer_sums(quarters)
    countries = reports.country_sums(store, customers)
    steps = {
        reports.monthly_sales_rank: {"days": days}, reports.max_days_without_order: {"days": days},
        reports.customer_quarterly_sales: {"quarters": quarters}, reports.top_customers_per_quarter: {"quarters": quarters},
        reports.customer_totals: {"customers": customers}, reports.region_totals: {"countries": countries},
        reports.country_totals: {"countries": countries}, reports.country_rank_in_region: {"countries": countries},
        reports.top_country_per_region: {"countries": countries},
    }
    for report, step in steps.items():
        sums = reports.Sums(**{"days": None, "quarters": None, "customers": None, "countries": None, **step})
        assert report(store, sums).collect() == report(store).collect(), report.__name__
    gaps = {r["CustomerID"]: (r["PreviousOrderDate"], r["OrderDate"], r["MaxDaysWithoutOrder"])
            for r in reports.max_days_without_order(store).collect()}
    assert gaps == {1: ("2022-01-21", "2022-04-01", 70.0), 2: ("2022-01-01", "2022-01-11", 10.0),
                    3: (None, "2022-05-05", None), 4: ("2022-05-05", "2022-05-05", 0.0)}


def test_longest_gap_is_found_without_sorting(spark, sf_small):
    plan = jobs.max_days_without_order(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
