"""Recommendations, campaign audiences and spend forecasts against plain rules and brute force."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tallyspark import jobs
from tallyspark.model import load_store

CUT = dt.date(2023, 7, 1)


def _store(spark, folder, lines: list[tuple], n_products: int):
    """A store whose order lines (customer, product, day) are made up for the test."""
    store = load_store(spark, folder)
    rows = [(i, c, p, day, 1) for i, (c, p, day) in enumerate(lines)]
    products = [(p, f"Product {p}", 1.0, 1) for p in range(n_products)]
    return replace(store, order_detail=spark.createDataFrame(rows, store.order_detail.schema),
                   product_dim=spark.createDataFrame(products, store.product_dim.schema))


def test_forecast_finds_better_customers_than_the_last_half_year(spark, sf_mid):
    got = jobs.customer_spend_forecast(spark, sf_mid).toPandas()
    lines = pd.read_parquet(f"{sf_mid}/order_detail.parquet").merge(pd.read_parquet(f"{sf_mid}/product_dim.parquet"), on="product_id")
    lines = lines[lines["customer_id"] != 1]
    cents = (lines["unit_price"] * 100).round().astype("int64") * lines["quantity"]
    spent = lambda since, until: cents[(lines["order_date"] >= since) & (lines["order_date"] < until)] \
        .groupby(lines["customer_id"]).sum() / 100
    known = sorted(lines.loc[lines["order_date"] < CUT, "customer_id"].unique())
    got = got.set_index("customer_id").sort_index()
    assert got.index.tolist() == known and got["forecast"].notna().all()
    assert got["actual"].to_numpy() == pytest.approx(spent(CUT, dt.date(2024, 1, 1)).reindex(known).fillna(0).to_numpy(), abs=1e-6)
    before = spent(dt.date(2023, 1, 1), CUT).reindex(known).fillna(0)
    top = -(-len(known) // 10)
    actual, ids = got["actual"].to_numpy(), got.index.to_numpy()
    score = lambda by: np.log1p(actual[np.lexsort((-ids, -by.to_numpy()))[:top]]).sum()
    assert score(got["forecast"]) > 1.1 * score(before)
