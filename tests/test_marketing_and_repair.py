"""Marketing and repair jobs against reference SQL and brute force."""

from __future__ import annotations

import datetime as dt
import math
import re
import unicodedata
from dataclasses import replace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from tallyspark import jobs
from tallyspark.model import load_store
from tallyspark.plans import cleaning
from tallyspark.plans.sql import reference_sql


@pytest.mark.parametrize("name", ["customer_churn_risk", "demographic_segments", "store_performance",
                                  "load_revenue_reconciliation"])
def test_matches_reference(spark, sf_mid, name):
    assert assert_same_rows(getattr(jobs, name)(spark, sf_mid), sf_mid, reference_sql(name), rel=1e-7)


def _key(text: str) -> str:
    return " ".join(unicodedata.normalize("NFC", text).casefold().split())


def test_clean_store(spark, sf_mid, tmp_out):
    store = load_store(spark, sf_mid)
    # Made up for the test: some customers are recorded twice, with their orders.
    again = "customer_id % 50 = 0"
    twice = store.customer_dim.where(again).withColumns(
        {"customer_id": F.col("customer_id") + 10**6, "last_name": F.upper("last_name"), "address": F.concat(F.lit(" "), "address")})
    ordered = store.order_detail.where(again).withColumns(
        {"customer_id": F.col("customer_id") + 10**6, "order_id": F.col("order_id") + 10**9})
    store = replace(store, customer_dim=store.customer_dim.union(twice), order_detail=store.order_detail.union(ordered))
    customers, lines = store.customer_dim.toPandas(), store.order_detail.toPandas()
    person, first = {}, {}
    for c in customers.sort_values("customer_id").itertuples():
        key = (_key(f"{c.first_name} {c.last_name}"), _key(c.address), c.city) if _key(c.address) else c.customer_id
        person[c.customer_id] = first.setdefault(key, c.customer_id)
    orphan = ~lines["customer_id"].isin(person) | ~lines["product_id"].isin(store.product_dim.toPandas()["product_id"])
    want = lines[~orphan].sort_values("order_id")
    want = want.assign(customer_id=want["customer_id"].map(person))
    repeated = want.duplicated(["customer_id", "product_id", "order_date", "quantity"]) & (want["customer_id"] != 1)

    out = f"{tmp_out}/clean"
    got = cleaning.clean_store(store, out).toPandas().sort_values("order_id")
    assert got.to_numpy().tolist() == want[~repeated][got.columns].to_numpy().tolist()
    written = lambda name: spark.read.parquet(f"{out}/{name}").toPandas()
    assert set(written("customer_dim")["customer_id"]) == set(person.values())
    assert len(set(person.values())) < len(person)
    assert set(written("orphan_lines")["order_id"]) == set(lines[orphan]["order_id"])
    dropped = written("repeated_lines")
    assert set(dropped["order_id"]) == set(want[repeated]["order_id"]) and len(dropped) == repeated.sum() > 0
    assert set(dropped["kept_order_id"]) <= set(got["order_id"])


def test_cleaned_lines_are_worked_out_once(spark, sf_small, tmp_path, monkeypatch):
    plans, write = {}, cleaning.write_table

    def noted(df, path):
        plans[path.rsplit("/", 1)[1]] = df._jdf.queryExecution().optimizedPlan().toString()
        return write(df, path)
    monkeypatch.setattr(cleaning, "write_table", noted)
    cleaning.clean_store(load_store(spark, sf_small), str(tmp_path))
    for name in ("order_detail", "orphan_lines", "repeated_lines"):
        assert "Join" not in plans[name] and "Aggregate" not in plans[name]



def _real_day(text: str, form: str) -> dt.date | None:
    try:
        return dt.datetime.strptime(text, form).date()
    except ValueError:
        return None


def test_recovered_purchases(spark, sf_mid):
    lists = ["product_names", "product_categories", "category_descriptions", "unit_prices", "quantities", "order_dates"]
    scan = jobs.feed_scan(spark, sf_mid).toPandas().sort_values(["feed_file", "line_no"])
    rejected = {(r.feed_file, r.line_no) for r in jobs.rejected_lines(spark, sf_mid).collect()}
    last_price, want, n_lost = {}, {}, 0
    for line in scan.itertuples():
        at = (line.feed_file, line.line_no)
        items = [[x.strip() for x in getattr(line, c).split(";")] for c in lists]
        for i, name in enumerate(items[0]):
            _, category, description, price, quantity, day = (x[i] if i < len(x) else None for x in items)
            if at not in rejected:
                last_price[name] = float(price)
                continue
            fine = price is not None and re.fullmatch(r"\d+(\.\d+)?", price)
            plain = day is not None and re.fullmatch(r"\d{8}", day) and _real_day(day, "%Y%m%d")
            dashed = day is not None and re.fullmatch(r"\d{4}-\d\d-\d\d", day) and _real_day(day, "%Y-%m-%d")
            price = float(price) if fine else last_price.get(name)
            if None in (category, description, quantity, price) or not re.fullmatch(r"-?\d+", quantity) or not (plain or dashed):
                n_lost += 1
                continue
            how = {(True, True): "none", (True, False): "date", (False, True): "price"}.get((bool(fine), bool(plain)), "both")
            want[*at, i] = (name, price, int(quantity), plain or dashed, how)
    got = jobs.recovered_purchases(spark, sf_mid).collect()
    assert {(r.feed_file, r.line_no, r.pos): (r.product_name, r.unit_price, r.quantity, r.order_date, r.mended) for r in got} == want
    assert len(got) == len(want) and n_lost and len({w[-1] for w in want.values()}) >= 3


def test_recommendations_are_new_and_popular_first(spark, sf_small):
    lines = pd.read_parquet(f"{sf_small}/order_detail.parquet")
    products = pd.read_parquet(f"{sf_small}/product_dim.parquet")["product_id"]
    lines = lines[(lines["order_date"] < dt.date(2023, 7, 1)) & lines["product_id"].isin(products)]
    buyers = lines.groupby("product_id")["customer_id"].nunique()
    ranking = sorted(products, key=lambda p: (-buyers.get(p, 0), p))
    want = set()
    for customer, has in lines.groupby("customer_id")["product_id"].agg(set).items():
        want |= {(customer, k, p) for k, p in enumerate([p for p in ranking if p not in has][:10], 1)}
    assert set(map(tuple, jobs.product_recommendations(spark, sf_small).collect())) == want


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1", "odd"])
def test_forecast_never_loses_to_last_year(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = jobs.sales_forecast(spark, folder).toPandas()
    growth = jobs.year_over_year_growth(spark, folder).toPandas()
    sold = {(r.region, r.year, r.month): r.revenue for r in growth.itertuples()}
    for _, g in got.groupby("region"):
        g = g[g["actual"] > 0]
        last = [sold[r.region, r.month.year - 1, r.month.month] for r in g.itertuples()]
        assert ((g["forecast"] - g["actual"]).abs() / g["actual"]).mean() <= ((last - g["actual"]).abs() / g["actual"]).mean() + 1e-6
