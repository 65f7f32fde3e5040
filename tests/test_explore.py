"""Exploration jobs checked against brute force, error bounds and held-out data."""

from __future__ import annotations

import collections
import itertools
import math
import unicodedata

import duckdb
import numpy as np
import pandas as pd

from tallyspark import jobs

PRICED = """
SELECT od.*, CAST(p.unit_price AS DECIMAL(18,6)) * od.quantity AS amount
FROM read_parquet('{d}/order_detail.parquet') od JOIN read_parquet('{d}/product_dim.parquet') p USING (product_id)
"""
GEO = """
SELECT l.*, r.region FROM ({priced}) l JOIN read_parquet('{d}/customer_dim.parquet') c USING (customer_id)
JOIN read_parquet('{d}/country_dim.parquet') co USING (country_id) JOIN read_parquet('{d}/region_dim.parquet') r USING (region_id)
"""


def _sql(q: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(q).df()


def test_approx_distinct_customers_within_two_percent(spark, sf_mid):
    got = jobs.approx_distinct_customers(spark, sf_mid).toPandas()
    exact = _sql(f"SELECT date_trunc('month', order_date)::DATE AS month, count(DISTINCT customer_id) AS n "
                 f"FROM read_parquet('{sf_mid}/order_detail.parquet') GROUP BY 1")
    got["month"] = pd.to_datetime(got["month"])
    exact["month"] = pd.to_datetime(exact["month"])
    m = got.merge(exact, on="month", how="outer")
    assert len(m) == len(exact) == len(got)
    assert ((m["customers"] - m["n"]).abs() <= 0.02 * m["n"]).all()


def test_approx_amount_quantiles_rank_bounds(spark, sf_mid):
    got = jobs.approx_amount_quantiles(spark, sf_mid).toPandas().set_index("region")
    lines = _sql(GEO.format(priced=PRICED.format(d=sf_mid), d=sf_mid))
    lines["amount"] = lines["amount"].astype(float)
    assert set(got.index) == set(lines["region"])
    for region, g in lines.groupby("region"):
        a = np.sort(g["amount"].to_numpy())
        n = len(a)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got.loc[region, col]
            assert np.searchsorted(a, v, side="right") >= (q - 0.01) * n
            assert np.searchsorted(a, v, side="left") <= (q + 0.01) * n


def test_approx_top_products_bounds(spark, sf_mid):
    got = jobs.approx_top_products(spark, sf_mid).toPandas().set_index("product_id")
    counts = pd.read_parquet(f"{sf_mid}/order_detail.parquet", columns=["product_id"])["product_id"].value_counts()
    n = counts.sum()
    assert set(counts[counts >= 0.01 * n].index) <= set(got.index)
    assert not set(counts[counts < 0.009 * n].index) & set(got.index)
    for pid, row in got.iterrows():
        assert abs(row["lines"] - counts[pid]) <= 0.001 * n
        assert math.isclose(row["share"], row["lines"] / n)


def test_stratified_sample_bounds_and_seed(spark, sf_mid):
    a = jobs.stratified_customer_sample(spark, sf_mid).toPandas()
    b = jobs.stratified_customer_sample(spark, sf_mid).toPandas()
    assert a.equals(b) and a["customer_id"].is_unique
    sizes = _sql(f"""SELECT r.region, count(*) AS n FROM read_parquet('{sf_mid}/customer_dim.parquet') c
        JOIN read_parquet('{sf_mid}/country_dim.parquet') co USING (country_id)
        JOIN read_parquet('{sf_mid}/region_dim.parquet') r USING (region_id) GROUP BY 1""").set_index("region")["n"]
    drawn = a.groupby("region").size()
    for region, n in sizes.items():
        k = drawn.get(region, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_similar_customers_against_all_pairs(spark, sf_small):
    od = pd.read_parquet(f"{sf_small}/order_detail.parquet", columns=["customer_id", "product_id"])
    sets = od.groupby("customer_id")["product_id"].apply(frozenset)
    sets = sets[sets.map(len) >= 5]
    truth = {}
    for a, b in itertools.combinations(sorted(sets.index), 2):
        inter = len(sets[a] & sets[b])
        if inter:
            truth[(a, b)] = inter / len(sets[a] | sets[b])
    got = {(r.customer_a, r.customer_b): r.jaccard for r in jobs.similar_customers(spark, sf_small).collect()}
    high = {k for k, v in truth.items() if v >= 0.6}
    assert len(high & set(got)) >= 0.9 * len(high)
    for k, v in got.items():
        assert k[0] < k[1] and truth.get(k, 0.0) >= 0.4 and math.isclose(v, truth[k])


def test_pairs_are_judged_where_they_meet(spark, sf_small):
    plan = jobs.similar_customers(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1  # no candidate is carried to another join


def _key(text: str) -> str:
    return " ".join(unicodedata.normalize("NFC", text).casefold().split())


def test_identity_resolution_matches_union_find(spark, sf_mid):
    cust = pd.read_parquet(f"{sf_mid}/customer_dim.parquet")
    parent = {c: c for c in cust["customer_id"]}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = collections.defaultdict(list)
    for r in cust.itertuples():
        addr = _key(r.address)
        if addr == "":
            continue
        groups[("n", r.city, addr, _key(f"{r.first_name} {r.last_name}"))].append(r.customer_id)
        if r.last_name != "":
            groups[("l", r.city, addr, r.last_name)].append(r.customer_id)
    for ids in groups.values():
        for other in ids[1:]:
            ra, rb = find(ids[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    expected = {c: find(c) for c in parent}
    got = jobs.customer_identity_resolution(spark, sf_mid).toPandas()
    assert len(got) == len(cust)
    assert dict(zip(got["customer_id"], got["entity_id"])) == expected
    sizes = collections.Counter(expected.values())
    assert all(got["entity_size"] == got["entity_id"].map(sizes))


def test_forecast_beats_last_year_per_region(spark, sf_mid):
    got = jobs.sales_forecast(spark, sf_mid).toPandas()
    lines = _sql(GEO.format(priced=PRICED.format(d=sf_mid), d=sf_mid))
    lines["month"] = pd.to_datetime(lines["order_date"]).dt.to_period("M")
    monthly = lines.groupby(["region", "month"])["amount"].sum().astype(float)
    for region, g in got.groupby("region"):
        assert len(g) == 12
        months = pd.to_datetime(g["month"]).dt.to_period("M")
        actual = np.array([monthly.get((region, m), 0.0) for m in months])
        assert np.allclose(actual, g["actual"].to_numpy())
        naive = np.array([monthly.get((region, m - 12), 0.0) for m in months])
        mask = actual > 0
        err = np.mean(np.abs(g["forecast"].to_numpy()[mask] - actual[mask]) / actual[mask])
        base = np.mean(np.abs(naive[mask] - actual[mask]) / actual[mask])
        assert err <= base


def test_segmentation_covers_every_customer_once(spark, sf_small):
    got = jobs.customer_segmentation(spark, sf_small).toPandas()
    priced = _sql(f"SELECT DISTINCT customer_id FROM ({PRICED.format(d=sf_small)})")
    assert got["customer_id"].is_unique and set(got["customer_id"]) == set(priced["customer_id"])
    assert got["segment"].between(0, 4).all() and got["segment"].nunique() > 1
