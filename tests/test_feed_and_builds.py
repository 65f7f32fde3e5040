"""Feed checking and table builds: reference SQL, a golden feed, stable ids."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from tallyspark import jobs
from tallyspark.functions import text
from tallyspark.model import FEED_HEADER, FEED_SCHEMA
from tallyspark.operators import dense_ids
from tallyspark.plans import feed as feedplan
from tallyspark.plans import normalize, reports
from tallyspark.plans.feed_sql import BY_JOB


@pytest.mark.parametrize("name", list(BY_JOB))
def test_feed_job_matches_reference(spark, sf_mid, name):
    df = getattr(jobs, name)(spark, sf_mid)
    assert_same_rows(df, sf_mid, BY_JOB[name])


@pytest.mark.parametrize("name", ["feed_lines", "build_customer", "build_order_detail"])
def test_odd_tables_match_reference(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, BY_JOB[name])


def _feed(spark, rows):
    t0 = dt.datetime(2024, 1, 1, 9, 0, 0)
    data = [("f1.tsv", 0, t0, *FEED_HEADER)]
    for i, r in enumerate(rows, start=1):
        data.append(("f1.tsv", i, t0 + dt.timedelta(seconds=i), *r))
    return spark.createDataFrame(data, FEED_SCHEMA)


# A four-customer feed written for these tests.
GOLDEN = [
    ("Zoe Park", "1 Elm St", "Lyon", "France", "Europe", "Tea;Bread;Tea", "Drinks;Bakery;Drinks",
     "Poured;Baked;Poured", "2.50;1.25;2.50", "1;2;3", "20230115;20230125;20230204"),
    ("Ana van Dam", "2 Oak St", "Porto", "Portugal", "Europe", "Juice;Tea", "Drinks;Drinks",
     "Poured;Poured", "4.00;2.50", "2;2", "20230331;20230331"),
    ("Ana Cruz", "3 Ash St", "Madrid", "Spain", "Europe", "Juice", "Drinks", "Poured", "4.00", "1",
     "20230401"),
    ("Li Wei", "4 Fir St", "Osaka", "Japan", "Asia", "Bread;Juice", "Bakery;Drinks", "Baked;Poured",
     "1.25;4.00", "3;5", "20231231;20240110"),
]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_golden_feed_builds_expected_tables(spark):
    built = normalize.normalize(_feed(spark, GOLDEN)).store
    assert _rows(built.region_dim) == [(1, "Asia"), (2, "Europe")]
    assert _rows(built.country_dim) == [(1, "France", 2), (2, "Japan", 1), (3, "Portugal", 2), (4, "Spain", 2)]
    assert _rows(built.customer_dim) == [
        (1, "Ana", "van Dam", "2 Oak St", "Porto", 3), (2, "Ana", "Cruz", "3 Ash St", "Madrid", 4),
        (3, "Li", "Wei", "4 Fir St", "Osaka", 2), (4, "Zoe", "Park", "1 Elm St", "Lyon", 1)]
    assert _rows(built.category_dim) == [(1, "Bakery", "Baked"), (2, "Drinks", "Poured")]
    assert _rows(built.product_dim) == [(1, "Bread", 1.25, 1), (2, "Juice", 4.0, 2), (3, "Tea", 2.5, 2)]
    d = dt.date
    assert _rows(built.order_detail) == [
        (1, 1, 2, d(2023, 3, 31), 2), (2, 1, 3, d(2023, 3, 31), 2), (3, 2, 2, d(2023, 4, 1), 1),
        (4, 3, 1, d(2023, 12, 31), 3), (5, 3, 2, d(2024, 1, 10), 5), (6, 4, 3, d(2023, 1, 15), 1),
        (7, 4, 1, d(2023, 1, 25), 2), (8, 4, 3, d(2023, 2, 4), 3)]
    assert _rows(reports.monthly_sales_rank(built)) == sorted([
        ("January", 26.0, 1), ("March", 13.0, 2), ("February", 8.0, 3), ("April", 4.0, 4),
        ("December", 4.0, 4)])
    gaps = {r["CustomerID"]: (r["OrderDate"], r["PreviousOrderDate"], r["MaxDaysWithoutOrder"])
            for r in reports.max_days_without_order(built).collect()}
    assert gaps == {3: ("2024-01-10", "2023-12-31", 10.0), 4: ("2023-01-25", "2023-01-15", 10.0),
                    1: ("2023-03-31", "2023-03-31", 0.0), 2: ("2023-04-01", None, None)}


def test_edge_lines(spark):
    # Made-up dirty lines: padding, a carriage return, a blank line, a repeated
    # delivery, an impossible date, a bad price and quantity, a short list.
    rows = [
        ("  Mo \r", "", "Oslo", "Norway", "North", " Tea ; Bread", "Drinks;Bakery", "Poured;Baked",
         "2.50;1", "1;2", "20230101;20230102\r"),
        ("", None, None, None, None, None, None, None, None, None, None),
        ("Bad Date", "a", "b", "Norway", "North", "Tea", "Drinks", "Poured", "2.50", "1", "20230230"),
        ("Bad Price", "a", "b", "Norway", "North", "Tea", "Drinks", "Poured", "abc", "2.5", "20230101"),
        ("Short List", "a", "b", "Norway", "North", "Tea;Tea", "Drinks;Drinks", "Poured;Poured",
         "1.00;1.00", "1", "20230101;20230101;20230101"),
    ]
    feed = _feed(spark, rows)
    scan = feedplan.feed_scan(feed.unionByName(feed.where("line_no = 1").withColumn(
        "received_at", F.col("received_at") + F.expr("INTERVAL 1 DAY"))))
    assert scan.count() == 4
    mo = scan.where("line_no = 1").first()
    assert mo["name"] == "Mo" and mo["address"] == "" and mo["order_dates"] == "20230101;20230102"
    assert mo["received_at"] == dt.datetime(2024, 1, 1, 9, 0, 1)
    rejected = {(r["name"], r["position"], r["reason"])
                for r in feedplan.rejected_lines(feedplan.parse_lines(scan)).collect()}
    assert rejected == {("Bad Date", 0, "bad_date"), ("Bad Price", 0, "bad_price"),
                        ("Bad Price", 0, "bad_quantity"), ("Short List", 1, "missing_item")}
    lines = feedplan.feed_lines(feed).collect()
    assert [(r["product_name"], r["unit_price"], r["quantity"]) for r in lines] == [
        ("Tea", 2.5, 1), ("Bread", 1.0, 2)]
    built = normalize.normalize(feed).store
    assert _rows(built.customer_dim) == [(1, "Mo", "", "", "Oslo", 1)]


def test_checking_lines_needs_no_regular_expression_to_trim(spark):
    parsed = feedplan.parse_lines(feedplan.feed_scan(_feed(spark, GOLDEN)))
    assert "regexp_replace" not in parsed._jdf.queryExecution().optimizedPlan().toString()


def test_every_white_space_character_is_trimmed(spark):
    padded = [(chr(c), f"{chr(c)}a{chr(c)}b{chr(c)}{chr(c)}") for c in range(0x3100) if chr(c) != ";"]
    df = spark.createDataFrame(padded, "c string, t string")
    rows = df.select("t", F.col("c").rlike(text.WHITE_SPACE_CLASS).alias("white"), text.strip_ws("t").alias("both"), text.rstrip_ws("t").alias("right"))
    for r in rows.collect():
        pad = r["t"][0]
        assert (r["both"], r["right"]) == ((f"a{pad}b", f"{pad}a{pad}b") if r["white"] else (r["t"], r["t"])), hex(ord(pad))


def _real_day(text):
    try:
        dt.datetime.strptime(text, "%Y%m%d")
    except ValueError:
        return False
    return True


def test_each_item_is_judged_alone_and_in_a_list(spark):
    # Made-up items, right ones and wrong ones.
    dates = [f"{y}{m:02}{d:02}" for y in ("0004", "1900", "2000", "2023") for m in range(14) for d in range(33)]
    prices = {"2": True, "2.50": True, "007.1": True, "2.": False, ".5": False, "-1": False, "": False, "1,5": False, "\u0662": False}
    quantities = {"1": True, "-3": True, "9223372036854775807": True, "9223372036854775808": False, "--1": False,
                  "1.0": False, "-": False, "": False, "0000000000000000000007": True}
    cases = [("2.50", "1", d, None if _real_day(d) else "bad_date") for d in dates]
    cases += [(p, "1", "20230101", None if ok else "bad_price") for p, ok in prices.items()]
    cases += [("2.50", q, "20230101", None if ok else "bad_quantity") for q, ok in quantities.items()]
    expected, rows = {}, []
    for price, quantity, date, reason in cases:
        for products, lists in (("Tea", (price, quantity, date)),
                                ("Tea;Rye", (f"1.25; {price} ", f"2;\u00a0{quantity}", f"20221231;{date}\t"))):
            rows.append(("Mo", "a", "Oslo", "Norway", "North", products, products, products, *lists))
            expected[len(rows)] = [(products.count(";"), reason)] if reason else []
    parsed = feedplan.parse_lines(feedplan.feed_scan(_feed(spark, rows)))
    assert {r["line_no"]: [tuple(f) for f in r["_faults"]] for r in parsed.collect()} == expected


def test_list_items_lose_every_outer_white_space(spark):
    lists = {" Tea ;Rye 10 ;;0": ["Tea", "Rye 10", "", "0"], "\u3000Th\u00e9 ; \tRye\u00a0": ["Th\u00e9", "Rye"], "1;10;2": ["1", "10", "2"], "": [""]}
    df = spark.createDataFrame([(t,) for t in lists], "t string")
    assert {r["t"]: r["items"] for r in df.select("t", text.split_items("t").alias("items")).collect()} == lists


def test_order_ids_put_lines_in_order_not_purchases(spark, monkeypatch):
    ordered, layout = [], dense_ids.sorted_layout
    monkeypatch.setattr(dense_ids, "sorted_layout", lambda df, *args: ordered.append(df) or layout(df, *args))
    normalize.normalize(_feed(spark, GOLDEN))
    assert max(df.count() for df in ordered) == len(GOLDEN)


def test_ids_do_not_depend_on_partitioning(spark, sf_mid):
    feed = jobs._feed(spark, sf_mid)
    a = normalize.normalize(feed.repartition(3)).store.order_detail
    b = normalize.normalize(feed.repartition(17)).store.order_detail
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    ids = a.agg(F.min("order_id"), F.max("order_id"), F.count("*")).first()
    assert ids[0] == 1 and ids[1] == ids[2]


def _line(name, country, region, products, prices, qtys, dates, cats=None):
    n = len(products.split(";"))
    cats = cats or ";".join(["Drinks"] * n)
    return (name, "9 Main St", "Town", country, region, products, cats, ";".join(["Poured"] * n),
            prices, qtys, dates)


def test_first_region_namesakes_and_prices(spark):
    rows = GOLDEN + [
        _line("Zed Roe", "France", "Asia", "Tea", "3.00", "1", "20230301"),
        _line("Li Wei", "Japan", "Asia", "Tea", "2.50", "2", "20230302"),
        _line("Mo", "Spain", "Europe", "Tea", "2.50", "1", "20230303"),
    ]
    built = normalize.normalize(_feed(spark, rows)).store
    country = {r["country"]: r["region_id"] for r in built.country_dim.collect()}
    regions = {r["region_id"]: r["region"] for r in built.region_dim.collect()}
    assert regions[country["France"]] == "Europe"
    wei = sorted(r["customer_id"] for r in built.customer_dim.where("first_name = 'Li'").collect())
    assert len(wei) == 2
    owners = {r["customer_id"] for r in built.order_detail.collect()}
    assert wei[0] not in owners and wei[1] in owners
    teas = built.product_dim.where("product_name = 'Tea'").collect()
    assert sorted(r["unit_price"] for r in teas) == [2.5, 3.0]
    top_tea = max(teas, key=lambda r: r["unit_price"])["product_id"]
    tea_lines = built.order_detail.join(built.product_dim.where("product_name = 'Tea'"), "product_id")
    assert {r["product_id"] for r in tea_lines.collect()} == {top_tea}
    mo = reports.customer_order_lines(built, "Mo").collect()
    assert [(r["Name"], r["ProductName"], r["Total"]) for r in mo] == [("Mo", "Tea", 3.0)]
    assert reports.customer_total(built, "Nobody").collect()[0].asDict() == {"Name": None, "Total": None}


def test_quarter_ranks_are_gapped_and_keep_ties(spark):
    totals = [90, 80, 80, 70, 60, 60, 50]
    rows = [_line(f"C{i} X", "France", "Europe", f"Item {i}", f"{t}.00", "1", "20230110")
            for i, t in enumerate(totals)]
    built = normalize.normalize(_feed(spark, rows)).store
    ranked = reports.top_customers_per_quarter(built).collect()
    assert sorted(r["CustomerRank"] for r in ranked) == [1, 2, 2, 4, 5, 5]


def test_price_history_keeps_each_price_once(spark, sf_small):
    rows = {(r["product_name"], r["unit_price"]): r for r in jobs.price_change_history(spark, sf_small).collect()}
    bought = jobs.feed_lines(spark, sf_small).collect()
    assert set(rows) == {(b["product_name"], b["unit_price"]) for b in bought}
    assert sum(r["purchases"] for r in rows.values()) == len(bought)
    assert all(r["first_arrival"] <= r["last_arrival"] for r in rows.values())
