"""Loads: written tables equal the build jobs, restarts, merges and round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from tallyspark import jobs
from tallyspark.model import load_store
from tallyspark.plans import loads, normalize, reports
from tallyspark.plans.sql import reference_sql
from tallyspark.session import scratch_path


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("name", ["full_load", "table_roundtrip", "adhoc_sql"])
def test_load_matches_reference(spark, sf_mid, name):
    assert_same_rows(getattr(jobs, name)(spark, sf_mid), sf_mid, reference_sql(name))


def test_full_load_writes_the_built_tables_and_reruns_identically(spark, sf_small):
    feed = jobs._feed(spark, sf_small)
    out = scratch_path(spark, "test-full")
    first = {r["table_name"]: r["rows"] for r in loads.run_full_load(spark, feed, out).collect()}
    built = normalize.normalize(feed).store
    written = loads.load_built_store(spark, out)
    for name, df in built.tables().items():
        assert _same(df, getattr(written, name)), name
    assert first["order_detail"] == built.order_detail.count()
    again = {r["table_name"]: r["rows"] for r in loads.run_full_load(spark, feed, out).collect()}
    assert again == first


@pytest.mark.parametrize("stop_after", ["checked_lines", "country", "customer", "order_detail"])
def test_restart_after_any_step_gives_the_same_tables(spark, sf_small, stop_after):
    feed = jobs._feed(spark, sf_small)
    clean = scratch_path(spark, "test-clean")
    expected = loads.run_full_load(spark, feed, clean)
    out = scratch_path(spark, "test-restart")
    with pytest.raises(loads.LoadInterrupted):
        loads.run_full_load(spark, feed, out, stop_after=stop_after)
    got = loads.run_full_load(spark, feed, out)
    assert sorted(got.collect()) == sorted(expected.collect())
    a, b = loads.load_built_store(spark, clean), loads.load_built_store(spark, out)
    for name in a.tables():
        assert _same(getattr(a, name), getattr(b, name)), name


def test_incremental_merge_keeps_ids_and_repeats_nothing(spark, sf_small):
    feed = jobs._feed(spark, sf_small)
    out = scratch_path(spark, "test-merge")
    counts = {r["table_name"]: r for r in loads.run_incremental_load(spark, feed, sf_small, out).collect()}
    base = load_store(spark, sf_small)
    merged, _ = loads.open_store(spark, out)
    lines = jobs.feed_lines(spark, sf_small).count()
    assert counts["order_detail"]["rows_added"] == lines
    assert counts["customer_dim"]["rows_added"] == jobs.build_customer(spark, sf_small).count()
    # Existing rows keep their ids and values (descriptions aside).
    for name in ["region_dim", "country_dim", "customer_dim", "product_dim", "order_detail"]:
        assert getattr(base, name).exceptAll(getattr(merged, name)).count() == 0, name
    assert merged.order_detail.agg(F.countDistinct("order_id")).first()[0] == merged.order_detail.count()
    # Categories of the feed take their last description.
    kept = {r["category"]: r["category_description"] for r in jobs.build_product_category(spark, sf_small).collect()}
    for r in merged.category_dim.collect():
        if r["category"] in kept:
            assert r["category_description"] == kept[r["category"]]
    again = {r["table_name"]: r["rows_added"] for r in loads.run_incremental_load(spark, feed, out, out).collect()}
    assert set(again.values()) == {0}


def test_report_suite_counts_match_reports(spark, sf_small):
    got = {r["report"]: r["rows"] for r in jobs.report_suite(spark, sf_small).collect()}
    store = load_store(spark, sf_small)
    for name, df in loads.report_frames(store, jobs.COUNTER_ACCOUNT).items():
        assert got[name] == df.count(), name


def test_feed_to_reports_runs_reports_on_built_tables(spark, sf_small):
    got = {r["report"]: r["rows"] for r in jobs.feed_to_reports(spark, sf_small).collect()}
    built = normalize.normalize(jobs._feed(spark, sf_small)).store
    assert got["customer_totals"] == reports.customer_totals(built).count()
    assert got["max_days_without_order"] == reports.max_days_without_order(built).count()
    assert got["customer_total"] == 1


def test_loads_of_other_feeds_replace_each_other(spark, sf_small):
    """A, then B, then A again: each load leaves its own feed's tables, also if a load in between was killed."""
    whole = jobs._feed(spark, sf_small)
    part = whole.where(F.length("name") % 2 == 0)
    out = scratch_path(spark, "test-feeds")
    first = sorted(loads.run_full_load(spark, whole, out).collect())
    assert sorted(loads.run_full_load(spark, part, out).collect()) != first
    smaller = loads.load_built_store(spark, out).customer_dim.count()
    with pytest.raises(loads.LoadInterrupted):
        loads.run_full_load(spark, whole, out, stop_after="product")
    assert loads.load_built_store(spark, out).customer_dim.count() == smaller
    assert sorted(loads.run_full_load(spark, whole, out).collect()) == first
    assert loads.load_built_store(spark, out).customer_dim.count() == dict(first)["customer"]


def test_a_file_that_goes_on_later_is_merged_in_full(spark, sf_small):
    feed = jobs._feed(spark, sf_small)
    early = feed.where("line_no % 2 = 0")
    out = scratch_path(spark, "test-later")
    first = {r["table_name"]: r for r in loads.run_incremental_load(spark, early, sf_small, out).collect()}
    rest = {r["table_name"]: r for r in loads.run_incremental_load(spark, feed, out, out).collect()}
    lines = jobs.feed_lines(spark, sf_small).count()
    assert 0 < first["order_detail"]["rows_added"] < lines
    assert first["order_detail"]["rows_added"] + rest["order_detail"]["rows_added"] == lines
    merged, _ = loads.open_store(spark, out)
    assert merged.order_detail.count() == rest["order_detail"]["rows_after"]
    files = {f.rsplit("/", 2)[-2] for f in merged.order_detail.inputFiles()}
    assert "order_detail" in files and any(f.startswith(sf_small) or sf_small in f for f in merged.order_detail.inputFiles())


def test_reports_from_kept_sums_equal_a_full_run(spark, sf_small):
    """In two batches, with old lines whose customer or product comes only with a later one."""
    feed = jobs._feed(spark, sf_small)
    base = load_store(spark, sf_small)
    folder = scratch_path(spark, "test-sums")
    top_customer, top_product = (df.agg(F.max(c)).first()[0] for df, c in ((base.customer_dim, "customer_id"), (base.product_dim, "product_id")))
    early = base.order_detail.limit(40).select(
        (F.col("order_id") + 10**9).alias("order_id"), (F.col("customer_id") % 7 + top_customer + 1).alias("customer_id"),
        (F.col("product_id") % 3 + top_product + 1).alias("product_id"), "order_date", "quantity")
    for name, df in {**base.tables(), "order_detail": base.order_detail.unionByName(early)}.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    out = f"{folder}/merged"
    loads.run_incremental_load(spark, feed.where("line_no % 2 = 0"), folder, out, keep_sums=True)
    got = {r["report"]: r for r in loads.run_merge_and_report(spark, feed, out, out, f"{out}-reports", jobs.COUNTER_ACCOUNT).collect()}
    merged, _ = loads.open_store(spark, out)
    for name, df in loads.report_frames(merged, jobs.COUNTER_ACCOUNT).items():
        want = sorted(df.collect(), key=str)
        assert sorted(spark.read.parquet(f"{out}-reports/{name}").select(*df.columns).collect(), key=str) == want, name
        assert got[name]["rows"] == len(want)
    assert got["max_days_without_order"]["total"] is None and got["region_totals"]["total"] > 0


def test_strict_load_appends_all_or_nothing(spark, sf_small):
    feed = jobs._feed(spark, sf_small)
    before = load_store(spark, sf_small).order_detail.count()
    out = scratch_path(spark, "test-strict")
    with pytest.raises(loads.UnknownKeys, match="unknown (category|customer|product) '.+', first in .+ line"):
        loads.run_strict_order_load(spark, feed, sf_small, out)
    assert loads._folders(spark, out)["order_detail"] == [f"{out}/order_detail.parquet"]  # nothing published

    # Once the feed has been merged, the store knows every name.  Files under new names bring new purchases.
    loads.run_incremental_load(spark, feed, sf_small, out, keep_sums=True)
    more = feed.withColumn("feed_file", F.concat(F.lit("more_"), "feed_file"))
    added = loads.run_strict_order_load(spark, more, out, out)
    store, _ = loads.open_store(spark, out)
    lines = jobs.feed_lines(spark, sf_small).count()
    assert added == lines and store.order_detail.count() == before + 2 * lines
    assert store.order_detail.select("order_id").distinct().count() == before + 2 * lines
    sums = spark.read.parquet(*loads._folders(spark, out)[loads.DAILY_SUMS])
    assert sums.agg(F.sum("lines")).first()[0] == before + 2 * lines
    assert loads.run_strict_order_load(spark, more, out, out) == 0


def test_unknown_keys_stop_a_build(spark, sf_small):
    _, accepted, bought = normalize.prepare_feed(jobs._feed(spark, sf_small))
    categories = normalize.build_product_category(bought)
    gone = categories.orderBy("category").first()["category"]
    with pytest.raises(Exception, match=f"unknown category: {gone}"):
        normalize.build_product(bought, categories.where(F.col("category") != gone)).count()


def test_a_load_does_not_publish_over_another(spark, sf_small, monkeypatch):
    feed = jobs._feed(spark, sf_small)
    out = scratch_path(spark, "test-two-loads")
    loads.run_incremental_load(spark, feed.where("line_no % 3 = 0"), sf_small, out)
    publish = loads._publish

    def late(*args):
        monkeypatch.setattr(loads, "_publish", publish)
        loads.run_incremental_load(spark, feed.where("line_no % 3 = 1"), out, out)
        publish(*args)
    monkeypatch.setattr(loads, "_publish", late)
    with pytest.raises(RuntimeError, match="another load has changed"):
        loads.run_incremental_load(spark, feed, out, out)
