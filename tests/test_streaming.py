"""Feed streaming: exactly-once results across restarts, failures and batch sizes."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tallyspark import jobs
from tallyspark.model import FEED_HEADER, FEED_SCHEMA
from tallyspark.plans import feed as feedplan
from tallyspark.streaming import customer_totals, feed_ingest


def _land(spark, rows, folder, name, minute):
    path = os.path.join(folder, f"{name}.parquet")
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path + ".tmp")
    part = [f for f in os.listdir(path + ".tmp") if f.endswith(".parquet")][0]
    os.replace(os.path.join(path + ".tmp", part), path)
    stamp = dt.datetime(2024, 1, 1).timestamp() + 60 * minute
    os.utime(path, (stamp, stamp))


def _file(name, start, lines):
    t0 = dt.datetime(2024, 1, 1, 8, 0) + dt.timedelta(hours=start)
    rows = [(name, 0, t0, *FEED_HEADER)]
    for i, line in enumerate(lines, start=1):
        rows.append((name, i, t0 + dt.timedelta(seconds=i), *line))
    return rows


# Made-up feed lines for these tests.
def _line(name, product, price="2.50", qty="1", date="20231230"):
    n = len(product.split(";"))
    return (name, "1 Elm St", "Lyon", "France", "Europe", product, ";".join(["Drinks"] * n),
            ";".join(["Poured"] * n), price, qty, date)


FILE_A = _file("a.tsv", 0, [_line("Zoe Park", "Tea"), _line("Li Wei", "Juice;Tea", "4.00;2.50", "2;1",
                                                             "20231230;20231201")])
FILE_B = _file("b.tsv", 1, [_line("Ana Cruz", "Tea", price="abc"), _line("Zoe Park", "Bread", "1.25", "3")])
# File a delivered again a day later: nothing of it may count twice.
FILE_A_AGAIN = [(f, n, t + dt.timedelta(days=1), *rest) for f, n, t, *rest in FILE_A]


def _run(spark, folder, batches_of, fail_batch=None):
    landing, out, ckpt = (os.path.join(folder, p) for p in ("landing", "out", "ckpt"))
    os.makedirs(landing, exist_ok=True)
    failed = []

    def flaky(df, batch_id):
        if batch_id == fail_batch and not failed:
            failed.append(batch_id)
            feed_ingest.process_batch(df, batch_id, out)
            raise RuntimeError("made-up failure after the batch wrote its output")
        feed_ingest.process_batch(df, batch_id, out)

    def start():
        q = (feed_ingest.read_feed_stream(spark, landing, batches_of).writeStream
             .foreachBatch(flaky).option("checkpointLocation", ckpt).trigger(availableNow=True).start())
        try:
            q.awaitTermination()
        except Exception:
            pass
        return q

    for i, rows in enumerate([FILE_A, FILE_B, FILE_A_AGAIN]):
        _land(spark, rows, landing, f"arrival-{i}", i)
        if i == 1:
            start()
    start()
    if fail_batch is not None:
        start()
    return out


def _expected(spark):
    feed = spark.createDataFrame(FILE_A + FILE_B + FILE_A_AGAIN, FEED_SCHEMA)
    return feedplan.feed_lines(feed)


def test_ingest_is_exactly_once_across_restarts_and_failures(spark):
    expected = _expected(spark)
    for batches_of, fail_batch in [(1, None), (3, None), (1, 1)]:
        out = _run(spark, tempfile.mkdtemp(prefix="stream-"), batches_of, fail_batch)
        got = feed_ingest.ingested_purchases(spark, out)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
        customer_totals.run_customer_totals(spark, out, os.path.join(os.path.dirname(out), "totals"))
        spend = {r["name"]: (r["lines"], r["purchases"], r["spend"])
                 for r in customer_totals.latest_totals(spark, out).collect()}
        assert spend == {"Zoe Park": (2, 2, 6.25), "Li Wei": (1, 2, 10.5)}
        q = {r["feed_file"]: r["reason"] for r in feed_ingest.quarantined(spark, out).collect()}
        assert q == {"b.tsv": "bad_price"}
        alerts = {r["feed_file"]: (r["rejected"], r["data_lines"])
                  for r in feed_ingest.rejection_alerts(spark, out).collect()}
        assert alerts == {"b.tsv": (1, 2)}
        hours = {r["hour_start"]: (r["raw_rows"], r["data_lines"], r["rejected"], r["purchases"]) for r in
                 feed_ingest.intake_by_hour(spark, out).collect()}
        assert hours == {dt.datetime(2024, 1, 1, 8): (3, 2, 0, 3), dt.datetime(2024, 1, 1, 9): (3, 2, 1, 1),
                         dt.datetime(2024, 1, 2, 8): (3, 0, 0, 0)}


def test_late_purchases_use_the_first_delivery(spark):
    out = _run(spark, tempfile.mkdtemp(prefix="stream-"), 1)
    late = {r["received_date"]: (r["purchases"], r["late"], r["max_days_late"])
            for r in feed_ingest.late_purchases(spark, out).collect()}
    assert late == {dt.date(2024, 1, 1): (4, 1, 31)}


def test_stream_on_the_odd_tables_equals_batch(spark, data_root):
    odd = f"{data_root}/odd"
    feed = jobs._feed(spark, odd)
    folder = tempfile.mkdtemp(prefix="stream-odd-")
    landing = os.path.join(folder, "landing")
    days = [r[0] for r in feed.select(F.to_date("received_at").alias("d")).distinct().orderBy("d").collect()]
    cut = days[len(days) // 2]
    for i, cond in enumerate([F.to_date("received_at") < F.lit(cut), F.to_date("received_at") >= F.lit(cut)]):
        _land(spark, [tuple(r) for r in feed.where(cond).collect()], landing, f"arrival-{i}", i)
    out = os.path.join(folder, "out")
    feed_ingest.run_feed_ingest(spark, landing, out, os.path.join(folder, "ckpt"), 1)
    got = feed_ingest.ingested_purchases(spark, out)
    expected = feedplan.feed_lines(feed)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_totals_touch_only_the_names_of_a_batch(spark):
    out, state = tempfile.mkdtemp(prefix="stream-totals-"), tempfile.mkdtemp(prefix="stream-totals-state-")
    at = dt.datetime(2024, 1, 1)

    def buy(batch, *names):
        rows = [(f"{batch}.tsv", i + 1, 0, name, 2.5, 2, at.date(), at) for i, name in enumerate(names)]
        spark.createDataFrame(rows, customer_totals.PURCHASES).write.parquet(f"{out}/purchases/batch_id={batch}")
        customer_totals.run_customer_totals(spark, out, state)
    buy(0, "Ada", "Bo", "Ada")
    buy(1, "Bo")
    written = spark.read.parquet(f"{out}/customer_totals")
    last = written.agg(F.max("batch_id")).first()[0]
    assert [(r["name"], r["lines"]) for r in written.where(F.col("batch_id") == last).collect()] == [("Bo", 2)]
    assert {r["name"]: r["spend"] for r in customer_totals.latest_totals(spark, out).collect()} == {"Ada": 10.0, "Bo": 10.0}
