"""Reading delivered .tsv feed files: fields by position, line numbers per file."""

from __future__ import annotations

import os
import tempfile

from tallyspark.model import FEED_HEADER
from tallyspark.plans import feed as feedplan
from tallyspark.sources.feed import read_feed_files


def _write(folder, name, lines, newline="\n"):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(newline.join(lines) + newline)


def test_tsv_files_read_by_position_with_line_numbers(spark):
    folder = tempfile.mkdtemp(prefix="feed-files-")
    header = "\t".join(FEED_HEADER)
    # Made-up feed lines; each file is long enough to span several splits.
    body = [f"Cust {i}\t{i} Elm St\tLyon\tFrance\tEurope\tTea;Bread\tDrinks;Bakery\tPoured;Baked\t2.50;1.25\t1;2\t"
            f"20230101;20230102" for i in range(1, 400)]
    _write(folder, "orders_a.tsv", [header, *body])
    _write(folder, "orders_b.tsv", [header, "Zoë \"Quote\" Park\t\tOsaka\tJapan\tAsia\tTea\tDrinks\tPoured\t2.50\t1\t20230105",
                                    "", "Short Line\tx\ty"], newline="\r\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        feed = read_feed_files(spark, folder)
        rows = {(r["feed_file"], r["line_no"]): r for r in feed.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 400 + 4
    assert sorted(n for f, n in rows if f == "orders_a.tsv") == list(range(400))
    assert rows[("orders_a.tsv", 0)]["name"] == "Name"
    assert rows[("orders_a.tsv", 257)]["name"] == "Cust 257" and rows[("orders_a.tsv", 257)]["address"] == "257 Elm St"
    quoted = rows[("orders_b.tsv", 1)]
    assert quoted["name"] == "Zoë \"Quote\" Park" and quoted["address"] == "" and quoted["order_dates"] == "20230105\r"
    assert rows[("orders_b.tsv", 2)]["name"] == "\r" and rows[("orders_b.tsv", 2)]["address"] is None
    short = rows[("orders_b.tsv", 3)]
    assert short["city"] == "y\r" and short["country"] is None

    scanned = {(r["feed_file"], r["line_no"]): r for r in feedplan.feed_scan(feed).collect()}
    assert ("orders_b.tsv", 2) not in scanned and ("orders_a.tsv", 0) not in scanned
    assert scanned[("orders_b.tsv", 1)]["order_dates"] == "20230105"
    lines = feedplan.feed_lines(feed)
    assert lines.count() == 399 * 2 + 1


def test_a_file_delivered_twice_in_other_folders_counts_once(spark):
    folder = tempfile.mkdtemp(prefix="feed-twice-")
    # Made-up feed lines.
    line = "Ann Lee\t1 Elm St\tLyon\tFrance\tEurope\tTea;Bread\tDrinks;Bakery\tPoured;Baked\t{};1.25\t1;2\t20230101;20230102"
    for day in ("monday", "tuesday"):
        os.mkdir(os.path.join(folder, day))
        _write(os.path.join(folder, day), "orders.tsv", ["\t".join(FEED_HEADER), line.format("0.1234567"), line.format("1234567890123")])
    rows = feedplan.feed_lines(read_feed_files(spark, f"{folder}/*/*.tsv")).collect()
    assert len(rows) == 4
    assert {r["unit_price"] for r in rows} == {0.1234567, 1234567890123.0, 1.25}
