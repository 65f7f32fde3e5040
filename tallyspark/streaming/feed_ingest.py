"""Ingest feed files as they land, exactly once, with restart from a checkpoint.

Landed feed files (Parquet, one row per file line) are read as a stream;
Spark's file source hands them over oldest first and its checkpoint records
which files each micro-batch took.  Every micro-batch:

* drops header rows and blank lines and keeps the earliest copy of each
  line inside the batch;
* drops lines whose (feed_file, line_no) an earlier batch already kept, so
  a file delivered again later adds nothing (earlier line keys are read only
  for files an earlier batch saw);
* checks the new lines and writes, each under ``batch_id=<n>``: the kept
  lines, the accepted purchases, the quarantined faults, and small per-batch
  increments of the monitoring counts (intake per hour, revenue per region
  and day, lateness per arrival day, units per product and arrival day, line
  counts per file) plus the files whose
  rejected share crossed the alert threshold.

Each output of batch n is written to its own partition in replace mode, so
a batch replayed after a failure rewrites exactly what it wrote before.
Results combine the increments of all batches; every combination is a sum,
count or maximum, so it does not depend on where batches were cut.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from tallyspark.functions import money
from tallyspark.functions.dates import utc_date, utc_hour
from tallyspark.model import FEED_SCHEMA, LIST_FIELDS
from tallyspark.plans import feed as feedplan

ALERT_SHARE = 0.01
KEY = ["feed_file", "line_no"]


def read_feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of feed rows, with the declared feed schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _earlier(spark: SparkSession, out_dir: str, table: str, batch_id: int) -> DataFrame | None:
    """Rows earlier batches wrote to ``table``, or None before the first batch."""
    try:
        df = spark.read.parquet(f"{out_dir}/{table}")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise
    return df.where(F.col("batch_id") < batch_id)


def _write(df: DataFrame, out_dir: str, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{out_dir}/{table}/batch_id={batch_id}")


def process_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Ingest one micro-batch of raw feed rows into the outputs under ``out_dir``."""
    spark = batch.sparkSession
    # These counts are all that is kept of the raw rows: reading the landed
    # files a second time costs less than holding the whole batch.
    intake = batch.groupBy("feed_file", utc_hour("received_at").alias("hour_start")) \
        .agg(F.count(F.lit(1)).alias("raw_rows")).persist()
    try:
        _write(intake.groupBy("hour_start").agg(F.sum("raw_rows").alias("raw_rows")), out_dir, "intake_raw", batch_id)

        scanned = feedplan.feed_scan(batch)
        # A repeated delivery repeats whole files: only lines of files that an
        # earlier batch already saw need the line-level check.  The file list
        # of one batch is small, so it is collected and pushed into the scan.
        seen_files = _earlier(spark, out_dir, "file_lines", batch_id)
        if seen_files is not None:
            again = [r["feed_file"] for r in intake.select("feed_file").distinct()
                     .join(seen_files.select("feed_file"), "feed_file", "left_semi").collect()]
            if again:
                seen = _earlier(spark, out_dir, "lines", batch_id).where(F.col("feed_file").isin(again))
                scanned = scanned.join(seen.select(*KEY), KEY, "left_anti")
        parsed = feedplan.parse_lines(scanned).drop(*LIST_FIELDS).persist()
        try:
            rejected = F.size("_faults") > 0
            lines = parsed.select(
                *KEY, "received_at", "name", rejected.alias("rejected"),
                F.when(rejected, F.lit(0)).otherwise(F.size("_items")).cast("long").alias("purchases"),
                F.array_sort(F.array_distinct(F.transform("_faults", lambda f: f["reason"]))).alias("reasons"))
            _write(lines, out_dir, "lines", batch_id)
            _write(feedplan.rejected_lines(parsed), out_dir, "quarantine", batch_id)
            bought = feedplan.purchases(feedplan.accepted_lines(parsed), keep=("received_at",))
            _write(bought.select(*feedplan.FEED_LINES_COLUMNS, "received_at"), out_dir, "purchases", batch_id)
            _write_increments(spark, lines, bought, out_dir, batch_id)
        finally:
            parsed.unpersist()
    finally:
        intake.unpersist()


def _write_increments(spark: SparkSession, lines: DataFrame, bought: DataFrame, out_dir: str, batch_id: int) -> None:
    amount = money.amount("unit_price", "quantity")
    received = utc_date("received_at")
    late_days = F.datediff(received, "order_date")
    increments = {
        "region_revenue": bought.groupBy("region", "order_date").agg(
            F.count(F.lit(1)).alias("purchases"), F.sum(amount).alias("amount")),
        "late_purchases": bought.groupBy(received.alias("received_date")).agg(
            F.count(F.lit(1)).alias("purchases"), F.count_if(late_days > 7).alias("late"),
            F.max(late_days).alias("max_days_late")),
        "product_units": bought.groupBy(received.alias("received_date"), "product_name").agg(
            F.sum("quantity").alias("units")),
        "file_lines": lines.groupBy("feed_file").agg(
            F.count(F.lit(1)).alias("data_lines"), F.count_if("rejected").alias("rejected"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("reasons")))).alias("reasons")),
    }
    for table, df in increments.items():
        _write(df, out_dir, table, batch_id)
    # Alerts: files of this batch whose rejected share, over every batch so
    # far, exceeds the threshold.
    touched = increments["file_lines"].select("feed_file")
    history = spark.read.parquet(f"{out_dir}/file_lines").where(F.col("batch_id") <= batch_id) \
        .join(touched, "feed_file", "left_semi")
    _write(_file_alerts(history), out_dir, "alerts", batch_id)


def _file_alerts(file_lines: DataFrame) -> DataFrame:
    per = file_lines.groupBy("feed_file").agg(
        F.sum("data_lines").alias("data_lines"), F.sum("rejected").alias("rejected"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("reasons")))).alias("reasons"))
    share = F.col("rejected") / F.col("data_lines")
    return per.where(F.col("data_lines") > 0).withColumn("share", share.cast("double")) \
        .where(F.col("share") > ALERT_SHARE).select(
            "feed_file", F.col("data_lines").cast("long").alias("data_lines"),
            F.col("rejected").cast("long").alias("rejected"), "share", "reasons")


def start_feed_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None, available_now: bool = False) -> StreamingQuery:
    """Start the ingest stream; ``available_now`` processes what has landed and stops."""
    writer = read_feed_stream(spark, landing_dir, max_files_per_trigger).writeStream \
        .foreachBatch(lambda df, batch_id: process_batch(df, batch_id, out_dir)) \
        .option("checkpointLocation", checkpoint_dir) \
        .queryName(f"feed_ingest_{os.path.basename(out_dir.rstrip('/'))}")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_feed_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Process every file that has landed so far, then stop."""
    query = start_feed_ingest(spark, landing_dir, out_dir, checkpoint_dir, max_files_per_trigger, available_now=True)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


# Results -----------------------------------------------------------------------------

def _table(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/{table}")


def ingested_purchases(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted purchases ingested so far, one row each."""
    return _table(spark, out_dir, "purchases").select(*feedplan.FEED_LINES_COLUMNS)


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    return _table(spark, out_dir, "quarantine").drop("batch_id")


def intake_by_hour(spark: SparkSession, out_dir: str) -> DataFrame:
    """Raw rows, new data lines, rejected lines and purchases per arrival hour."""
    raw = _table(spark, out_dir, "intake_raw").groupBy("hour_start").agg(F.sum("raw_rows").alias("raw_rows"))
    lines = _table(spark, out_dir, "lines").groupBy(utc_hour("received_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("data_lines"), F.count_if("rejected").alias("rejected"),
        F.sum("purchases").alias("purchases"))
    zero = F.lit(0).cast("long")
    return raw.join(lines, "hour_start", "full").select(
        "hour_start", F.coalesce(F.col("raw_rows").cast("long"), zero).alias("raw_rows"),
        F.coalesce("data_lines", zero).alias("data_lines"), F.coalesce("rejected", zero).alias("rejected"),
        F.coalesce(F.col("purchases").cast("long"), zero).alias("purchases")).orderBy("hour_start")


def region_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Revenue per region and order day, late purchases included."""
    return _table(spark, out_dir, "region_revenue").groupBy("region", "order_date").agg(
        F.sum("purchases").cast("long").alias("purchases"), money.rounded(F.sum("amount"), 2).alias("revenue")
    ).orderBy("region", "order_date")


def late_purchases(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per arrival day: purchases, those more than seven days late, and the largest delay."""
    return _table(spark, out_dir, "late_purchases").groupBy("received_date").agg(
        F.sum("purchases").cast("long").alias("purchases"), F.sum("late").cast("long").alias("late"),
        F.max("max_days_late").cast("long").alias("max_days_late")).orderBy("received_date")


def top_products_daily(spark: SparkSession, out_dir: str, n: int = 3) -> DataFrame:
    """Per arrival day, the ``n`` products with most units, ties kept."""
    units = _table(spark, out_dir, "product_units").groupBy("received_date", "product_name").agg(
        F.sum("units").cast("long").alias("units"))
    rank = F.rank().over(Window.partitionBy("received_date").orderBy(F.desc("units")))
    return units.withColumn("rank", rank.cast("long")).where(F.col("rank") <= n) \
        .orderBy("received_date", "rank", "product_name")


def rejection_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Files whose share of rejected lines exceeds the threshold, over every batch."""
    return _file_alerts(_table(spark, out_dir, "file_lines")).orderBy("feed_file")
