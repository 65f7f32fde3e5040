"""Running spend per customer name, kept as the state of a stream.

The stream follows the purchases that the feed ingest writes.  Its state holds
one row of totals per name, so a micro-batch touches only the names in it and
costs the same after any number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.functions import money

PURCHASES = "feed_file string, line_no bigint, pos bigint, name string, unit_price double, quantity bigint, order_date date, received_at timestamp"
REPLAY = "200 days"


def running_totals(purchases: DataFrame, replay: str = REPLAY) -> DataFrame:
    """Lines, purchases, exact spend and last order date per name of a stream of purchases.

    An ingest that was stopped and runs again may write a batch twice: a purchase
    counts once if it comes again within ``replay`` of arrival time.
    """
    once = purchases.withWatermark("received_at", replay).dropDuplicatesWithinWatermark(["feed_file", "line_no", "pos"])
    return once.groupBy("name").agg(
        F.count_if(F.col("pos") == 0).alias("lines"), F.count(F.lit(1)).alias("purchases"),
        F.sum(money.amount("unit_price", "quantity")).alias("amount"), F.max("order_date").alias("last_order_date"))


def start_customer_totals(spark: SparkSession, ingest_dir: str, checkpoint_dir: str, available_now: bool = False) -> StreamingQuery:
    """Follow the ingest that writes to ``ingest_dir``; each batch writes the new totals of the names it changed.

    A batch replayed after a failure replaces what it wrote before.
    """
    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{ingest_dir}/customer_totals/batch_id={batch_id}")
    bought = spark.readStream.schema(PURCHASES).parquet(f"{ingest_dir}/purchases")
    writer = running_totals(bought).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def run_customer_totals(spark: SparkSession, ingest_dir: str, checkpoint_dir: str) -> None:
    """Add everything ingested so far, then stop."""
    start_customer_totals(spark, ingest_dir, checkpoint_dir, available_now=True).awaitTermination()


def latest_totals(spark: SparkSession, ingest_dir: str) -> DataFrame:
    """The current totals of every name."""
    values = ["lines", "purchases", "amount", "last_order_date"]
    last = spark.read.parquet(f"{ingest_dir}/customer_totals").groupBy("name").agg(F.max_by(F.struct(*values), "batch_id").alias("_t"))
    return last.select("name", "_t.lines", "_t.purchases", money.rounded("_t.amount", 2).alias("spend"), "_t.last_order_date").orderBy("name")
