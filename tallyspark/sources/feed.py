"""Reading the raw order feed.

A feed arrives as tab-separated files, one customer per line, with a header
line at the top of each file.  Two forms are read:

* a landed feed: a Parquet data set with one row per file line
  (``feed_file``, ``line_no``, ``received_at`` and the eleven text fields);
* the delivered text files themselves, read in parallel and numbered per
  file from Spark's own file metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.model import FEED_SCHEMA, FEED_TEXT_FIELDS


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """A landed feed, its columns taken by position and given the feed schema."""
    df = spark.read.parquet(path)
    if len(df.columns) < len(FEED_SCHEMA.fields):
        raise ValueError(f"feed at {path} has {len(df.columns)} columns, "
                         f"expected {len(FEED_SCHEMA.fields)}")
    return df.select([
        df[src].cast(field.dataType).alias(field.name)
        for src, field in zip(df.columns, FEED_SCHEMA.fields)
    ])


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Delivered tab-separated files as a landed feed.

    Every line becomes a row; fields are taken by position with no quoting,
    an absent trailing field is null and extra fields are ignored.  The line
    number within each file is rebuilt without reading a file in one task:
    each split's lines are counted (a small table, one row per split), the
    counts of earlier splits of the same file give the split's first line
    number, and the position within the split follows the scan order.  ``received_at`` is the file's
    modification time.  A file delivered again in another folder keeps its name
    as ``feed_file`` and its own line numbers, so its lines count as copies.
    """
    raw = (
        spark.read.option("lineSep", "\n").text(path)
        .select(
            F.col("_metadata.file_name").alias("feed_file"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("_metadata.file_modification_time").alias("received_at"),
            F.col("value"),
        )
        # A file scan splits the same listing the same way under the same
        # settings, so the ids below repeat exactly when the scan runs again
        # within one execution (the second pass below, or a task re-run after
        # a lost executor); the text is never copied.  The split counts stay
        # lazy so both passes always run under the same settings.
        .withColumn("_row", F.monotonically_increasing_id())
    )
    blocks = raw.select("_path", "_block", "_row").groupBy("_path", "_block").agg(
        F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_lines"))
    # One row per file split; a file's window holds its splits only.
    blocks = blocks.withColumn(
        "_first_line",
        F.coalesce(
            F.sum("_lines").over(Window.partitionBy("_path").orderBy("_block")
                                 .rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)),
    )
    numbered = raw.join(blocks.select("_path", "_block", "_first_row", "_first_line"),
                        ["_path", "_block"])
    parts = F.split(F.col("value"), "\t", -1)
    return numbered.select(
        "feed_file",
        (F.col("_first_line") + F.col("_row") - F.col("_first_row")).cast(T.LongType()).alias("line_no"),
        "received_at",
        *[F.get(parts, i).alias(name) for i, name in enumerate(FEED_TEXT_FIELDS)],
    )
