"""Order lines stored so that a customer, a product or a day lies in few files.

Each of the three columns is cut into ranges of about equally many lines, and
the bits of a line's three range numbers are interleaved.  The upper bits name
a cell, a small range of all three columns; a file never holds lines of two
cells, and a crowded cell has several files.
A list of the files with their smallest and largest values lets a lookup open
only those that can hold what it looks for.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.model import ORDER_DETAIL_SCHEMA
from tallyspark.sources.store import write_table

CELL = "cell"
KEYS = ("customer_id", "product_id", "order_date")
LEAST_FILES = 64
FILE_LINES = 5_000_000


def _number(name: str) -> Column:
    return F.unix_date(name) if name == "order_date" else F.col(name)


def _ranges_below(value: Column, cuts: list[int]) -> Column:
    """How many of the ``cuts`` lie below ``value``."""
    return F.size(F.filter(F.lit(sorted(set(cuts))).cast("array<bigint>"), lambda cut: cut < value))


def write_by_any_key(lines: DataFrame, path: str, file_lines: int = FILE_LINES) -> None:
    """Write all ``lines`` under ``path/lines`` and the list of their files under ``path/files``."""
    count = lines.count()
    files = max(LEAST_FILES, math.ceil(count / file_lines))
    bits = math.ceil(math.log2(files) / 3) + 2
    steps = [i / 2**bits for i in range(1, 2**bits)]
    cuts = lines.agg(*[F.percentile_approx(_number(k), steps, 20 * 2**bits).alias(k) for k in KEYS]).first()
    parts = [_ranges_below(_number(name), cuts[name] or []) for name in KEYS]
    place = F.lit(0).cast("long")
    for k, part in enumerate(parts):
        for b in range(bits):
            place = place + F.shiftleft(F.shiftright(part, b).bitwiseAND(F.lit(1)).cast("long"), 3 * b + k)
    placed = lines.withColumn("_place", place).withColumn(CELL, F.shiftright("_place", 3 * (bits - round(math.log2(files) / 3))))
    # Lines of one place are told apart by day and id, so a common customer or product is spread over several tasks.
    laid = placed.repartitionByRange(files, "_place", "order_date", "order_id").sortWithinPartitions("_place")
    laid.drop("_place").write.partitionBy(CELL).parquet(f"{path}/lines")
    spans = [f(k).alias(f"{name}_{k}") for k in KEYS for name, f in (("least", F.min), ("most", F.max))]
    stored = lines.sparkSession.read.parquet(f"{path}/lines") if count else lines.limit(0).withColumn("_metadata", F.lit(None).cast("struct<file_path:string>"))
    write_table(stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(*spans).coalesce(1), f"{path}/files")


def files_with(spark: SparkSession, path: str, column: str, value) -> list[str]:
    """The files whose range in ``column`` encloses ``value``."""
    held = F.lit(value).between(F.col(f"least_{column}"), F.col(f"most_{column}"))
    return [r["file"] for r in spark.read.parquet(f"{path}/files").where(held).select("file").collect()]


def lookup(spark: SparkSession, path: str, column: str, value) -> DataFrame:
    """All order lines with ``value`` in ``column``, read from the files that can hold it."""
    files = files_with(spark, path, column, value)
    found = spark.read.schema(ORDER_DETAIL_SCHEMA).parquet(*files) if files else spark.createDataFrame([], ORDER_DETAIL_SCHEMA)
    return found.where(F.col(column) == F.lit(value))


def lookup_report(lines: DataFrame, path: str) -> DataFrame:
    """Store ``lines`` at ``path`` and look up customer, product and day of the latest one, with the files read for it."""
    spark = lines.sparkSession
    write_by_any_key(lines, path)
    files = spark.read.parquet(f"{path}/files").count()
    last = lines.agg(F.max_by(F.struct(*KEYS), "order_id").alias("last")).first()["last"]
    rows = []
    for column in KEYS if last else ():
        found = lookup(spark, path, column, last[column]).agg(F.count(F.lit(1)), F.sum("quantity")).first()
        rows.append((column, str(last[column]), found[0], found[1], files, len(files_with(spark, path, column, last[column]))))
    return spark.createDataFrame(rows, "column_name string, value string, lines bigint, units bigint, files bigint, files_read bigint")
