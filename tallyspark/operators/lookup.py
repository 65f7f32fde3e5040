"""Lookups that must find every key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def required(df: DataFrame, known: DataFrame, key: str, id_col: str, what: str) -> DataFrame:
    """``df`` with the ``id_col`` that ``known`` has for its ``key``.

    A key that ``known`` lacks stops the job with an error that names it,
    instead of dropping the row.  ``known`` has one row per key.
    """
    missing = F.raise_error(F.concat(F.lit(f"unknown {what}: "), F.coalesce(F.col(key), F.lit("(none)"))))
    found = F.when(F.col("_id").isNotNull(), F.col("_id")).otherwise(missing.cast("bigint"))
    return df.join(known.select(key, F.col(id_col).alias("_id")), key, "left").withColumn(id_col, found).drop("_id")
