"""Writing tables: Parquet data sets committed through Spark's file commit protocol.

A job writes its files under a hidden ``_temporary`` folder and moves them
into place only when every task has finished, so readers (which skip names
starting with ``_`` or ``.``) never see a partial table, and a lost
executor's task is simply re-run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import scratch_path


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                sort_within: list[str] | None = None) -> int:
    """Write ``df`` as Parquet at ``path`` (mode 'overwrite' or 'append'); return its row count.

    The rows are counted while they are written (an observed metric), so
    the count costs no second pass.  ``sort_within`` orders rows inside
    each file, so a filter on those columns can skip row groups by their
    min/max statistics.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    seen = Observation("rows_written")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return int(seen.get["rows"])


def read_back(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read a written table; with ``like`` its columns come back in that order."""
    df = spark.read.parquet(path)
    return df.select(*like.columns) if like is not None else df


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to scratch space and read from there.

    Unlike a checkpoint, the files are columnar: a reader pays only for the columns it uses.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
