"""Tables written once to the cluster's shared folder and read back.

A staged table cuts the lineage: whoever reads it again, also after losing
executors, sees the same rows in the same form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyspark.session import scratch_path

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table of its own under the shared checkpoint folder.

    Once it is written nobody needs the shuffles behind it, so Spark frees
    their disk at once instead of at some later garbage collection.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
