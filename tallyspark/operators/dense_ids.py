"""Global orderings computed without gathering rows into one partition.

A global ``row_number()`` or running sum would move every row into a single
task.  Instead rows are range-partitioned on the sort key and sorted inside
each partition; each row records its partition and its position inside it.
That layout is checkpointed, because range bounds come from a sample and
must not be re-drawn, and per-partition counts or sums give each partition
its offset.  The offsets table has one row per partition, a bound set by
the partition count and not by the data, so it is broadcast.

Results depend only on the sort key, never on how the input was split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import checkpoint_dir

_PID = "_layout_pid"
_POS = "_layout_pos"


def sorted_layout(df: DataFrame, order_by: Sequence[str | Column],
                  num_partitions: int | None = None) -> DataFrame:
    """Range-partitioned, sorted and checkpointed rows with partition and position."""
    checkpoint_dir(df.sparkSession)
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    return (
        ranged.sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        # monotonically_increasing_id holds the partition index in its upper
        # 31 bits and the row's position within the partition in the lower 33.
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33))
        .checkpoint(eager=True)
    )


def _offsets(layout: DataFrame, weight: Column) -> DataFrame:
    per = layout.groupBy(_PID).agg(F.sum(weight).alias("_w"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    return per.select(_PID, F.sum("_w").over(before).alias("_offset"))


def assign_dense_ids(df: DataFrame, order_by: Sequence[str | Column], id_col: str,
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = 1..n following ``order_by`` (which must be unique).

    The id column comes first, followed by the input columns.
    """
    layout = sorted_layout(df, order_by, num_partitions)
    offsets = _offsets(layout, F.lit(1).cast("long")).fillna(0, subset=["_offset"])
    out = layout.join(F.broadcast(offsets), _PID).withColumn(
        id_col, (F.col("_offset") + F.col(_POS) + 1).cast("long"))
    return out.select(id_col, *df.columns)


def running_total(df: DataFrame, order_by: Sequence[str | Column], sums: dict[str, str]) -> DataFrame:
    """Add running sums: ``{out: value}`` sums ``value`` over rows up to and including this one.

    ``order_by`` must be unique.  Within a partition the running sum is a
    window over that partition's rows only (about n / partitions rows).
    """
    layout = sorted_layout(df, order_by)
    upto = Window.partitionBy(_PID).orderBy(_POS).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    per = layout.groupBy(_PID).agg(*[F.sum(v).alias(f"_w_{o}") for o, v in sums.items()])
    offsets = per.select(_PID, *[F.sum(f"_w_{o}").over(before).alias(f"_o_{o}") for o in sums])
    out = layout.select("*", *[F.sum(v).over(upto).alias(f"_in_{o}") for o, v in sums.items()]) \
        .join(F.broadcast(offsets), _PID)
    for o in sums:
        out = out.withColumn(o, F.when(F.col(f"_o_{o}").isNull(), F.col(f"_in_{o}"))
                             .otherwise(F.col(f"_in_{o}") + F.col(f"_o_{o}")))
    return out.select(*df.columns, *sums)


def count_before(df: DataFrame, value: str, out_col: str, descending: bool = False) -> DataFrame:
    """Add ``out_col``: how many rows have a smaller ``value`` (larger if descending).

    The rows are counted per distinct value, the counts accumulated in value
    order with ``running_total``, and the result joined back on the value.
    The per-value count is a partial aggregate and the join's right side has
    one row per value, so many rows sharing one value do not skew either.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    order = [F.desc(value) if descending else F.asc(value)]
    cum = running_total(counts, order, {"_upto": "_n"})
    before = cum.select(value, (F.col("_upto") - F.col("_n")).cast("long").alias(out_col))
    return df.join(before, value)
