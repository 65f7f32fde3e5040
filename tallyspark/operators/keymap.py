"""Name-to-id maps: each distinct name maps to the highest id carrying it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_map(df: DataFrame, name: str | Column, id_col: str, name_alias: str | None = None) -> DataFrame:
    """One row per distinct name (compared exactly) with its highest id.

    A grouped max keeps the map one row per name, so joining it never fans
    out; the aggregate is partial on the map side, so a name repeated on
    many rows costs one row per task before the shuffle.
    """
    name_col = F.col(name) if isinstance(name, str) else name
    alias = name_alias or (name if isinstance(name, str) else "name")
    return df.groupBy(name_col.alias(alias)).agg(F.max(id_col).alias(id_col))
