"""Texts that are a single typing error apart, found without comparing all pairs.

Two texts are one insertion, deletion, replacement or swap of neighbours apart
only if they have a text in common among themselves and what is left of them
without one character.  These short lists are joined by hash; what meets there is then
compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_error_apart(a: Column, b: Column) -> Column:
    """Whether one typing error turns ``a`` into ``b``; equal texts are none apart."""
    swapped = lambda i: F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)),
                                 F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a))) == b
    swap = F.when((F.length(a) == F.length(b)) & (F.length(a) >= 2),
                  F.exists(F.sequence(F.lit(1), F.length(a) - 1), swapped)).otherwise(False)
    return (a != b) & ((F.levenshtein(a, b, 1) == 1) | swap)


def _shortened(text: Column) -> Column:
    """The text and every text that one deletion leaves of it, as hashes."""
    without = lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    cut = F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)), without)).otherwise(F.array().cast("array<bigint>"))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), cut))


def typing_error_pairs(texts: DataFrame, text: str, within: list[str]) -> DataFrame:
    """``text_a``, ``text_b`` (in this order) of distinct texts one error apart whose ``within`` columns are equal."""
    # Every text brings a row per character, so neither side of the join is small enough to be sent to all tasks.
    index = texts.select(*within, text).distinct().select(*within, text, F.explode(_shortened(F.col(text))).alias("_cut"))
    a, b = f"{text}_a", f"{text}_b"
    met = index.withColumnRenamed(text, a).hint("merge").join(index.withColumnRenamed(text, b), [*within, "_cut"])
    return met.where((F.col(a) < F.col(b)) & one_error_apart(F.col(a), F.col(b))).select(*within, a, b).distinct()
