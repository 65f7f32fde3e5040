"""Mix sources to target weights, to the word.

Documents get hash-random keys and are range-sorted within their source.  A
distributed prefix sum of their word counts tells how far into the source's
budget each one falls: those within it are taken, the one across its edge in
part.  A budget larger than the source repeats the whole source first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.staging import staged
from tallyspark.operators.dense_ids import assign_dense_ids, running_total

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Per source its words and its target: a share of all words by weight.

    Sources in code point order (null last) take the weights in turn.  A
    target stops at ``most_repeats`` times its source's words; what it can't
    take is shared among the others by weight.  All targets then are
    ``min(cap, weight * level)`` for one level: the largest of the levels
    found by capping the sources one after the other, tightest first.
    """
    per_source = staged(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    ranked = assign_dense_ids(per_source, [F.asc_nulls_last("source")], "turn")
    capped = ranked.select(
        "source", "source_size", "turn", (F.col("source_size") * most_repeats).cast("double").alias("cap"),
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                     (F.pmod(F.col("turn") - 1, F.lit(len(weights))) + 1).cast("int")).alias("weight"))
    filled = running_total(capped, [F.col("cap") / F.col("weight"), "turn"], {"caps": "cap", "weights": "weight"})
    total = capped.agg(F.sum("source_size").alias("words"), F.sum("weight").alias("all_weights"))
    level = filled.crossJoin(F.broadcast(total)).agg(F.max(
        (F.col("words") - F.col("caps") + F.col("cap"))
        / (F.col("all_weights") - F.col("weights") + F.col("weight"))).alias("level"))
    return capped.crossJoin(F.broadcast(level)).select(
        "source", "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS, seed: int = 17) -> DataFrame:
    """One row per document: how often, and how much of it, the mix takes.

    Columns: the id, ``size`` (words), ``source_size``, ``target``, ``copies``
    (whole repeats), ``part`` (words of one more, cut copy) and ``taken``, all
    words.  Taken words of a source add up to its target, rounded.  Null and
    blank texts have size 0 and are never taken; documents without a source
    form a source.  Rows that repeat an id are taken each for itself.  The
    same input gives the same mix.
    """
    sizes = staged(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(_WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = staged(source_targets(sizes, weights, most_repeats), "targets")
    keyed = sizes.withColumn("key", F.xxhash64(F.col("id"), F.lit(seed)))
    order = [F.asc_nulls_last("source"), F.asc("key"), F.asc("id"), F.asc("size")]
    summed = running_total(keyed, order, {"upto": "size"})
    ahead = running_total(targets, [F.asc_nulls_last("source")], {"through": "source_size"}).select(
        F.col("source").alias("of"), "source_size", "target", (F.col("through") - F.col("source_size")).alias("ahead"))
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.expr("cast(round(target) as bigint) div source_size")).otherwise(0)
    joined = summed.join(ahead, F.col("source").eqNullSafe(F.col("of"))) \
        .withColumn("copies", F.when(F.col("size") > 0, whole).otherwise(0).cast("long")) \
        .withColumn("left", budget - whole * F.col("source_size") - (F.col("upto") - F.col("size") - F.col("ahead"))) \
        .withColumn("part", F.greatest(F.lit(0), F.least("left", "size")).cast("long"))
    out = joined.withColumn("copies", F.col("copies") + F.when((F.col("part") == F.col("size")) & (F.col("size") > 0), 1).otherwise(0)) \
        .withColumn("part", F.when(F.col("part") == F.col("size"), 0).otherwise(F.col("part")).cast("long"))
    return out.select(F.col("id").alias(id_col), "size", F.col("source_size").cast("long").alias("source_size"),
                      "target", "copies", "part", (F.col("copies") * F.col("size") + F.col("part")).alias("taken"))


def first_words(text: str, words: str):
    """The text up to the end of its ``words``-th word, white space kept."""
    pieces = F.split(F.col(text), r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(pieces, F.lit(1), F.col(words).cast("int")), "")
