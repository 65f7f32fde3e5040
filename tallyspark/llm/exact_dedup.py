"""Exact duplicates: texts that are equal once white space is deleted.

Tasks exchange Golomb-coded fingerprints (see ``fingerprints``) to find the
few documents whose text may occur twice.  Only the texts of suspects with
equal digests are compared byte by byte.  Every task picks them by a list of
their fingerprints, so no other text is shuffled; only if that list outgrows
``LOOKUP_ROWS`` does a shuffled join pick them.  A group of copies of any size
is counted before the shuffle, so it never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm import fingerprints as fp
from tallyspark.llm.staging import staged

# Repeated texts whose fingerprints every task may hold: eight bytes each, 32 MB at most.
LOOKUP_ROWS = 4_000_000


def normalised(text: str) -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", "")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the document of its group that stays.

    Of equal texts the one with the most code points in the original text
    stays, then the smallest id (a null id only if there is no other).
    Columns: the id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` of
    the normalised text.  Null and blank texts equal each other.  Rows that
    repeat an id together with its text each count in ``group_size`` and share
    one fate.  Other columns of ``docs`` are ignored; an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    rows = fp.row_count(docs)
    bits = fp.width(rows)
    n_owners = fp.owners(rows, min(64, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    text = docs.select(F.col(id_col).alias("id"), F.length(F.coalesce(text_col, F.lit(""))).cast("long").alias("points"),
                       normalised(text_col).alias("bare"))
    mark = F.shiftrightunsigned(F.xxhash64("bare"), 64 - bits).alias("mark")
    marked = text.select("id", F.unhex(F.sha2("bare", 256)).alias("sha"), "points", mark)
    found = staged(fp.flag_shared(marked, bits, n_owners), "suspects")

    suspects = found.where("shared")
    first = F.min(F.struct(-F.col("points"), F.col("id").isNull(), F.col("id").alias("id")))["id"].alias("keep_id")
    repeated = staged(suspects.groupBy("sha").agg(first, F.first("mark").alias("mark"), F.count(F.lit(1)).alias("n"))
                      .where("n > 1").drop("n"), "repeated")
    wanted = repeated.select("mark").distinct()
    if fp.row_count(repeated) <= LOOKUP_ROWS:
        wanted = F.broadcast(wanted)
    same = text.select("bare", mark).join(wanted, "mark", "left_semi") \
        .groupBy("bare").agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1") \
        .select(F.unhex(F.sha2("bare", 256)).alias("sha"), "group_size")
    groups = same.join(repeated.drop("mark"), "sha")
    alone = found.where(~F.col("shared")).select("id", "sha", F.lit(None).cast("long").alias("group_size"), F.col("id").alias("keep_id"))
    return suspects.join(groups, "sha", "left").select("id", "sha", "group_size", "keep_id").unionByName(alone).select(
        F.col("id").alias(id_col),
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))
