"""From raw documents to a training mix.

Toxic documents go, then copies, near copies and benchmark leaks, and the rest
is mixed to the sources' target weights.  Each stage reads what the one before
wrote.  ``run`` numbers the rows first, by id and text, so each stays or goes by
its own text, also if it has no id or shares it, and however the input is cut
into files.  A stage that gets documents without these numbers knows them by
``doc_id``: rows that repeat one stay or go together, and rows without one stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import decontamination, exact_dedup, jaccard_join, mixing, toxicity
from tallyspark.llm.staging import staged


ROW = "_corpus_row"


def _key(docs: DataFrame) -> str:
    return ROW if ROW in docs.columns else "doc_id"


def _free(name: str, docs: DataFrame) -> str:
    """``name``, with underscores after it as long as ``docs`` has such a column."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select(_key(docs)), _key(docs), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is more likely toxic than not go; labels come from ``labels``."""
    model = toxicity.train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return _without(docs, toxicity.score(docs, model, _key(docs)).where("toxic"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts stays."""
    fate = exact_dedup.exact_duplicates(docs, _key(docs)).groupBy(_key(docs)).agg(F.max("kept").alias("kept"))
    return _without(docs, fate.where(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near copies stays."""
    return _without(docs, jaccard_join.near_duplicates(docs, _key(docs)).where(F.col("component_id") != F.col(_key(docs))))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold an item of ``benchmark``, edited or not, go."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _without(docs, decontamination.contaminated(docs, benchmark, _key(docs)).select(_key(docs)).distinct())


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix itself: a row per copy taken, numbered by ``copy`` (``copy_`` if there is such a column); a source's last one is cut to fit."""
    key, take, copy = (_free(name, docs) for name in ("mix_key", "mix_take", "copy"))
    # By now the texts differ, so a hash of them orders the documents at random, but always in the same way.
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text") if ROW in docs.columns else F.col("doc_id"))
    plan = mixing.mix(keyed, key).where("taken > 0").groupBy(F.col(key).alias(take)) \
        .agg(F.max(F.struct("copies", "part")).alias("plan")).select(F.struct(F.col(take).alias("id"), "plan").alias(take))
    copies, part = F.col(f"{take}.plan.copies"), F.col(f"{take}.plan.part")
    rows = keyed.join(plan, F.col(key).eqNullSafe(F.col(f"{take}.id"))) \
        .withColumn(copy, F.explode(F.sequence(F.lit(1), (copies + F.when(part > 0, 1).otherwise(0)).cast("int"))))
    cut = F.col(copy) > copies
    rows = rows.withColumn("text", F.when(cut, mixing.first_words("text", f"{take}.plan.part")).otherwise(F.col("text")))
    return rows.withColumn("n_chars", F.when(cut, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns, copy)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    content = F.xxhash64("doc_id", "text")
    ordered = docs.repartitionByRange(F.asc_nulls_last("doc_id"), content).sortWithinPartitions(F.asc_nulls_last("doc_id"), content)
    docs = staged(ordered.withColumn(ROW, F.monotonically_increasing_id()), "numbered")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs.drop(ROW)
