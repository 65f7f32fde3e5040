"""The text jobs over a folder of tables: ``documents``, ``labels``, ``pages``, ``benchmark``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    license_scan,
    mixing,
    neighbour_graph,
    secret_scan,
    suffix_dedup,
    token_counts,
    toxicity,
    url_filter,
    vector_codes,
)
from tallyspark.llm.staging import staged

# Where the crawl may come from: verdict and host/path-prefix.
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/"))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts per known form and all spans."""
    docs = _table(spark, tables_dir, "documents")
    found = secret_scan.scan(docs, secret_scan.train(docs))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def toxic_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity grade of every document's language."""
    docs = _table(spark, tables_dir, "documents")
    return toxicity.score(docs, toxicity.train(docs, _table(spark, tables_dir, "labels")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a mix of the sources at weights 1, 2, 3 takes."""
    return mixing.mix(_table(spark, tables_dir, "documents"))


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.scan_licenses(_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by the rule that fits it best."""
    return url_filter.filter_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of document lengths in tokens, with totals for every context limit."""
    return token_counts.length_histogram(token_counts.with_token_count(_table(spark, tables_dir, "documents")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies."""
    return jaccard_join.near_duplicates(_table(spark, tables_dir, "documents"))


def benchmark_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, or an edited copy of one."""
    return decontamination.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document also stands elsewhere, and what is left without it."""
    found = suffix_dedup.repeated_passages(_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        "kept_sha256")


def vector_compression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every embedding, the error of its label, and the codebooks' fingerprint."""
    codes, books = vector_codes.compress(_table(spark, tables_dir, "embeddings"))
    codes = staged(codes, "codes")
    per_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    two_digits = F.array_join(F.transform("code", lambda entry: F.format_string("%02x", entry)), "")
    return codes.join(per_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", two_digits.alias("code"), "error", "label_error", F.lit(vector_codes.fingerprint(books)).alias("codebooks_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbour_graph.search(neighbour_graph.build(vectors), vectors.where("vec_id % 20 = 0"))
