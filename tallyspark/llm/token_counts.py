"""Token totals of a corpus for every context limit, from one exact histogram.

Documents are tokenized where they lie and counted by length; partial counts
are all that is shuffled.  Running sums over the lengths then answer totals,
quantiles and truncated totals without reading a text again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.dense_ids import running_total

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Runs of white space that are cut out before the pattern sees the text: it gives up on those of about a million.
LONG_RUN = re.compile(r"[^\S\x1c-\x1f]{10000,}")
_encoders: dict[int, object] = {}


def _encoder(ranks: bytes):
    key = hash(ranks)
    if key not in _encoders:
        import tiktoken
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _encoders[key] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    return _encoders[key]


def count_tokens(encoder, text: str) -> int:
    """Tokens of a whole text, however long its runs of one character are.

    The pattern makes one piece of a run of white space, but leaves its last
    character to the word that follows; cutting there gives the same tokens.
    """
    total = done = 0
    for run in LONG_RUN.finditer(text):
        end = run.end() - (run.end() < len(text))
        total += len(encoder.encode_ordinary(text[done:run.start()])) + len(encoder._encode_single_piece(text[run.start():end].encode()))
        done = end
    return total + len(encoder.encode_ordinary(text[done:]))


def with_token_count(docs: DataFrame, text_col: str = "text", rank_file: str | None = None) -> DataFrame:
    """``n_tokens`` of every row's whole text; null and empty texts have none."""
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as file:  # a vocabulary, about a megabyte whatever the corpus
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value)
        for batch in batches:
            lengths = [count_tokens(encoder, x.as_py()) if x.is_valid else 0 for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["n_tokens"])
    return docs.select(text_col).mapInArrow(count, "n_tokens bigint")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Per length: its documents, running sums, and the corpus cut to that length.

    ``documents_upto`` and ``tokens_upto`` count documents of at most
    ``n_tokens``; ``documents_longer`` those above; ``tokens_within`` is the
    corpus total if every document is cut after ``n_tokens``; ``quantile`` is
    the share of documents of at most this length.  An empty table has no rows.
    """
    counts = lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents")) \
        .withColumn("tokens", F.col("n_tokens") * F.col("documents"))
    summed = running_total(counts, ["n_tokens"], {"documents_upto": "documents", "tokens_upto": "tokens"})
    whole = summed.agg(F.max("documents_upto").alias("all_documents"))
    longer = F.col("all_documents") - F.col("documents_upto")
    return summed.crossJoin(F.broadcast(whole)).select(
        "n_tokens", "documents", "tokens", "documents_upto", "tokens_upto", longer.alias("documents_longer"),
        (F.col("tokens_upto") + longer * F.col("n_tokens")).alias("tokens_within"),
        (F.col("documents_upto") / F.col("all_documents")).alias("quantile"))


def tokens_within(histogram: DataFrame, limit: int) -> int:
    """Corpus tokens if every document is cut after ``limit`` tokens."""
    cut = F.sum(F.least("n_tokens", F.lit(limit)) * F.col("documents"))
    return histogram.agg(F.coalesce(cut, F.lit(0))).first()[0]


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The shortest length that at least ``share`` of the documents don't exceed."""
    return histogram.where(F.col("quantile") >= share).agg(F.min("n_tokens")).first()[0]
