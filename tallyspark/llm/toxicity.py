"""Grade the severity of toxic language with a cumulative-link regression.

The model has one weight per term (a word or its beginning) and one
threshold per grade: the chance
that a text reaches grade k is ``sigmoid(weights . terms - threshold_k)``, so
all grades share what is learned about a term.  The result is the expected
grade.  Terms are the ones that set labelled toxic texts apart from clean ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.arrowtext import prefix_hash, slices, span_hash, without_punctuation, word_hashes

MAX_LABELLED = 20_000
MAX_WORDS = 2_000
MIN_DOCS = 3
STEM_BYTES = 4


@dataclass
class ToxicityModel:
    words: np.ndarray       # sorted hashes of the words that count
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one for each grade above 0


def _terms(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's words and of their first four bytes, and the row offsets.

    Punctuation counts as space.  Beginnings catch the endings and compounds
    of a word that were not in the labelled sample.
    """
    clean = without_punctuation(data)
    words, start, end, word_at = word_hashes(clean, at)
    stems = ~span_hash(prefix_hash(clean, lower=True), start, np.minimum(start + STEM_BYTES, end))
    return np.stack([words, stems], axis=1).ravel(), 2 * word_at


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean documents hold each word, per slice of a batch."""
    for batch in batches:
        toxic = np.asarray(batch.column(1)).astype(bool)
        for first, last, data, at in slices(batch.column(0)):
            words, word_at = _terms(data, at)
            row = np.repeat(np.arange(last - first), np.diff(word_at))
            order = np.lexsort((row, words))
            words, row = words[order], row[order]
            new = np.ones(len(words), bool)
            new[1:] = (words[1:] != words[:-1]) | (row[1:] != row[:-1])
            words, hit = words[new], toxic[first:last][row[new]]
            each, start = np.unique(words, return_index=True)
            if len(each):
                bad = np.add.reduceat(hit.astype(np.int64), start)
                total = np.diff(np.append(start, len(words)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(each.view(np.int64)), pa.array(bad), pa.array(total - bad)], ["word", "toxic", "clean"])


def _features(column: pa.Array, words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of texts: row, term number and root of the count of every known term."""
    for first, last, data, at in slices(column):
        found, word_at = _terms(data, at)
        counts = np.diff(word_at)
        slot = np.minimum(np.searchsorted(words, found), max(0, len(words) - 1))
        hit = words[slot] == found if len(words) else np.zeros(len(found), bool)
        row = np.repeat(np.arange(last - first), counts)[hit]
        key, n = np.unique(row * max(1, len(words)) + slot[hit], return_counts=True)
        yield first, last, key // max(1, len(words)), key % max(1, len(words)), np.sqrt(n)


def fit_cumulative_link(row: np.ndarray, col: np.ndarray, value: np.ndarray, grade: np.ndarray, n_features: int,
                        n_grades: int, steps: int = 1000, penalty: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood weights and thresholds, by gradient ascent with adaptive steps."""
    n = max(1, len(grade))
    theta = np.zeros(n_features + n_grades - 1)
    theta[n_features:] = np.arange(n_grades - 1) + 1.0
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    rows = np.arange(len(grade))
    for step in range(1, steps + 1):
        weights, cuts = theta[:n_features], np.sort(theta[n_features:])
        score = np.bincount(row, weights=value * weights[col], minlength=len(grade)) if len(row) else np.zeros(len(grade))
        reach = np.ones((len(grade), n_grades + 1))
        reach[:, 1:-1] = 1 / (1 + np.exp(-np.clip(score[:, None] - cuts, -40, 40)))
        reach[:, -1] = 0
        low, high = reach[rows, grade], reach[rows, grade + 1]
        chance = np.maximum(low - high, 1e-12)
        slope = 1 - low - high
        gradient = np.zeros_like(theta)
        gradient[:n_features] = np.bincount(col, weights=value * slope[row], minlength=n_features) / n - penalty * weights
        for k in range(1, n_grades):
            inner = reach[:, k] * (1 - reach[:, k]) / chance
            gradient[n_features + k - 1] = (inner[grade == k - 1].sum() - inner[grade == k].sum()) / n
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        theta = theta + 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        theta[n_features:] = np.sort(theta[n_features:])
    return theta[:n_features], theta[n_features:]


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          toxic_col: str = "toxic", max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit the model on at most ``max_labelled`` labelled documents.

    Labels only say toxic or not, so toxic texts are graded by how many
    telling terms they hold: the lower half is grade 1, the upper half grade 2.
    Rows with a null id or label are skipped.  Without toxic samples nothing
    counts as toxic.
    """
    sample = labels.where(F.col(toxic_col).isNotNull() & F.col(id_col).isNotNull()) \
        .groupBy(F.col(id_col).alias("_id")).agg(F.max(toxic_col).alias("_toxic")) \
        .orderBy(F.xxhash64("_id"), "_id").limit(max_labelled)
    texts = docs.select(F.col(id_col).alias("_id"), text_col).join(F.broadcast(sample), "_id").select(text_col, "_toxic")
    counts = texts.mapInArrow(_document_counts, "word bigint, toxic bigint, clean bigint") \
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    telling = counts.where((F.col("toxic") >= MIN_DOCS) & (F.col("toxic") > 4 * F.col("clean"))) \
        .orderBy(F.desc(F.col("toxic") - 4 * F.col("clean")), "word").limit(MAX_WORDS)
    words = np.sort(np.array([r["word"] for r in telling.collect()], np.int64).view(np.uint64))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, row, col, value in _features(batch.column(0), words):
                at = np.searchsorted(row, np.arange(last - first + 1))
                yield pa.RecordBatch.from_pydict({
                    "toxic": pa.array(np.asarray(batch.column(1))[first:last].astype(np.int64)),
                    "col": pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(col.astype(np.int64))),
                    "value": pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(value.astype(float)))})
    rows = texts.mapInArrow(gather, "toxic bigint, col array<bigint>, value array<double>") \
        .orderBy("toxic", "col", "value").toPandas()
    hits = rows["value"].map(lambda v: float(np.sum(v))).to_numpy(float)
    toxic = rows["toxic"].to_numpy(int) > 0
    told = toxic & (hits > 0)
    grade = toxic + (told & (hits > (np.median(hits[told]) if told.any() else 0))).astype(int)
    lengths = rows["col"].map(len).to_numpy(int)
    flat = lambda c, kind: np.concatenate([np.asarray(x, kind) for x in rows[c]]) if len(rows) else np.zeros(0, kind)
    weights, thresholds = fit_cumulative_link(
        np.repeat(np.arange(len(rows)), lengths), flat("col", int), flat("value", float), grade, len(words), 3)
    return ToxicityModel(words, weights, thresholds)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``severity`` (expected grade, 0 to 2) and ``toxic`` (grade 1 or more is likelier than not).

    One row per input row.  Null and empty texts have no telling words and
    are as clean as a text can be.
    """
    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros(batch.num_rows)
            for first, last, row, col, value in _features(batch.column(1), model.words):
                if len(row):
                    total[first:last] = np.bincount(row, weights=value * model.weights[col], minlength=last - first)
            reach = 1 / (1 + np.exp(-np.clip(total[:, None] - model.thresholds, -40, 40)))
            likely = (reach[:, 0] >= 0.5) & (total > 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(reach.sum(axis=1)), pa.array(likely)],
                                             ["id", "severity", "toxic"])
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(grade, f"id {kind}, severity double, toxic boolean") \
        .withColumnRenamed("id", id_col)
