"""Find copies of benchmark items in training texts, edited ones included.

The word n-grams of the items are the seeds.  A scan of the texts looks for
them; where one occurs, the passage around it is aligned with its item word by
word (Smith-Waterman), so replaced, dropped and added words only lower the
score.  However often a seed occurs, each passage counts: frequent copies make
their own seeds frequent.  Passages with too few of the item's words to reach
the least score are left out before.  The items come to the texts in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.arrowtext import shingles, slices, without_punctuation, word_hashes
from tallyspark.llm.fingerprints import row_count

SEED_WORDS = 3
MIN_SCORE = 0.4
# So many words at least must match, of shorter items nine tenths: a phrase like "what is the" is no copy.
MIN_WORDS, MOST_ASKED = 6, 0.9
BLOCK_ITEMS = 20_000  # a few million words: some tens of megabytes in a task
MATCH, MISMATCH, GAP = 2, -1, -1


@dataclass
class Items:
    """A block of benchmark items, and their seeds sorted by hash."""

    words: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray   # of each seed
    place: np.ndarray  # word at which it starts
    table: np.ndarray  # which upper bits a seed can have: passes few other n-grams on

    @staticmethod
    def of(texts: list[str], words: int = SEED_WORDS) -> Items:
        held, seeds, item, place = [], [], [], []
        for first, last, data, at in slices(pa.array(texts, pa.string())):
            hashes, _, _, word_at = word_hashes(without_punctuation(data), at)
            grams, gram_at = shingles(hashes, word_at, words)
            held += [hashes[word_at[i]:word_at[i + 1]] for i in range(last - first)]
            seeds.append(grams)
            item.append(np.repeat(np.arange(first, last), np.diff(gram_at)))
            place.append(np.arange(len(grams)) - np.repeat(gram_at[:-1], np.diff(gram_at)))
        flat = lambda x, kind: np.concatenate(x).astype(kind) if x else np.zeros(0, kind)
        seeds, item, place = flat(seeds, np.uint64), flat(item, int), flat(place, int)
        order = np.argsort(seeds, kind="stable")
        table = np.zeros(1 << 22, bool)
        table[(seeds >> np.uint64(42)).astype(np.int64)] = True
        return Items(held, seeds[order], item[order], place[order], table)

    def hits(self, grams: np.ndarray) -> np.ndarray:
        """Positions of the n-grams that are seeds."""
        maybe = np.flatnonzero(self.table[(grams >> np.uint64(42)).astype(np.int64)])
        if not len(self.seeds) or not len(maybe):
            return maybe[:0]
        at = np.minimum(np.searchsorted(self.seeds, grams[maybe]), len(self.seeds) - 1)
        return maybe[self.seeds[at] == grams[maybe]]


def align(item: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Best local alignment score of ``item`` with each row of ``passages``, 1 for a full copy."""
    step = np.arange(passages.shape[1] + 1) * -GAP
    above = np.zeros((len(passages), passages.shape[1] + 1), np.int64)
    best = np.zeros(len(passages), np.int64)
    for word in item:
        row = np.zeros_like(above)
        row[:, 1:] = np.maximum(above[:, :-1] + np.where(passages == word, MATCH, MISMATCH), above[:, 1:] + GAP)
        # A run of gaps along the row costs in proportion to its length: a running maximum finds the best start.
        above = np.maximum(np.maximum.accumulate(np.maximum(row, 0) + step, axis=1) - step, 0)
        best = np.maximum(best, above.max(axis=1))
    return best / (MATCH * max(1, len(item)))


def least_score(words: int, min_score: float) -> float:
    """The score that a copy of an item of ``words`` words must reach."""
    return max(min_score, min(MOST_ASKED, MIN_WORDS / max(1, words)))


def promising(item: np.ndarray, passages: np.ndarray, min_score: float) -> np.ndarray:
    """Rows of ``passages`` that may align with a score of ``min_score``: as if every word of the item matched wherever it stands."""
    gain = np.cumsum(np.where(np.isin(passages, item), MATCH, np.maximum(MISMATCH, GAP)), axis=1)
    gain = np.concatenate([np.zeros((len(passages), 1), gain.dtype), gain], axis=1)
    return np.flatnonzero((gain - np.minimum.accumulate(gain, axis=1)).max(axis=1) / (MATCH * max(1, len(item))) >= min_score)


def _aligned(items: Items, words: int, min_score: float):
    """Score the passages around seeds, per batch and item."""
    lengths = np.array([len(w) for w in items.words])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, list[tuple[int, np.ndarray]]] = {}
            for first, last, data, at in slices(batch.column(1)):
                hashes, _, _, word_at = word_hashes(without_punctuation(data), at)
                grams, gram_at = shingles(hashes, word_at, words)
                hit = items.hits(grams)
                low = np.searchsorted(items.seeds, grams[hit])
                n = np.searchsorted(items.seeds, grams[hit], "right") - low
                seed = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
                hit, item = np.repeat(hit, n), items.item[seed]
                row = np.searchsorted(gram_at, hit, "right") - 1
                # Seeds on about the same diagonal belong to one passage.
                start = hit - gram_at[row] - items.place[seed]
                zone = np.floor_divide(start, np.maximum(4, lengths[item] // 2))
                for r, i, z in np.unique(np.stack([row, item, zone]), axis=1).T.tolist():
                    size, band = int(lengths[i]), max(4, int(lengths[i]) // 2)
                    begin = word_at[r] + max(0, z * band - size // 4 - 2)
                    end = min(word_at[r + 1], word_at[r] + (z + 1) * band + size + size // 4 + 2)
                    found.setdefault(i, []).append((first + r, hashes[begin:end]))
            rows, which, scores = [], [], []
            for i, passages in found.items():
                for k in range(0, len(passages), 2000):
                    some = passages[k:k + 2000]
                    block = np.zeros((len(some), max(len(p) for _, p in some)), np.uint64)
                    for j, (_, p) in enumerate(some):
                        block[j, :len(p)] = p
                    least = least_score(len(items.words[i]), min_score)
                    near = promising(items.words[i], block, least)
                    best = align(items.words[i], block[near])
                    keep = best >= least
                    rows += [some[j][0] for j in near[keep]]
                    which += [i] * int(keep.sum())
                    scores += best[keep].tolist()
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(which, pa.int64()),
                                              pa.array(scores, pa.float64())], ["id", "item", "score"])
    return score


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", words: int = SEED_WORDS,
                 min_score: float = MIN_SCORE) -> DataFrame:
    """Each document with each benchmark item it copies, and the alignment ``score``.

    A score of 1 is a full copy in any case, spacing and punctuation; 0.4, the least
    reported, is about two fifths of the words replaced.  Short items ask for
    more, as six of their words at least must match (see ``least_score``).  Items
    of fewer than ``words`` words match only a text that is nothing else.
    Null and empty texts and items match nothing.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text"))
    items = benchmark.where(F.col(item_text_col).isNotNull()).select(F.col(item_col).alias("name"), F.lower(item_text_col).alias("body"))
    blocks = max(1, -(-row_count(items) // BLOCK_ITEMS))
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("body"), F.lit(blocks)) == block).orderBy("name", "body").collect()
        held = Items.of([r["body"] for r in rows], words)
        hits = texts.mapInArrow(
            _aligned(held, words, min_score), f"id {kind}, item bigint, score double")
        names = docs.sparkSession.createDataFrame(
            [(i, r["name"]) for i, r in enumerate(rows)], f"item bigint, name {benchmark.schema[item_col].dataType.simpleString()}")
        found.append(hits.join(F.broadcast(names), "item"))
    return reduce(DataFrame.unionByName, found).groupBy("id", "name").agg(F.max("score").alias("score")) \
        .select(F.col("id").alias(id_col), F.col("name").alias(item_col), "score")
