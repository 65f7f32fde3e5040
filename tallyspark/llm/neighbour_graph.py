"""Nearest neighbours by inner product, through a graph that is improved step by step.

Every vector keeps a list of the nearest ones found so far.  A neighbour of a
neighbour is likely a neighbour too: in each round, joins tell for every
vector whom its neighbours (and those that list it) are linked to, and these
are compared with it.  Few rounds settle the lists.  A search walks the same
graph: from a few entry nodes it goes on to the links of the nearest found,
until those lead to nobody new.

Vectors are kept in blocks of some thousands that lie near each other.  What
one vector of a block asks for is sent to the block once and compared with all
its vectors in one matrix product, so blocks stream through their tasks and
never need more memory than their own rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.fingerprints import row_count
from tallyspark.llm.staging import staged
from tallyspark.llm.vectors import matrix, usable

BLOCK_ROWS = 8192
DEGREE = 24       # neighbours kept per vector
REACH = 10        # of them, and of those that list it, a round goes through
ROUNDS = 5
CUTS = 2          # ways to cut the vectors into first blocks
SETTLED = 0.02    # a round that asks for fewer new vectors per vector is the last
SAMPLE = 10_000   # vectors that place the cuts
ENTRIES = 500     # nodes where every search may start
SPARE = 12        # neighbours a search keeps above those asked for
MOST_STEPS = 20
_SLICE = 1000


class _Block:
    """The vectors of a block with the nearest ones found for each."""

    def __init__(self, block: int, keep: int, width: int) -> None:
        self.block, self.keep, self.width = block, keep, width
        self.ids, self.vectors = np.zeros(0, np.int64), np.zeros((0, width))
        self.near, self.score = np.zeros((0, keep), np.int64), np.zeros((0, keep))

    def add(self, rows: pa.RecordBatch) -> None:
        self.ids = np.concatenate([self.ids, rows.column("id").to_numpy()])
        self.vectors = np.concatenate([self.vectors, matrix(rows.column("vector"), self.width)])
        near, score = np.full((len(rows), self.keep), -1, np.int64), np.full((len(rows), self.keep), -np.inf)
        held = rows.column("near")
        size = np.diff(held.offsets.to_numpy())
        row, place = np.repeat(np.arange(len(rows)), size), np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        near[row, place], score[row, place] = held.flatten().to_numpy(), rows.column("score").flatten().to_numpy()
        self.near, self.score = np.concatenate([self.near, near]), np.concatenate([self.score, score])

    def compare(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Each vector of the block meets all ``vectors`` and keeps those nearer than what it has."""
        for k in range(0, len(ids), _SLICE):
            some, theirs = ids[k:k + _SLICE], vectors[k:k + _SLICE]
            found = self.vectors @ theirs.T
            worst = self.score[:, -1]
            if np.isneginf(worst).any() and len(some) > self.keep:
                best = np.argpartition(found, -self.keep, axis=1)[:, -self.keep:]
                row, col = np.repeat(np.arange(len(found)), self.keep), best.ravel()
            else:
                row, col = np.nonzero(found >= worst[:, None])
            apart = self.ids[row] != some[col]
            row, col = row[apart], col[apart]
            self._merge(row, some[col], np.einsum("ij,ij->i", self.vectors[row], theirs[col]))

    def _merge(self, row: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        touched = np.unique(row)
        row = np.concatenate([row, np.repeat(touched, self.keep)])
        ids = np.concatenate([ids, self.near[touched].ravel()])
        score = np.concatenate([score, self.score[touched].ravel()])
        order = np.lexsort((ids, -score, row))
        row, ids, score = row[order], ids[order], score[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (ids[1:] != ids[:-1])
        row, ids, score = row[new], ids[new], score[new]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        top = place < self.keep
        self.near[touched], self.score[touched] = -1, -np.inf
        self.near[row[top], place[top]], self.score[row[top], place[top]] = ids[top], score[top]

    def rows(self) -> pa.RecordBatch:
        held = self.near >= 0 if self.ids.min(initial=0) >= 0 else ~np.isneginf(self.score)
        ends = np.concatenate([[0], np.cumsum(held.sum(axis=1))]).astype(np.int32)
        every = np.arange(len(self.ids) + 1, dtype=np.int32) * self.width
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(self.ids), self.block)), pa.array(self.ids),
             pa.ListArray.from_arrays(every, pa.array(self.vectors.ravel())),
             pa.ListArray.from_arrays(ends, pa.array(self.near[held])), pa.ListArray.from_arrays(ends, pa.array(self.score[held]))],
            ["block", "id", "vector", "near", "score"])


STATE = "block bigint, id bigint, vector array<double>, near array<bigint>, score array<double>"


def _compared(state: DataFrame, keep: int, width: int, asked: DataFrame | None = None) -> DataFrame:
    """``state`` after its blocks met the vectors they ``asked`` for (``block, id, vector``), or else their own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None

        def done() -> pa.RecordBatch:
            if asked_none:
                held.compare(held.ids, held.vectors)
            return held.rows()
        for batch in batches:
            block, guest = batch.column("block").to_numpy(), batch.column("guest").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(block) != 0) | (guest[1:] != guest[:-1])) + 1
            for s, e in zip([0, *cuts], [*cuts, len(block)]) if len(block) else ():
                if held is None or held.block != block[s]:
                    if held:
                        yield done()
                    held = _Block(block[s], keep, width)
                part = batch.slice(s, e - s)
                if guest[s]:
                    held.compare(part.column("id").to_numpy(), matrix(part.column("vector"), width))
                else:
                    held.add(part)
        if held:
            yield done()
    asked_none = asked is None
    rows = state.select("*", F.lit(False).alias("guest"))
    if asked is not None:
        rows = rows.unionByName(asked.select("block", "id", "vector", F.array().cast("array<bigint>").alias("near"),
                                             F.array().cast("array<double>").alias("score"), F.lit(True).alias("guest")))
    return rows.repartition("block").sortWithinPartitions("block", "guest").mapInArrow(run, STATE)


def _blocks(vectors: DataFrame, width: int, rows: int, block_rows: int, seed: int) -> DataFrame:
    """``vectors`` with the ``block`` of each: cells between random planes, crowded ones split at random.

    Each plane halves a bounded sample of the vectors.
    """
    bits = max(0, math.ceil(math.log2(max(1, rows / block_rows))))
    share = min(1.0, SAMPLE / max(1, rows))
    some = vectors.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000)) < math.ceil(share * 1_000_000)) \
        .select("vector").limit(2 * SAMPLE).collect() if bits else []
    planes = np.random.default_rng(seed).normal(size=(bits, width))
    middle = np.median(np.array([r["vector"] for r in some]).reshape(-1, width) @ planes.T, axis=0) if some else np.zeros(bits)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            side = matrix(batch.column("vector"), width) @ planes.T > middle
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(side @ (1 << np.arange(bits, dtype=np.int64)).astype(np.int64))],
                                             [*batch.schema.names, "cell"])
    placed = vectors.mapInArrow(cells, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema) + ", cell bigint")
    crowd = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("split"))
    return placed.join(crowd, "cell").withColumn(
        "block", F.xxhash64("cell", F.pmod(F.xxhash64("id", F.lit(-seed)), F.col("split")))).drop("cell", "split")


@dataclass(frozen=True)
class Index:
    """A neighbour graph: ``nodes(id, vector, ids)`` and, per node, the ``links(id, to)`` to others.

    A node stands for all equal vectors; ``ids`` are the smallest of theirs.
    """

    nodes: DataFrame
    links: DataFrame
    width: int
    rows: int


def _links(state: DataFrame, reach: int) -> DataFrame:
    """Whom each vector is linked to: its nearest, and the nearest of those that list it."""
    out = state.select("id", F.explode(F.slice(F.arrays_zip("near", "score"), 1, reach)).alias("e")) \
        .select("id", F.col("e.near").alias("to"), F.col("e.score").alias("score"))
    back = out.withColumn("place", F.row_number().over(Window.partitionBy("to").orderBy(F.desc("score"), "id"))) \
        .where(F.col("place") <= reach).select(F.col("to").alias("id"), F.col("id").alias("to"))
    return out.select("id", "to").unionByName(back).groupBy("id").agg(F.collect_set("to").alias("to"))


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every id in the lists of a block, once, unless a row marked ``met`` has it; a block's rows follow each other, those first."""
    block, none = None, np.zeros(0, np.int64)
    met, ids = [none], none

    def row() -> pa.RecordBatch:
        new = np.setdiff1d(ids, np.concatenate(met))
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(new), block)), pa.array(new)], ["block", "id"])
    for batch in batches:
        blocks, before = batch.column("block").to_numpy(), batch.column("met").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(blocks) != 0) | (before[1:] != before[:-1])) + 1
        for s, e in zip([0, *cuts], [*cuts, len(blocks)]) if len(blocks) else ():
            if block is not None and blocks[s] != block:
                yield row()
                met, ids = [none], none
            block, held = blocks[s], batch.column("ids").slice(s, e - s).flatten().to_numpy()
            if before[s]:
                met.append(held)
            else:
                ids = np.union1d(ids, held)
    if block is not None:
        yield row()


def _beyond(asking: DataFrame, links: DataFrame, met: DataFrame) -> DataFrame:
    """``(block, id)`` of the nodes ``asking(block, to)`` names and of those they are linked to, unless the block has met them."""
    via = asking.distinct().join(links.select(F.col("id").alias("to"), F.col("to").alias("next")), "to", "left")
    known = via.select("block", F.concat(F.array("to"), F.coalesce("next", F.array().cast("array<bigint>"))).alias("ids"), F.lit(False).alias("met"))
    return known.unionByName(met.select("block", F.array("id").alias("ids"), F.lit(True).alias("met"))) \
        .repartition("block").sortWithinPartitions("block", F.desc("met")).mapInArrow(_named, "block bigint, id bigint")


def build(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", copies: int = 21,
          block_rows: int = BLOCK_ROWS, degree: int = DEGREE, reach: int = REACH, rounds: int = ROUNDS) -> Index:
    """The neighbour graph of all vectors.

    Left out are vectors that are null or zero, hold a null or non-finite
    component, or have another length than most.  Equal vectors are one node
    that names their ``copies`` smallest ids; ask for one more than a search is
    to find.  Rows that repeat an id count once.  An empty table gives an empty graph.
    """
    kept, width = usable(vectors, vector_col, zero=False)
    rows = kept.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where("id is not null")
    # Spark cuts each group of equal vectors to its smallest ids before it shuffles them.
    order = F.rank().over(Window.partitionBy("vector").orderBy("id"))
    nodes = staged(rows.withColumn("place", order).where(F.col("place") <= copies).groupBy("vector")
                   .agg(F.sort_array(F.collect_set("id")).alias("ids"))
                   .select(F.col("ids")[0].alias("id"), "vector", "ids"), "nodes")
    count = row_count(nodes)
    state = nodes.select("id", "vector", F.array().cast("array<bigint>").alias("near"), F.array().cast("array<double>").alias("score"))
    for cut in range(CUTS if count > block_rows else 1):
        placed = _blocks(state.drop("block"), width, count, block_rows, seed=cut + 1)
        state = staged(_compared(placed.select("block", "id", "vector", "near", "score"), degree, width), "neighbours")
    met = state.select("block", "id")
    for _ in range(rounds if count > block_rows else 0):
        links = staged(_links(state, reach), "links")
        asking = links.join(state.select("id", "block"), "id").select("block", F.explode("to").alias("to"))
        new = staged(_beyond(asking, links, met), "asked")
        state = staged(_compared(state, degree, width, new.join(nodes.select("id", "vector"), "id")), "neighbours")
        met = met.unionByName(new)
        if row_count(new) < SETTLED * count:
            break
    return Index(nodes, staged(_links(state, degree), "links"), width, count)


def search(index: Index, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
           block_rows: int = BLOCK_ROWS // 4) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id, rank, vec_id, score``.

    Nearest first, ties to the smaller id.  A query that is in the index
    itself starts at its own node and is not among its results.  Queries that
    the index would leave out find nothing; rows that repeat an id are asked once.
    """
    asked, width = usable(queries, vector_col, zero=False)
    asked = asked.where(F.size(vector_col) == index.width).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).dropDuplicates(["id"])
    asked = staged(_blocks(asked, index.width, row_count(asked), block_rows, seed=CUTS + 1), "queries")
    state = asked.select("block", "id", "vector", F.array().cast("array<bigint>").alias("near"), F.array().cast("array<double>").alias("score"))
    entries = index.nodes.select(F.col("id").alias("to")).orderBy(F.xxhash64("to"), "to").limit(ENTRIES)
    own = asked.join(index.nodes.select("vector", F.col("id").alias("to")), "vector").select("block", "to")
    asking = own.unionByName(asked.select("block").distinct().crossJoin(F.broadcast(entries)))  # a bounded number per block
    met = asked.select("block", "id").limit(0)
    for _ in range(MOST_STEPS):
        new = staged(_beyond(asking, index.links, met), "asked")
        if not row_count(new):
            break
        state = staged(_compared(state, k + SPARE, index.width, new.join(index.nodes.select("id", "vector"), "id")), "found")
        met = met.unionByName(new)
        asking = state.select("block", F.explode("near").alias("to"))
    found = state.select(F.col("id").alias("query_id"), F.explode(F.arrays_zip("near", "score")).alias("e")) \
        .select("query_id", F.col("e.near").alias("id"), F.col("e.score").alias("score"))
    every = found.join(index.nodes.select("id", "ids"), "id").select("query_id", F.explode("ids").alias("vec_id"), "score")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return every.where("vec_id <> query_id").withColumn("rank", rank).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
