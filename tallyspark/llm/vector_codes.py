"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

Components become integers, so every distance and every codebook is exact and
the same however the rows are split.  Codebooks are refined in rounds (assign
every part to its nearest entry, move each entry to the mean of its parts).

Most entries are never compared with a part.  A few fixed pivots per part
position are measured against all parts once.  In each round only the few
distances from pivots to entries are new; the difference of the two bounds the
distance from part to entry from below.  Entries are tried in order of that
bound, until it exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.staging import staged
from tallyspark.llm.vectors import lists, matrix, usable

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
PIVOTS = 4


def whole_numbers(vectors: np.ndarray, parts: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of all components, as (row, part, place); the last part is filled up with zeros."""
    found = np.floor(vectors * scale)
    most = int((2**62 / max(1, found.shape[1])) ** 0.5 / 2)  # squared distances up to here fit 64 bits
    if np.abs(found).max(initial=0) > most:
        raise ValueError(f"vector components must lie within {most // scale} of 0")
    width = -(-found.shape[1] // parts)
    out = np.zeros((len(found), parts * width), np.int64)
    out[:, :found.shape[1]] = found
    return out.reshape(len(found), parts, width)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``a`` to every row of ``b``."""
    return ((a[:, None] - b[None]) ** 2).sum(axis=2)


def choose_pivots(entries: np.ndarray, count: int) -> np.ndarray:
    """Entries far from each other: each next one is the farthest from those chosen."""
    chosen = [0]
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(squared(entries, entries[chosen]).min(axis=1).argmax()))
    return entries[chosen]


def nearest(part: np.ndarray, to_pivot: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest entry of each part (ties to the lower index), its squared distance, and how many were computed.

    ``to_pivot`` holds the parts' squared distances to the pivots.
    """
    far = np.sqrt(to_pivot.astype(float))
    between = np.sqrt(squared(pivots, entries).astype(float))
    bound = np.zeros((len(part), len(entries)))
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(far[:, p, None] - between[p]), out=bound)
    # Room for the rounding of the two roots, so that no tie is passed over.
    bound -= 1e-12 * (far.max(initial=0) + between.max(initial=0))
    order = np.argsort(bound, axis=1, kind="stable")
    best, which = np.full(len(part), np.iinfo(np.int64).max), np.full(len(part), len(entries))
    rows, computed = np.arange(len(part)), 0
    for k in range(len(entries)):
        entry = order[rows, k]
        open_ = bound[rows, entry] <= np.sqrt(best[rows].astype(float))
        rows, entry = rows[open_], entry[open_]
        if not len(rows):
            break
        computed += len(rows)
        distance = ((part[rows] - entries[entry]) ** 2).sum(axis=1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (entry < which[rows]))
        best[rows[better]], which[rows[better]] = distance[better], entry[better]
    return which, best, computed


def _read(batch: pa.RecordBatch, books: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    parts, _, width = books.shape
    values = matrix(batch.column("parts"), parts * width, np.int64).reshape(-1, parts, width)
    return values, matrix(batch.column("to_pivots"), parts * pivots.shape[1], np.int64).reshape(len(values), parts, -1)


def _totals(books: np.ndarray, pivots: np.ndarray):
    """Per part position and entry: sum and number of the parts assigned to it."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            values, to_pivots = _read(batch, books, pivots)
            for j in range(len(books)):
                which, _, _ = nearest(values[:, j], to_pivots[:, j], books[j], pivots[j])
                np.add.at(total[j], which, values[:, j])
                count[j] += np.bincount(which, minlength=books.shape[1])
        j, e = np.nonzero(count)
        for k in range(books.shape[2]):
            yield pa.RecordBatch.from_arrays(
                [pa.array(j), pa.array(e), pa.array(np.full(len(j), k)), pa.array(total[j, e, k]), pa.array(count[j, e])],
                ["part", "entry", "place", "total", "n"])
    return add


def _codes(books: np.ndarray, pivots: np.ndarray):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, to_pivots = _read(batch, books, pivots)
            found = [nearest(values[:, j], to_pivots[:, j], books[j], pivots[j])[:2] for j in range(len(books))]
            code = np.stack([which for which, _ in found], axis=1).astype(np.int32)
            error = np.sum([best for _, best in found], axis=0).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), lists(code), pa.array(error)],
                                             ["id", "label", "code", "error"])
    return encode


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """``code`` (entry per part) and ``error`` (squared distance in all) of every vector, and the codebooks.

    The codebooks are integers by part, entry and place; times 1/``scale`` they
    are vectors again.  They start as the vectors of the smallest ids and may
    have fewer entries than asked for if there are fewer vectors.  Left out are vectors
    that are null, hold a null or non-finite component or have another length
    than most.  Rows that repeat an id each count and are coded; an empty
    table gives no codes and empty codebooks.
    """
    kept, length = usable(vectors, vector_col)
    rows = kept.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    first = [r["vector"] for r in rows.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()]
    books = whole_numbers(np.array(first, float).reshape(len(first), length), parts, scale).transpose(1, 0, 2).copy()
    pivots = np.stack([choose_pivots(book, PIVOTS) for book in books]) if first else books

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = whole_numbers(matrix(batch.column("vector"), length), parts, scale)
            far = np.stack([squared(values[:, j], pivots[j]) for j in range(parts)], axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), lists(values.reshape(len(values), -1)), lists(far.reshape(len(values), -1))],
                ["id", "label", "parts", "to_pivots"])
    ids = f"id {rows.schema['id'].dataType.simpleString()}, label {rows.schema['label'].dataType.simpleString()}"
    measured = staged(rows.mapInArrow(measure, f"{ids}, parts array<bigint>, to_pivots array<bigint>"), "measured-vectors")
    for _ in range(rounds if first else 0):
        before = books.copy()
        sums = measured.select("parts", "to_pivots").mapInArrow(
            _totals(books, pivots), "part bigint, entry bigint, place bigint, total bigint, n bigint")
        # One row per number in the codebooks reaches the driver.
        for r in sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            books[r["part"], r["entry"], r["place"]] = r["total"] // r["n"]
        if (books == before).all():
            break
    return measured.mapInArrow(_codes(books, pivots), f"{ids}, code array<int>, error bigint") \
        .withColumnsRenamed({"id": id_col, "label": label_col}), books


def fingerprint(books: np.ndarray) -> str:
    """SHA-256 of all codebook numbers in order, as decimal text."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
