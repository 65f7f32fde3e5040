"""Which fingerprints occur in more than one block of rows, for a few bits each.

Every task sorts the fingerprints of its rows, cuts them by owner (a range of
values) and sends each owner the Golomb-Rice coded gaps.  An owner answers
with one bit per fingerprint: set if another block sent it too.  Fingerprints
are only as wide as the row count asks for, so about one unrelated row in a
thousand is flagged by chance; callers look at flagged rows themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyspark.llm.staging import staged

OWNER_ROWS = 4_000_000
SPARE_BITS = 10
BLOCK_ROWS = 500_000


def width(rows: int) -> int:
    """Bits of a fingerprint among ``rows`` of them."""
    return min(62, max(16, math.ceil(math.log2(max(rows, 2))) + SPARE_BITS))


def owners(rows: int, least: int) -> int:
    """How many owners share the values, so that none holds more than a few million."""
    return max(1, least, math.ceil(rows / OWNER_ROWS))


def encode(values: np.ndarray) -> bytes:
    """Golomb-Rice code of sorted distinct non-negative integers.

    One byte of parameter, eight of count, then all gap remainders in plain
    binary and all gap quotients in unary.
    """
    gaps = np.diff(values.astype(np.int64), prepend=0)
    mean = max(1.0, float(gaps.mean())) if len(gaps) else 1.0
    k = max(0, int(math.log2(mean)))
    low = ((gaps[:, None] >> np.arange(k)) & 1).astype(np.uint8) if k else np.zeros((len(gaps), 0), np.uint8)
    ends = np.cumsum((gaps >> k) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, np.uint8)
    unary[ends] = 1
    return bytes([k]) + len(values).to_bytes(8, "little") + np.packbits(low).tobytes() + np.packbits(unary).tobytes()


def decode(code: bytes) -> np.ndarray:
    k, n = code[0], int.from_bytes(code[1:9], "little")
    split = 9 + (n * k + 7) // 8
    low = np.unpackbits(np.frombuffer(code, np.uint8, split - 9, 9), count=n * k).reshape(n, k).astype(np.int64)
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(code, np.uint8, offset=split)))[:n]
    return np.cumsum((np.diff(ends, prepend=-1) - 1 << k) + (low << np.arange(k)).sum(axis=1))


def _answer(batch: pd.DataFrame) -> pd.DataFrame:
    """The blocks that one owner received, each with a bit per fingerprint."""
    sent = [decode(x) for x in batch["code"]]
    values, counts = np.unique(np.concatenate(sent), return_counts=True)
    seen = values[counts > 1]
    flags = [np.packbits(np.isin(x, seen, assume_unique=True)).tobytes() for x in sent]
    return pd.DataFrame({"block": batch["block"], "owner": batch["owner"], "flags": flags})


def pack(batches: Iterator[pa.RecordBatch], bits: int, n_owners: int) -> Iterator[pa.RecordBatch]:
    """A task's rows in blocks: per owner the coded fingerprints, and the rows sorted by them."""
    from pyspark import TaskContext
    part, number, held, rows = TaskContext.get().partitionId(), 0, [], 0

    def block() -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        table = table.take(np.argsort(table["mark"].to_numpy(), kind="stable")).combine_chunks()
        marks = table["mark"].to_numpy()
        edges = np.array([(o << bits) // n_owners for o in range(n_owners + 1)], np.int64)
        at = np.searchsorted(marks, edges)
        owner = np.flatnonzero(np.diff(at))
        code = [encode(np.unique(marks[at[o]:at[o + 1]])) for o in owner]
        offsets = pa.array(np.append(at[owner], len(marks)), pa.int32())
        lists = {c: pa.ListArray.from_arrays(offsets, table[c].chunk(0)) for c in table.column_names}
        return pa.RecordBatch.from_pydict({"block": pa.array([f"{part}-{number}"] * len(owner)), "owner": pa.array(owner, pa.int32()),
                                           "code": pa.array(code, pa.binary())} | lists)
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
        if rows >= BLOCK_ROWS:
            yield block()
            number, held, rows = number + 1, [], 0
    if rows:
        yield block()


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each block with ``shared``: another row may have the same fingerprint."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            columns = {c: row[c].flatten() for c in row.schema.names if c not in ("block", "owner", "code", "flags")}
            _, slot, counts = np.unique(columns["mark"].to_numpy(), return_inverse=True, return_counts=True)
            elsewhere = np.unpackbits(np.frombuffer(row["flags"][0].as_py(), np.uint8), count=len(counts))
            yield pa.RecordBatch.from_pydict(columns | {"shared": pa.array(((counts > 1) | (elsewhere > 0))[slot])})


def flag_shared(rows: DataFrame, bits: int, n_owners: int, make=None, schema: StructType | None = None) -> DataFrame:
    """``rows`` with ``shared``: does another row have the same ``mark`` (a number below ``2**bits``)?

    With ``make``, a function of Arrow batches, the rows of ``schema`` that it
    makes of ``rows`` take their place.
    """
    fields = (schema or rows.schema).fields
    lists = ", ".join(f"{f.name} array<{f.dataType.simpleString()}>" for f in fields)
    # Staged, so that the answers come back to the very blocks that were sent.
    blocks = staged(rows.mapInArrow(lambda batches: pack(make(batches) if make else batches, bits, n_owners),
                                    f"block string, owner int, code binary, {lists}"), "fingerprints")
    answers = blocks.select("block", "owner", "code").groupBy("owner") \
        .applyInPandas(_answer, "block string, owner int, flags binary")
    plain = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
    return blocks.drop("code").join(answers, ["block", "owner"]).mapInArrow(_unpack, f"{plain}, shared boolean")


def row_count(df: DataFrame) -> int:
    return df.agg(F.count(F.lit(1))).first()[0]
