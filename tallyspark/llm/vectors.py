"""Which vectors of a table can be worked with, and their components in Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, vector_col: str, zero: bool = True) -> tuple[DataFrame, int]:
    """Rows whose vector is complete and finite, and the length of their vectors.

    Vectors that are null, or hold a null, a NaN or an infinity, are left out;
    so are those of another length than most, and with ``zero`` unset those
    without any component other than 0.
    """
    value = F.col(vector_col)
    good = value.isNotNull() & F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    if not zero:
        good = good & F.exists(value, lambda x: x != 0)
    kept = vectors.where(good)
    length = kept.agg(F.mode(F.size(value), True)).first()[0] or 0
    return kept.where(F.size(value) == length), length


def matrix(column: pa.Array, width: int, kind: type = np.float64) -> np.ndarray:
    """An Arrow column of lists, ``width`` values each, as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), width)


def lists(rows: np.ndarray) -> pa.Array:
    """Rows of a matrix as an Arrow column of lists."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))
