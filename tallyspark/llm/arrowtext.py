"""Texts of an Arrow batch as flat byte arrays, and hashes of their words.

Everything works on UTF-8 bytes with numpy, a few megabytes at a time, so a
batch of long documents needs little more memory than its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_PUNCTUATION = np.frombuffer(b".,;:!?\"'()[]{}*#$%&-_|", np.uint8)

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
# One random 64-bit value per byte; upper-case A-Z share the lower-case values.
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[0x41:0x5B] = _BYTE[0x61:0x7B]
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the ``n + 1`` row offsets into them; null is empty."""
    column = pc.fill_null(column, "") if column.null_count else column
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[at[0]:at[-1]], at - at[0]


def slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``first:last`` with their bytes and offsets, a few megabytes (or one text) at a time."""
    data, at = utf8(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, "right")) - 1)
        yield first, last, data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def without_punctuation(data: np.ndarray) -> np.ndarray:
    """The bytes with spaces for ASCII punctuation."""
    return np.where(np.isin(data, _PUNCTUATION), np.uint8(0x20), data)


def prefix_hash(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """``c`` such that ``c[e] - c[s]``, shifted back by ``s``, hashes bytes ``s:e``."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_BYTE_LOWER if lower else _BYTE)[data] * powers(_BASE, len(data))[:len(data)], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((prefix[end] - prefix[start]) * powers(_INVERSE, len(prefix))[start])


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word (A-Z lower-cased), and the word offsets of the rows.

    Words are runs of bytes other than space, tab, newline, vertical tab,
    form feed and carriage return; they never cross rows.
    """
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~SPACE[data]
    begins, ends = solid[1:] & ~solid[:-1], solid[:-1] & ~solid[1:]
    inner = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    cut = inner[solid[inner] & solid[inner + 1]]  # two rows touch without a space between them
    begins[cut] = ends[cut] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return span_hash(prefix_hash(data, lower=True), start, end), start, end, np.searchsorted(start, at)


def shingles(words: np.ndarray, word_at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n``-word shingles and their row offsets; a shorter row is one shingle."""
    counts = np.diff(word_at)
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    first = np.repeat(word_at[:-1] - offsets[:-1], sizes) + np.arange(offsets[-1])
    length = np.repeat(np.minimum(counts, n), sizes)
    out = length.astype(np.uint64)
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    for k in range(n):
        out = np.where(length > k, out * np.uint64(_BASE) + padded[first + k], out)
    return mix(out), offsets
