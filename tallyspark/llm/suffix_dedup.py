"""Remove passages that occur more than once anywhere in a corpus.

A byte goes if a string of ``length`` bytes around it also starts elsewhere.
The suffixes that decide this are sorted with all tasks sharing the work:

1. *Anchors.*  In every window of ``length`` bytes the group of bytes with
   the lowest hash is an anchor, so equal windows hold equal anchors.  Only
   about one position in 75 is one, and only anchors whose group occurs again
   (a few bits each tell, see ``fingerprints``) matter.
2. *Runs.*  A task sorts what follows its anchors, and what precedes them
   read backwards, and front-codes both: each string only stores what differs
   from the one before.
3. *Merge.*  A loser tree merges the runs.  It knows how much each string
   shares with the last one put out, so it never compares those bytes again,
   and its output carries these common prefixes along.
4. *Spans.*  They say for every split of a window into a part before and a
   part after the anchor which anchors agree in both.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from tallyspark.llm import fingerprints as fp
from tallyspark.llm.arrowtext import prefix_hash, slices, span_hash
from tallyspark.llm.staging import staged

LENGTH = 200
GROUP = 50           # bytes hashed at a position
RUN_ANCHORS = 100_000
OWNER_ANCHORS = 200_000
_END = b"\xff"       # above every byte of UTF-8


def _sliding(values: np.ndarray, size: int, best) -> np.ndarray:
    """``best`` (a minimum or maximum) of every ``size`` neighbours, in linear time."""
    n = len(values) - size + 1
    blocks = np.pad(values, (0, -len(values) % size), mode="edge").reshape(-1, size)
    ahead = best.accumulate(blocks, axis=1).ravel()
    behind = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(behind[:n], ahead[size - 1:size - 1 + n])


def anchors(data: np.ndarray, at: np.ndarray, length: int = LENGTH, group: int = GROUP) -> tuple[np.ndarray, np.ndarray]:
    """Anchor positions of all rows, and the hashes of the bytes there."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    start = np.arange(len(data) - group + 1)
    hashes = span_hash(prefix_hash(data), start, start + group) | np.uint64(1)
    width = length - group + 1
    lowest = _sliding(hashes, width, np.minimum)  # of each window
    ends = np.repeat(at[1:], np.diff(at))[:len(lowest)]
    lowest[start[:len(lowest)] + length > ends] = 0  # windows that cross into the next row
    padded = np.concatenate([np.zeros(width - 1, np.uint64), lowest, np.zeros(width - 1, np.uint64)])
    found = np.flatnonzero(_sliding(padded, width, np.maximum) == hashes)
    return found, hashes[found]


def _common(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes are known."""
    n = min(len(a), len(b))
    apart = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (apart.bit_length() + 7) // 8


def front_code(strings: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Sorted strings as shared lengths, lengths and what is left of each (all below 256)."""
    shared = [0, *(_common(a, b, 0) for a, b in zip(strings, strings[1:]))][:len(strings)]
    return bytes(shared), bytes(map(len, strings)), b"".join(s[n:] for s, n in zip(strings, shared))


def _read_run(shared: bytes, lengths: bytes, rest: bytes) -> Iterator[tuple[bytes, int]]:
    last, at = b"", 0
    for n, size in zip(shared, lengths):
        last = last[:n] + rest[at:at + size - n]
        at += size - n
        yield last, n


def merge_runs(runs: list[tuple[bytes, bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge front-coded runs: the run of each string in sorted order, and its prefix shared with the one before.

    ``heads[s]`` and ``shares[s]`` are a run's next string and how much it
    shares with the last string put out.  Of two strings, the one that shares
    more is smaller; only if both share the same are bytes beyond it compared.
    """
    total = sum(len(r[0]) for r in runs)
    order, common = np.zeros(total, np.int64), np.zeros(total, np.int64)
    size = 1
    while size < len(runs):
        size *= 2
    streams = [_read_run(*r) for r in runs] + [iter(())] * (size - len(runs))
    heads, shares = [_END] * size, [0] * size
    for s, stream in enumerate(streams):
        heads[s], _ = next(stream, (_END, 0))
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        p, q = shares[a], shares[b]
        if p > q:
            return a, b
        if q > p:
            return b, a
        x, y = heads[a], heads[b]
        n = _common(x, y, p)
        if x[n:n + 1] <= y[n:n + 1]:
            shares[b] = n
            return a, b
        shares[a] = n
        return b, a

    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    for i in range(total):
        order[i], common[i] = best, shares[best]
        heads[best], shares[best] = next(streams[best], (_END, 0))
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
    return order, common


def repeated_splits(after: tuple[np.ndarray, np.ndarray, np.ndarray], before: tuple[np.ndarray, np.ndarray, np.ndarray],
                    copies: np.ndarray, length: int, group: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest and most bytes before each anchor at which a repeated window can start (-1: none).

    ``after`` and ``before`` hold, in sorted order, the context each string
    belongs to, what it shares with the one before, and its length.
    """
    n = len(copies)
    fewest, most = np.full(n, -1), np.full(n, -1)
    who, shared, sizes = after
    rank = np.empty(n, np.int64)
    rank[before[0]] = np.arange(n)
    for back in range(length - group + 1):
        need = length - back
        near = shared >= need
        pair = near.copy()
        pair[:-1] |= near[1:]
        alike = np.flatnonzero((pair | (copies[who] > 1)) & (sizes >= need))
        if not len(alike):
            continue
        one = who[alike]
        enough = before[2][rank[one]] >= back
        alike, one = alike[enough], one[enough]
        key = np.cumsum(~near)[alike] * (n + 1) + (np.cumsum(before[1] < back)[rank[one]] if back else 0)
        by = np.argsort(key, kind="stable")
        key, one = key[by], one[by]
        same = np.zeros(len(key) + 1, bool)
        same[1:-1] = key[1:] == key[:-1]
        hit = one[same[1:] | same[:-1] | (copies[one] > 1)]
        most[hit] = back
        fewest[hit[fewest[hit] < 0]] = back
    return fewest, most


def _runs(length: int, group: int, n_owners: int):
    """Sort and front-code the surroundings of a task's anchors, for each owner."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, dict[tuple[bytes, bytes], list[tuple[bytes, int]]]] = {}
        count = 0

        def rows() -> pa.RecordBatch:
            out = []
            for owner, contexts in held.items():
                pairs = list(contexts)
                row = {"owner": owner}
                for side, name in enumerate(("after", "before")):
                    order = sorted(range(len(pairs)), key=lambda i, s=side: pairs[i][s])
                    row[f"{name}_order"] = np.array(order, np.int32).tobytes()
                    row[f"{name}_shared"], row[f"{name}_size"], row[f"{name}_rest"] = front_code([pairs[i][side] for i in order])
                members = [(i, d, p) for i, pair in enumerate(pairs) for d, p in contexts[pair]]
                docs = {d: k for k, d in enumerate(dict.fromkeys(d for _, d, _ in members))}
                row["docs"] = list(docs)
                row["member"] = np.array([(i, docs[d], p) for i, d, p in members], np.int32).tobytes()
                out.append(row)
            return pa.RecordBatch.from_pylist(out, schema=_RUN_ARROW)
        for batch in batches:
            for sha, text, places in zip(*(batch.column(c) for c in ("sha", "text", "places"))):
                data, name = text.as_py().encode(), sha.as_py()
                for p in places.as_py():
                    if p + group > len(data):
                        continue
                    after, before = data[p:p + length], data[max(0, p - length + group):p][::-1]
                    owner = int.from_bytes(hashlib.blake2b(after[:group], digest_size=6).digest()) % n_owners
                    held.setdefault(owner, {}).setdefault((after, before), []).append((name, p))
                    count += 1
                if count >= RUN_ANCHORS:
                    yield rows()
                    held, count = {}, 0
        if held:
            yield rows()
    return make


_RUN_ARROW = pa.schema([("owner", pa.int32()), *[(f"{n}_{c}", pa.binary()) for n in ("after", "before")
                                                 for c in ("order", "shared", "size", "rest")],
                        ("docs", pa.list_(pa.binary())), ("member", pa.binary())])
_RUN = "owner int, " + ", ".join(f"{n}_{c} binary" for n in ("after", "before") for c in ("order", "shared", "size", "rest")) \
    + ", docs array<binary>, member binary"


def _merge_owner(length: int, group: int):
    def merge(runs: pd.DataFrame) -> pd.DataFrame:
        sizes = [len(x) for x in runs["after_size"]]
        base = np.concatenate([[0], np.cumsum(sizes)])
        sides = []
        for name in ("after", "before"):
            order, shared = merge_runs(list(zip(runs[f"{name}_shared"], runs[f"{name}_size"], runs[f"{name}_rest"])))
            who, lengths = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
            for r in range(len(runs)):
                mine = order == r
                who[mine] = np.frombuffer(runs[f"{name}_order"].iloc[r], np.int32) + base[r]
                lengths[mine] = np.frombuffer(runs[f"{name}_size"].iloc[r], np.uint8)
            sides.append((who, shared, lengths))
        members = [np.frombuffer(m, np.int32).reshape(-1, 3).astype(np.int64) for m in runs["member"]]
        context = np.concatenate([m[:, 0] + b for m, b in zip(members, base)])
        place = np.concatenate([m[:, 2] for m in members])
        names = np.array([d for r, m in zip(runs["docs"], members) for d in np.array([*r, None], object)[m[:, 1]]], object)
        fewest, most = repeated_splits(*sides, np.bincount(context, minlength=base[-1]), length, group)
        hit = np.flatnonzero(most[context] >= 0)
        return pd.DataFrame({"sha": names[hit], "start": place[hit] - most[context[hit]],
                             "end": place[hit] + length - fewest[context[hit]]})
    return merge


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unite each text's spans and hash what is left of it."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        spans, kept = [], []
        for text, found in zip(batch.column("text"), batch.column("found")):
            data, rest, at, joined = text.as_py().encode(), hashlib.sha256(), 0, []
            for span in sorted((s["start"], s["end"]) for s in found.as_py()):
                if joined and span[0] <= joined[-1]["end"]:
                    joined[-1]["end"] = max(joined[-1]["end"], span[1])
                else:
                    joined.append({"start": span[0], "end": span[1]})
            for span in joined:
                rest.update(data[at:span["start"]])
                at = span["end"]
            rest.update(data[at:])
            spans.append(joined)
            kept.append(rest.digest())
        yield pa.RecordBatch.from_arrays([batch.column("sha"), pa.array(spans, kind), pa.array(kept, pa.binary())],
                                         ["sha", "spans", "kept"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                      group: int = GROUP) -> DataFrame:
    """``spans(start, end)`` of repeated bytes per document, and the digest of the other bytes.

    Texts count as UTF-8 bytes, null as empty; spans never cross documents.
    Both places of a repeated string are removed, also within one document.
    Texts shorter than ``length`` stay whole.  Rows that repeat an id count as
    documents of their own.  ``length`` is at most 255.
    """
    spark = docs.sparkSession
    text = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")) \
        .withColumn("key", F.xxhash64("text"))
    slim = staged(text.select("id", "key", F.octet_length("text").cast("long").alias("n_bytes"),
                              F.unhex(F.sha2("text", 256)).alias("sha")), "texts")
    n_anchors = 2 * (slim.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]) // (length - group) + 1
    bits = fp.width(n_anchors)
    parallel = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch.column(0))
            for first, last, data, at in slices(batch.column(1)):
                place, hashes = anchors(data, at, length, group)
                row = np.searchsorted(at, place, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[first:last][row]), pa.array((place - at[row]).astype(np.int32)),
                     pa.array((hashes >> np.uint64(64 - bits)).astype(np.int64))], ["key", "place", "mark"])
    schema = StructType().add("key", LongType()).add("place", IntegerType()).add("mark", LongType())
    shared = fp.flag_shared(text.where(F.octet_length("text") >= length).select("key", "text"), bits,
                            fp.owners(n_anchors, min(64, parallel)), find, schema).where("shared")
    places = shared.groupBy("key").agg(F.collect_set("place").alias("places"))

    # Copies of a whole text are removed whole; one of them stands for all in what follows.
    whole = slim.where(F.col("n_bytes") >= length).groupBy("sha").agg(
        F.min("key").alias("key"), F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    one = whole.join(places, "key").select(F.col("key").alias("_key"), F.col("id").alias("_id"), "sha", "copies", "places")
    suspects = staged(text.join(one, (F.col("key") == F.col("_key")) & F.col("id").eqNullSafe(F.col("_id")))
                      .select("sha", "text", "copies", "places"), "suspects")
    n_places = suspects.agg(F.coalesce(F.sum(F.size("places")), F.lit(0))).first()[0]
    n_owners = max(parallel, n_places // OWNER_ANCHORS + 1)
    spans = suspects.mapInArrow(_runs(length, group, n_owners), _RUN).groupBy("owner") \
        .applyInPandas(_merge_owner(length, group), "sha binary, start int, end int")
    found = spans.groupBy("sha").agg(F.collect_set(F.struct("start", "end")).alias("found"))
    cut = suspects.where("copies = 1").select("sha", "text").join(found, "sha") \
        .mapInArrow(_cut, "sha binary, spans array<struct<start:int,end:int>>, kept binary")
    copied = F.col("copies") > 1
    everything = F.array(F.struct(F.lit(0).alias("start"), F.col("n_bytes").cast("int").alias("end")))
    return slim.join(whole.select("sha", "copies").where(copied), "sha", "left").join(cut, "sha", "left").select(
        F.col("id").alias(id_col), "n_bytes",
        F.when(copied, everything).otherwise(F.coalesce("spans", F.array().cast(cut.schema["spans"].dataType))).alias("spans"),
        F.lower(F.when(copied, F.sha2(F.lit(""), 256)).otherwise(F.hex(F.coalesce("kept", "sha")))).alias("kept_sha256"))
