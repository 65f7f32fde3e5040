"""Allow or block pages by rules on host and path prefix.

The rules' 64-bit xxhash digests lie sorted in one file that Spark hands to
every executor and each task maps into memory.  A URL asks for every parent
domain of its host with every prefix of its path that is as long as some
rule's; a vectorised binary search answers for a whole batch, and the stored
strings confirm each hit.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame

MOST_RULES = 20_000_000  # about a gigabyte of digests and strings on each executor
_URL = re.compile(r"://([^/?#]*)([^?#]*)", re.S)
_UPPER = {c: c + 32 for c in range(0x41, 0x5B)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    found = _URL.search(url or "")
    return (found[1].translate(_UPPER), found[2]) if found else ("", "")


def write_rules(rules: Iterable[tuple[str, str]], folder: str) -> str:
    """Write ``(verdict, rule)`` pairs as a sorted digest array; return the file's path.

    Layout: rule count, digests, string offsets, verdict bits and the strings.
    """
    table = {rule: verdict for verdict, rule in rules}
    if len(table) > MOST_RULES:
        raise ValueError(f"{len(table)} rules; at most {MOST_RULES} fit an executor: split the list and filter in turns")
    keyed = sorted((xxhash.xxh64_intdigest(r.encode()), r.encode(), v == "block") for r, v in table.items())
    path = os.path.join(folder, f"url-rules-{uuid.uuid4().hex}")
    with open(path, "wb") as out:
        out.write(np.uint64(len(keyed)).tobytes())
        out.write(np.array([k[0] for k in keyed], np.uint64).tobytes())
        out.write(np.cumsum([0, *(len(k[1]) for k in keyed)], dtype=np.uint64).tobytes())
        out.write(np.array([k[2] for k in keyed], np.uint8).tobytes())
        out.write(b"".join(k[1] for k in keyed))
    return path


class RuleArray:
    """A mapped rule file and its lookups."""

    def __init__(self, path: str):
        held = np.memmap(path, np.uint8, "r")
        n = int(held[:8].view(np.uint64)[0])
        self.digests = held[8:8 + 8 * n].view(np.uint64)
        self.at = held[8 + 8 * n:16 + 16 * n].view(np.uint64)
        self.block = held[16 + 16 * n:16 + 17 * n]
        self.strings = held[16 + 17 * n:]
        rules = [self.rule(i) for i in range(n)]
        self.path_lengths = sorted({len(r) - r.index("/") for r in rules})

    def rule(self, i: int) -> str:
        return self.strings[int(self.at[i]):int(self.at[i + 1])].tobytes().decode()

    def find(self, keys: list[str]) -> np.ndarray:
        """Index of the rule equal to each key, or -1."""
        asked = np.array([xxhash.xxh64_intdigest(k.encode()) for k in keys], np.uint64)
        out = np.full(len(keys), -1, np.int64)
        at = np.searchsorted(self.digests, asked)
        for i in np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == asked) if len(self.digests) else ():
            j = int(at[i])
            while j < len(self.digests) and self.digests[j] == asked[i]:  # several rules may share a digest
                if self.rule(j) == keys[i]:
                    out[i] = j
                j += 1
        return out


def _judge(name: str, default: str):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = RuleArray(SparkFiles.get(name))
        for batch in batches:
            parts = [split_url(u) for u in batch.column(1).to_pylist()]
            keys, of = [], []
            for i, (host, path) in enumerate(parts):
                labels = host.split(".")
                for k in range(len(labels)) if host else ():
                    parent = ".".join(labels[k:])
                    for n in rules.path_lengths:
                        if n <= len(path):
                            keys.append(parent + path[:n])
                            of.append(i)
            best: list[int] = [-1] * len(parts)
            found = rules.find(keys)
            for i in np.flatnonzero(found >= 0):
                if best[of[i]] < 0 or len(keys[i]) > len(rules.rule(best[of[i]])):
                    best[of[i]] = int(found[i])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([p[0] for p in parts], pa.string()), pa.array([p[1] for p in parts], pa.string()),
                 pa.array([rules.rule(b) if b >= 0 else None for b in best], pa.string()),
                 pa.array([default if b < 0 else "block" if rules.block[b] else "allow" for b in best], pa.string())],
                ["id", "host", "path", "rule", "verdict"])
    return judge


def filter_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
                default: str = "allow") -> DataFrame:
    """Every page's host, path, the longest rule that fits, and its verdict.

    A rule is ``host/path-prefix`` and fits its host and all subdomains.  A
    URL that no rule fits, a null one included, gets ``default`` and a null
    rule.  Rows that repeat an id are judged each for itself.
    """
    path = write_rules(rules, tempfile.gettempdir())
    pages.sparkSession.sparkContext.addFile(path)
    kind = pages.schema[id_col].dataType.simpleString()
    out = pages.select(id_col, url_col).mapInArrow(
        _judge(os.path.basename(path), default), f"id {kind}, host string, path string, rule string, verdict string")
    return out.withColumnRenamed("id", id_col)
