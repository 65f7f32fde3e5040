"""Find credentials in texts: by their known forms, and by how random they look.

Three patterns find assignments, access keys and long hex strings.  For all
other long tokens two character Markov models, one of random strings and one
of ordinary identifiers, compare how likely each makes the token; a high log
likelihood ratio marks it as a secret.  The labelled samples they are trained
from are random keys of the usual alphabets, and names of Python's standard
library beside words of the corpus itself.
"""

from __future__ import annotations

import importlib
import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.fingerprints import row_count

SAMPLE_DOCS = 20_000
MIN_TOKEN = 20
MIN_RATIO = 12.0  # nats in favour of "random"; e**12 beats the odds of a secret among tokens
KINDS = ("assign", "access", "hex", "random")

_KEYS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{MIN_TOKEN},}}")

# What keys are made of.
KEY_ALPHABETS = (string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "-_",
                 string.ascii_uppercase + string.digits, string.ascii_lowercase + string.digits)
# Standard library modules whose names are a sample of identifiers in all usual styles.
NAMED_IN = ("argparse", "ast", "asyncio", "builtins", "collections", "configparser", "csv", "ctypes", "datetime", "decimal", "difflib", "email.message",
            "errno", "functools", "gettext", "http.client", "importlib.util", "inspect", "io", "ipaddress", "json", "locale", "logging.handlers",
            "mailbox", "multiprocessing", "optparse", "os", "pathlib", "pickle", "platform", "selectors", "shutil", "signal", "smtplib", "socket",
            "socketserver", "sqlite3", "ssl", "statistics", "string", "subprocess", "tarfile", "threading", "tokenize", "typing", "unittest.mock",
            "urllib.request", "uuid", "wave", "xml.dom.minidom", "xml.sax.handler", "zipfile")

_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_N = len(_ALPHABET)
_CODE = np.zeros(256, np.int64)
_CODE[[ord(c) for c in _ALPHABET]] = np.arange(_N)


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every pattern match, in code points, sorted."""
    low = text.lower()
    found = []
    if any(k in low for k in _KEYS):
        found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _other_tokens(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Long tokens that no pattern match touches."""
    starts, ends = [a for a, _, _ in known], [0, *accumulate((b for _, _, b in known), max)]
    # Of the matches that start before a token ends, none may end after it starts.
    return [(s, e) for s, e in (m.span() for m in _TOKEN.finditer(text)) if ends[bisect_left(starts, e)] <= s]


def random_keys(n: int, seed: int = 1) -> list[str]:
    """Random strings of 20 to 63 characters in turn from each of the usual alphabets."""
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list(KEY_ALPHABETS[i % len(KEY_ALPHABETS)]), rng.integers(20, 64))) for i in range(n)]


def identifiers(seed: int = 1) -> list[str]:
    """Names of the standard library, alone and joined to longer ones as paths and compound names are."""
    names = sorted({name for module in NAMED_IN for owner in [importlib.import_module(module)]
                    for thing in [owner, *(v for v in vars(owner).values() if isinstance(v, type))] for name in vars(thing)
                    if len(name) > 3 and not name.startswith("__") and re.fullmatch(r"[A-Za-z0-9_]+", name)})
    order = np.random.default_rng(seed).permutation(len(names))
    joined = [glue.join((names[a], names[b])) for glue in "_-/" for a, b in zip(order, np.roll(order, 1))]
    return names + joined


def _steps(tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Character pairs of all tokens as matrix positions, and where each token's pairs begin."""
    codes = _CODE[np.frombuffer("".join(tokens).encode(), np.uint8)]
    ends = np.cumsum([len(t) for t in tokens])
    pairs = codes[:-1] * _N + codes[1:]
    keep = np.ones(len(pairs), bool)
    keep[ends[:-1] - 1] = False
    return pairs[keep], ends - np.arange(1, len(tokens) + 1) - np.array([len(t) - 1 for t in tokens])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Character pairs in the ordinary words of the texts: letters only, outside all pattern matches."""
    totals = np.zeros(_N * _N, np.int64)
    for batch in batches:
        for value in batch.column(0):
            text = value.as_py() or ""
            for pattern in (_ASSIGN, _ACCESS, _HEX):
                text = pattern.sub(" ", text)
            words = re.findall(r"(?<![\w+/=-])[A-Za-z]{4,}(?![\w+/=-])", text)
            if words:
                totals += np.bincount(_steps(words)[0], minlength=_N * _N)
    pair = np.flatnonzero(totals)
    yield pa.RecordBatch.from_pydict({"pair": pa.array(pair, pa.int32()), "n": pa.array(totals[pair], pa.int64())})


def _chances(counts: np.ndarray) -> np.ndarray:
    """How likely each character follows each other one; one pseudo-count per pair."""
    seen = counts.reshape(_N, _N) + 1.0
    return seen / seen.sum(axis=1, keepdims=True)


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_docs: int = SAMPLE_DOCS) -> np.ndarray:
    """Log likelihood ratio of every character pair: random string over identifier.

    Identifiers are those of the standard library and, with at most the same weight, the
    words of about ``sample_docs`` documents chosen by a hash of their id.
    """
    share = max(1, row_count(docs) // sample_docs)
    counts = docs.where(F.pmod(F.xxhash64(id_col), F.lit(share)) == 0).select(text_col) \
        .mapInArrow(_count, "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    words = np.zeros(_N * _N)
    for row in counts.toLocalIterator():  # at most one row per pair of characters
        words[row["pair"]] = row["n"]
    count = lambda tokens: np.bincount(_steps(tokens)[0], minlength=_N * _N)
    names = count(identifiers())
    ordinary = _chances(names + words * min(1.0, names.sum() / max(1.0, words.sum())))
    return (np.log(_chances(count(random_keys(20_000)))) - np.log(ordinary)).ravel()


def scores(tokens: list[str], ratio: np.ndarray) -> np.ndarray:
    """Log likelihood ratio of each token (two characters at least)."""
    pairs, first = _steps(tokens)
    return np.add.reduceat(ratio[pairs], first)


def scan(docs: DataFrame, ratio: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
         min_ratio: float = MIN_RATIO) -> DataFrame:
    """``spans(kind, start, end)`` of all secrets per document, by start, then kind.

    Offsets are code points, ``end`` exclusive.  A null or empty text has no
    spans; rows that repeat an id are scanned each for itself.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, tokens, where = [], [], []
            for i, value in enumerate(batch.column(1)):
                text = value.as_py() or ""
                found.append(known_forms(text))
                for s, e in _other_tokens(text, found[-1]):
                    tokens.append(text[s:e])
                    where.append((i, s, e))
            if tokens:
                for k in np.flatnonzero(scores(tokens, ratio) >= min_ratio):
                    i, s, e = where[k]
                    found[i].append((s, 3, e))
            spans = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(x)] for x in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["id", "spans"])
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        find, f"id {kind}, spans array<struct<kind:string,start:int,end:int>>").withColumnRenamed("id", id_col)
