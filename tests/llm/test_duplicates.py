"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from tallyspark.llm import exact_dedup, fingerprints, jaccard_join, suffix_dedup

UPPER = {c: c + 32 for c in range(65, 91)}


def test_golomb_codes_round_trip():
    rng = np.random.default_rng(5)
    for top, n in ((10, 3), (2**40, 1000), (2**62, 1), (5000, 4000), (9, 0)):
        values = np.unique(rng.integers(0, top, n))
        assert fingerprints.decode(fingerprints.encode(values)).tolist() == values.tolist()


def test_exact_duplicates(odd_docs, odd_rows, no_docs):
    got = sorted(map(tuple, exact_dedup.exact_duplicates(odd_docs).collect()), key=str)
    bare = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    want = []
    for i, text, *_ in odd_rows:
        same = [(-len(t or ""), j is None, j) for j, t, *_ in odd_rows if bare(t) == bare(text)]
        keep = min(same, key=lambda s: (s[0], s[1], s[2] or 0))[2]
        want.append((i, keep, len(same), i == keep, hashlib.sha256(bare(text).encode()).hexdigest()))
    assert got == sorted(want, key=str)
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def _sets(rows):
    out = []
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
        out.append((i, {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
    return out


def _components(sets):
    label = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y) and label[a] != label[b]:
                old, new = label[a], label[b]
                label = [new if v == old else v for v in label]
    return [min((j for (j, _), v in zip(sets, label) if v == mine and j is not None), default=None) if s else i
            for (i, s), mine in zip(sets, label)]


def test_near_duplicates(odd_docs, odd_rows, no_docs):
    sets = _sets(odd_rows)
    want = sorted(zip([i for i, _ in sets], [len(s) for _, s in sets], _components(sets)), key=str)
    assert sorted(map(tuple, jaccard_join.near_duplicates(odd_docs).collect()), key=str) == want
    assert jaccard_join.near_duplicates(no_docs).count() == 0


def test_near_duplicates_of_a_crowded_group(spark, monkeypatch):
    """Many copies at all distances, in branches that have to be split."""
    rng, base = random.Random(9), [f"w{i}" for i in range(60)]
    rows = []
    for i in range(150):
        text = list(base)
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(60)] = f"new{rng.randrange(10**6)}"
        rows.append((i, " ".join(text)))
    monkeypatch.setattr(jaccard_join, "BRANCH_GRAMS", 4000)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = dict(jaccard_join.near_duplicates(docs).select("doc_id", "component_id").collect())
    sets = _sets(rows)
    assert got == dict(zip([i for i, _ in sets], _components(sets)))


def test_near_duplicates_linked_by_a_text_without_id(spark):
    base = [f"w{i}" for i in range(104)]
    texts = [base, ["x"] * 12 + base[12:], ["x"] * 12 + base[12:92] + ["y"] * 12]
    docs = spark.createDataFrame(list(zip([1, None, 3], map(" ".join, texts))), "doc_id bigint, text string")
    assert {r["component_id"] for r in jaccard_join.near_duplicates(docs).collect()} == {1}


def test_near_duplicates_with_a_single_link_in_a_crowd(spark, monkeypatch):
    """Pairs at the limit that share a form with many other texts, beside a large group of near copies."""
    form, new = [f"w{i}" for i in range(104)], iter(range(10**6))
    fresh = lambda n: [f"new{next(new)}" for _ in range(n)]
    texts = []
    for _ in range(30):
        begin = fresh(15)
        texts += [begin + form[15:94] + fresh(10) for _ in range(2)]
    texts += [form[:k] + fresh(1) + form[k + 1:] for k in range(20, 60)]
    texts.append(fresh(2) + form[2:20] + fresh(1) + form[21:88] + fresh(16))
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    monkeypatch.setattr(jaccard_join, "BRANCH_GRAMS", 150)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = dict(jaccard_join.near_duplicates(docs).select("doc_id", "component_id").collect())
    sets = _sets(rows)
    assert got == dict(zip([i for i, _ in sets], _components(sets)))


@pytest.mark.parametrize("at_once", [1, 4_000_000])
def test_prefix_tree_finds_every_link(monkeypatch, at_once):
    monkeypatch.setattr(jaccard_join, "TREE_GRAMS", at_once)
    monkeypatch.setattr(jaccard_join, "RUN", 7)
    rng = np.random.default_rng(3)
    for _ in range(40):
        core = rng.integers(0, 2**63, 30, dtype=np.uint64)
        sets = [np.unique(np.where(rng.random(30) < 0.12, rng.integers(0, 2**63, 30, dtype=np.uint64), core)) for _ in range(12)]
        sets += [sets[0][:25], sets[1][:-1]]  # each the beginning of another set
        plain = [(i, set(s.tolist())) for i, s in enumerate(sets)]
        assert jaccard_join.link_sets(sets, 80) is not None
        groups = {}
        for i, first in enumerate(jaccard_join.link_sets(sets, 80)):
            groups.setdefault(first, []).append(i)
        assert {i: min(g) for g in groups.values() for i in g} == dict(enumerate(_components(plain)))


def test_repeated_passages(odd_docs, odd_rows, no_docs):
    texts = [(i, (t or "").encode()) for i, t, *_ in odd_rows]
    starts: dict[bytes, int] = {}
    for _, b in texts:
        for k in range(len(b) - 199):
            starts[b[k:k + 200]] = starts.get(b[k:k + 200], 0) + 1
    want = []
    for i, b in texts:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 199):
            if starts[b[k:k + 200]] > 1:
                gone[k:k + 200] = True
        edge = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]).astype(int)))
        want.append((i, len(b), list(zip(edge[::2].tolist(), edge[1::2].tolist())),
                     hashlib.sha256(np.frombuffer(b, np.uint8)[~gone].tobytes()).hexdigest()))
    got = [(r[0], r[1], [tuple(s) for s in r[2]], r[3]) for r in suffix_dedup.repeated_passages(odd_docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert suffix_dedup.repeated_passages(no_docs).count() == 0


def test_loser_tree_merges_runs():
    rng = random.Random(4)
    strings = [bytes(rng.choices(b"ab", k=rng.randint(0, 12))) for _ in range(300)]
    for parts in (1, 2, 3, 7):
        runs = [sorted(strings[p::parts]) for p in range(parts)]
        order, shared = suffix_dedup.merge_runs([suffix_dedup.front_code(r) for r in runs])
        heads = [iter(r) for r in runs]
        merged = [next(heads[r]) for r in order]
        assert merged == sorted(strings)
        common = [0] + [next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))) for a, b in zip(merged, merged[1:])]
        assert shared.tolist() == common
