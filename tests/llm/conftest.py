"""A small table of odd documents, made up for these tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, size int, key string, mark int"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 9))) for _ in range(n)]


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    base, long = words(1, 80), words(2, 30_000)
    edited = base[:40] + ["changed"] + base[41:]
    passage = " ".join(words(3, 60))
    texts = [None, "", " \t\n", "one", "One", "two words", "two  words\n", " ".join(base), " ".join(base).upper(), " ".join(edited),
             "  ".join(base), " ".join(long), " ".join(long[:29_000]), passage, " ".join(words(4, 30)) + " " + passage,
             "start " + passage + " end", "ab" * 400, "x" * 200, "x" * 199, "naïve ｆｕｌｌ 🙂 " * 30, None]
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 3 else f"s{i % 3}", None if t is None else len(t), "x", 1, None, 2)
            for i, t in enumerate(texts)]
    rows.append(rows[7])                      # a row present twice
    rows.append((None, "one", None, None, None, None, None, None, None))
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
