"""Returning customers, purchase sequences, level shifts, misspelt names and the order layout."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from compare import assert_same_rows
from tallyspark import jobs
from tallyspark.model import ORDER_DETAIL_SCHEMA, load_store
from tallyspark.operators.typing_errors import typing_error_pairs
from tallyspark.plans import level_shifts, order_layout, returning
from tallyspark.plans.sql import reference_sql


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", ["time_to_second_order", "misspelt_customers", "strict_order_load"])
def test_matches_reference(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    rows = assert_same_rows(getattr(jobs, name)(spark, tables), tables, reference_sql(name))
    assert rows or folder == "sf0.001"  # too few customers for a misspelt one


def _errors(text: str, letters: str) -> set[str]:
    """Every text one typing error away."""
    cuts = [(text[:i], text[i:]) for i in range(len(text) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
            | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}) - {text}


def test_typing_errors_against_all_texts_of_an_alphabet(spark):
    texts = ["".join(t) for n in range(5) for t in itertools.product("aé🙂", repeat=n)]
    got = typing_error_pairs(spark.createDataFrame([(1, t) for t in texts], "place int, name string"), "name", ["place"])
    want = {tuple(sorted((a, b), key=str.encode)) for a in texts for b in _errors(a, "aé🙂") if b in set(texts)}
    assert {(r["name_a"], r["name_b"]) for r in got.collect()} == want


def test_shortened_texts_are_not_sent_to_every_task(spark):
    texts = spark.createDataFrame([(1, "ann"), (1, "anna")], "place int, name string")
    plan = typing_error_pairs(texts, "name", ["place"])._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def _lines(spark, rows):
    day = dt.date(2020, 1, 1)
    return spark.createDataFrame([(i, c, p, day + dt.timedelta(days=d), 1) for i, (c, p, d) in enumerate(rows)], ORDER_DETAIL_SCHEMA)


def test_purchase_sequences_against_brute_force(spark, sf_small):
    rng = random.Random(5)
    rows = [(c, rng.choice([1, 1, 2, 3, 4]), rng.randrange(12)) for c in range(40) for _ in range(rng.randint(1, 9))]
    rows += [(99, p, d) for p in range(5) for d in range(12)] + rows[:20]
    store = load_store(spark, sf_small)
    got = returning.purchase_sequences(type(store)(**{**store.tables(), "order_detail": _lines(spark, rows)}), 0.15).collect()

    per = defaultdict(lambda: defaultdict(set))
    for c, p, d in rows:
        per[c][d].add(p)

    def followers(seq):
        def follows(days):
            at = 0
            for d in sorted(days):
                at += at < len(seq) and seq[at] in days[d]
            return at == len(seq)
        return sum(follows(days) for days in per.values())
    want, level = {}, [(p,) for p in range(5) if followers((p,)) >= 0.15 * len(per)]
    while level:
        level = [s + (p,) for s in level for p in range(5) if followers(s + (p,)) >= 0.15 * len(per)]
        want |= {s: (followers(s), followers(s) / followers(s[:-1])) for s in level}
    assert max(map(len, want)) >= 3
    assert {tuple(r["products"]): (r["customers"], r["confidence"]) for r in got} == want


def test_sequences_stage_one_row_per_customer(spark, sf_small, monkeypatch):
    store = load_store(spark, sf_small)
    lines = _lines(spark, [(c, p, p + d) for c in range(10) for p in range(6) for d in range(3)])
    staged, checkpoint = [], type(lines).checkpoint
    monkeypatch.setattr(type(lines), "checkpoint", lambda df, *a, **b: staged.append(df.count()) or checkpoint(df, *a, **b))
    assert returning.purchase_sequences(type(store)(**{**store.tables(), "order_detail": lines}), 0.5).count() > 10
    assert sum(staged) <= 10


def test_levels_are_cut_best():
    rng = np.random.default_rng(2)
    for sales in (rng.normal(size=17), np.repeat([1.0, 9.0, 3.0], [5, 6, 5]) + rng.normal(size=16) * 0.3, np.ones(12), np.zeros(7)):
        n = len(sales)
        penalty = np.log(n) * np.mean(np.diff(sales) ** 2)
        ways = [c for k in range(n // 4) for c in itertools.combinations(range(4, n - 3), k)
                if all(b - a >= 4 for a, b in itertools.pairwise((0, *c, n)))]
        cost = lambda c: round(sum(((sales[a:b] - sales[a:b].mean()) ** 2).sum() for a, b in itertools.pairwise((0, *c, n))) + penalty * len(c), 9)
        assert level_shifts.cut_levels(sales) == list(min(ways, key=lambda c: (cost(c), len(c), c)))


def test_periods_follow_each_other(spark, sf_mid):
    rows = level_shifts.sales_level_shifts(load_store(spark, sf_mid)).collect()
    for a, b in itertools.pairwise(rows):
        if a["region"] == b["region"]:
            assert b["first_day"] == a["last_day"] + dt.timedelta(days=1) and abs(b["level"] - a["level"] - b["change"]) < 1e-6
        else:
            assert b["change"] is None and b["first_day"] == rows[0]["first_day"]


def test_lookups_open_few_files(spark, sf_mid, tmp_path):
    lines = load_store(spark, sf_mid).order_detail
    path = str(tmp_path / "lines")
    found = order_layout.lookup_report(lines, path).collect()
    assert [r["column_name"] for r in found] == list(order_layout.KEYS)
    assert all(r["files_read"] <= 0.4 * r["files"] for r in found)
    for column, value in (("customer_id", 1), ("product_id", 460), ("order_date", dt.date(2021, 12, 20)), ("customer_id", -5)):
        got = order_layout.lookup(spark, path, column, value)
        assert got.exceptAll(lines.where(lines[column] == value)).isEmpty() and got.count() == lines.where(lines[column] == value).count()
    assert order_layout.lookup_report(lines.limit(0), str(tmp_path / "none")).count() == 0
