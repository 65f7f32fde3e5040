"""The tree of shared beginnings against a plain one; the chat turns are made up for these tests."""

from __future__ import annotations

import random
from collections import defaultdict

from tallyspark.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, depth int, a int, words int"


def _plain(sequences):
    """Per (smallest member, depth): parent, members, children, leaves, saved words, and who ends there."""
    members = defaultdict(list)
    for conv, said in sequences.items():
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv)
    found = {}
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        found[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below), len(leaves), saved,
            sorted(c for c in convs if len(sequences[c]) == len(node)))
    return found


def _tree(turns, conversations=None):
    nodes, ends = prefix_trie(turns, conversations)
    at = defaultdict(list)
    for r in sorted(ends.collect(), key=lambda r: r["first"]):
        at[r["conv_id"], r["depth"]] += r["conv_ids"]
    return {(r["conv_id"], r["depth"]): (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"],
                                         at[r["conv_id"], r["depth"]]) for r in nodes.collect()}


def test_tree_equals_a_plain_one(spark):
    rng = random.Random(8)
    say = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["hello there", "", "yes", "a much longer answer to that"]))
    sequences = {c: tuple(say() for _ in range(rng.randint(0, 6))) for c in range(300)}
    sequences |= {c: (("user", "hi"), ("assistant", "hi to you")) for c in range(300, 700)}  # many say the same
    sequences[700] = tuple(("user", f"turn {i}") for i in range(2000))                        # one goes on for long
    rows = [(c, t or None, role or None, text or None, 1, 2, 3) for c, said in sequences.items() for t, (role, text) in enumerate(said)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(7)
    every = spark.createDataFrame([(c,) for c in sequences], "conv_id bigint")
    short = {c: said[:40] for c, said in sequences.items()}
    assert _tree(turns.where("coalesce(turn, 0) < 40"), every) == _plain(short)
    long = _tree(turns, every)
    assert long[700, 2000][:4] == (700, 1, 0, 1) and long[700, 2000][5] == [700]


def test_tie_and_repeated_rows_have_one_order(spark):
    rows = [(1, 0, "user", "x"), (1, 0, "user", "y"), (2, 0, "user", "y"), (2, 0, "user", "x"), (3, 0, "user", "x"), (3, 0, "user", "x")]
    tree = _tree(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    assert tree[1, 2][1] == 2 and tree[3, 2][1] == 1


def test_no_conversations(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == 0 and ends.count() == 0
