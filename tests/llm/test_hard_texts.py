"""Random keys, long runs of one character, common phrases and other files: cases that once went wrong.

Keys, identifiers and texts are made up for these tests.
"""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tallyspark.llm import decontamination, secret_scan, token_counts

NOUNS = ("user account order total invoice payment client request response handler manager factory message queue event stream "
         "table column session memory folder image video thumbnail background width").split()


@pytest.fixture(scope="module")
def ratio(spark):
    return secret_scan.train(spark.createDataFrame([(i, "some ordinary words of a plain text") for i in range(50)], "doc_id int, text string"))


def test_models_tell_random_keys_from_identifiers(ratio):
    rng = random.Random(6)
    names = [glue.join(rng.choice(NOUNS) for _ in range(rng.randint(4, 7))) for glue in "_-/" for _ in range(500)]
    names += ["".join(w.title() for w in name.split("_")) for name in names[:500]] + [name.upper() for name in names[:500]]
    flagged = lambda tokens: (secret_scan.scores(tokens, ratio) >= secret_scan.MIN_RATIO).mean()
    assert flagged(secret_scan.random_keys(1000, seed=99)) > 0.95
    assert flagged([n for n in names if len(n) >= secret_scan.MIN_TOKEN]) < 0.01


def test_random_keys_are_found_beside_known_forms(spark, ratio):
    key = secret_scan.random_keys(2, seed=5)[1]
    text = f"id 0123456789abcdef0 then {key} and password=abcdefghijkl1 end"
    rows = [(1, text), (1, text), (2, None), (3, ""), (4, text * 2000)]
    got = [(r["doc_id"], [(s["kind"], text[s["start"]:s["end"]]) for s in r["spans"]][:3], len(r["spans"]))
           for r in secret_scan.scan(spark.createDataFrame(rows, "doc_id int, text string"), ratio).collect()]
    want = [("hex", "0123456789abcdef0"), ("random", key), ("assign", "password=abcdefghijkl1")]
    assert sorted(got) == [(1, want, 3), (1, want, 3), (2, [], 0), (3, [], 0), (4, want, 6000)]


def test_tokens_outside_many_matches():
    text = " ".join(["0123456789abcdef" * 2, "WORDS_THAT_ARE_LONG_ENOUGH"] * 3000)
    known = secret_scan.known_forms(text)
    found = secret_scan._other_tokens(text, known)
    assert len(known) == len(found) == 3000 and text[slice(*found[7])] == "WORDS_THAT_ARE_LONG_ENOUGH"


def test_long_runs_have_exact_token_counts(spark, monkeypatch):
    import os
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANK_FILE), "rb") as file:
        encoder = token_counts._encoder(file.read())
    for run in (" " * 9_999, " " * 12_000, "\n" * 20_000, " \t　" * 5_000, "\n" * 15_000 + " "):
        for text in (run, f"a{run}", f"{run}b", f"a{run}b c{run}{run}7 .{run}#", f"a{run}\x1c b"):
            assert token_counts.count_tokens(encoder, text) == len(encoder.encode_ordinary(text)), (len(run), text[:3])
    rows = [(c * 3_000_000 + "end",) for c in " a#\n"]
    lengths = token_counts.with_token_count(spark.createDataFrame(rows, "text string")).collect()
    assert all(r["n_tokens"] > 1000 for r in lengths)


def test_common_phrases_are_no_copies(spark):
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, " ".join(f"word{i}" for i in range(40)))], "item_id int, text string")
    edited = " ".join("other" if i % 5 == 2 else f"word{i}" for i in range(40))
    docs = [(1, "Tell me, what is the best way to cook rice"), (2, "They ask: what is the capital of France? Paris."), (3, f"so {edited} ends"),
            (3, f"so {edited} ends"), (4, None), (5, "filler " * 50_000 + edited), (6, "what is the word1 word2 word3 of")]
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id int, text string"), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(2, 1), (3, 2), (5, 2)}


def test_pipeline_gives_the_same_for_any_files(spark, data_root, tmp_path):
    import corpus_pipeline
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    # Columns of the names that the stages use themselves.
    docs = docs.select("*", *[F.lit(i).alias(name) for i, name in enumerate(("copy", "_id", "_row", "take", "key"))])
    results = []
    for parts in (1, 7):
        folder = tmp_path / str(parts)
        docs.repartition(parts, F.rand(parts)).write.parquet(f"{folder}/documents.parquet")
        for name in ("labels", "benchmark"):
            spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
        mixed = corpus_pipeline.run(spark, str(folder))
        assert mixed.columns == [*docs.columns, "copy_"]
        results.append(sorted(map(str, mixed.collect())))
    assert results[0] == results[1] and re.search("_row=2", results[0][0])


def test_pipeline_of_no_documents(spark, data_root, tmp_path):
    import corpus_pipeline
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
