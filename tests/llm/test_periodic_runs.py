"""Runs of repeated words against a search that tries every period at every word."""

import random

import numpy as np
from pyspark.sql import functions as F

from pressurewatch.llm.periodic_runs import periodic_runs, repeated_stretches, strongest_run


def _brute_force(words, times=4, least=6):
    runs = []
    for q in range(1, len(words) // times + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            if end > start and length >= max(least, times * q):
                stretch = words[start:start + length]
                if not any(all(stretch[i] == stretch[i + p] for i in range(length - p)) for p in range(1, q)):
                    runs.append((start, length, q))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _collapsed(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_equal_brute_force():
    rng = random.Random(3)
    for _ in range(600):
        words = []
        while len(words) < rng.randint(0, 90):
            words += rng.choices(range(rng.choice((1, 2, 3, 9))), k=rng.randint(1, 7)) * rng.choice((1, 1, 2, 4, 5, 9))
        found = repeated_stretches(np.array(words, np.int64))
        assert [tuple(r) for r in found.tolist()] == _brute_force(words), words


def test_texts_keep_one_period_of_each_run(spark):
    long_text = "start " + "tick tock boom " * 50_000 + "end"
    texts = [None, "", " \t\n", "one", "a a a a a", "a a a a a a", "b a a a a a a\tb", "a b a b a b a b a b c\x0bc c c c c c",
             "a a a a a a a", "x y z " * 4 + "x y z w", "Go go Go go Go go Go go", long_text, long_text]
    rows = spark.createDataFrame(list(enumerate(texts)), "runs long, text string")  # the id's name clashes with a result field
    found = {r["runs"]: r["found"] for r in rows.select("runs", periodic_runs(F.col("text")).alias("found")).collect()}
    for i, text in enumerate(texts[:-2]):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = _brute_force(words)
        assert found[i]["n_words"] == len(words)
        assert [tuple(r) for r in found[i]["runs"]] == runs, text
        assert found[i]["collapsed"] == _collapsed(words, runs), text
    assert [tuple(r) for r in found[11]["runs"]] == [(1, 150_000, 3)] and found[11]["collapsed"] == "start tick tock boom end"
    assert found[12] == found[11]
    assert rows.limit(0).select(periodic_runs(F.col("text"))).count() == 0


def test_strongest_run_is_exact_and_prefers_the_first(spark):
    runs = [([(0, 9, 2), (20, 18, 4), (50, 8, 1), (70, 8, 1)], (50, 8, 1)), ([(3, 10**9 + 1, 10**8), (5, 10**9, 10**8)], (3, 10**9 + 1, 10**8)), ([], None)]
    rows = spark.createDataFrame(runs, "runs array<struct<start: long, length: long, period: long>>, best struct<start: long, length: long, period: long>")
    assert all(r[0] == r[1] for r in rows.select(strongest_run(F.col("runs")), "best").collect())
