"""The whole document pipeline on small tables that the tests build."""

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string"


def _text(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


@pytest.fixture
def run(spark, tmp_path):
    def run(rows, labels, items):
        tables = {"documents": (rows, DOCUMENTS), "labels": (labels, "doc_id long, quality int, toxic int"), "benchmark": (items, "item_id string, text string")}
        for name, (content, schema) in tables.items():
            spark.createDataFrame(content, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id").collect()

    return run


def test_each_stage_takes_effect(run):
    menu = _text(900, 12)
    good = {i: f"{menu}\n{_text(i)}" for i in range(40)}
    junk = {i: "$$ ## !! " * 40 + str(i) for i in range(100, 130)}  # made-up junk for the classifier
    copies = {i: good[3] for i in range(50, 60)}
    leaked = {60: f"{_text(60)} {_text(700, 12)}"}
    odd = {70: None, 71: ""}
    texts = good | junk | copies | leaked | odd
    rows = [(i, t, "en", "site", len(t or ""), "own") for i, t in texts.items()]
    labels = [(i, 1, 0) for i in good] + [(i, 0, 0) for i in junk]
    found = {r["doc_id"]: r for r in run(rows, labels, [("a", _text(700, 12)), ("b", None)])}
    assert set(good) <= set(found) | {3} and not set(found) & (set(junk) | set(leaked))
    assert len(set(found) & ({3} | set(copies))) == 1
    assert all(r["restored"] for r in found.values())


def test_empty_and_unlabelled_tables(run):
    assert run([], [], []) == []


def test_null_texts_without_labels(run):
    rows = [(1, None, None, None, None, None), (2, "one text", "en", None, 8, None), (2, "one text", "en", None, 8, None)]
    assert {r["doc_id"] for r in run(rows, [], [])} == {1, 2}
