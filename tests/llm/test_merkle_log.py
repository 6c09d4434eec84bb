"""Merkle manifests against trees built level by level in plain Python."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pressurewatch.llm import merkle_log


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    """The root and each leaf's siblings by level, with None where a node has no sibling."""
    proofs, level, at = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(level) > 1:
        for leaf, i in enumerate(at):
            proofs[leaf].append((bool(i % 2) if i ^ 1 < len(level) else None, level[i ^ 1] if i ^ 1 < len(level) else None))
        level = [_hash(*level[i:i + 2]) for i in range(0, len(level), 2)]
        at = [i // 2 for i in at]
    return level[0], proofs


def test_log_positions_and_tops():
    for height in range(10):
        for count in [*range(1, min(2**height, 33) + 1), *{2**height - 5, 2**height} - set(range(-9, 34))]:
            leaves = [_hash(str(i)) for i in range(count)]
            log, level = merkle_log.log_nodes(leaves, height), leaves
            for h in range(height + 1):
                assert [log[i] for i in merkle_log.position(h, np.arange(len(level)), count)] == level
                top = level
                level = [_hash(*level[i:i + 2]) for i in range(0, len(level), 2)]
            assert log[-1] == top[0]


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_manifest_equals_plain_trees(spark, levels):
    rows = [(i, ("en", "de", None, "", "é", "zz")[min(i % 9, 5)], f"text {i}" if i % 5 else None, i) for i in range(61)]
    rows += [(7, "en", "other text of the same id", 1), (7, "en", "text 7", 7), (None, "en", "no id", 0), (99, "lone", "", None)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string, rank long").repartition(5)
    table = table.withColumn("leaf", merkle_log.row_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    found = merkle_log.manifest(table.drop("text"), levels=levels).withColumn("folded", merkle_log.fold(F.col("leaf"), F.col("proof"))).collect()

    frame = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = defaultdict(list)
    for doc_id, lang, text, _ in rows:
        trees[lang].append((doc_id is not None, doc_id or 0, _hash(frame(doc_id), frame(lang), frame(text))))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = {lang: [leaf for *_, leaf in sorted(trees[lang])] for lang in order}
    built = {lang: _tree(leaves[lang]) for lang in order}
    root, upper = _tree([built[lang][0] for lang in order])
    expected = sorted((leaf, built[lang][0], built[lang][1][i] + upper[order.index(lang)]) for lang in order for i, leaf in enumerate(leaves[lang]))
    got = sorted((r.leaf, r.subroot, [(s.left if s.digest else None, s.digest) for s in r.proof]) for r in found)
    assert len(got) == len(rows) and got == expected
    assert all(r.root == root == r.folded for r in found)
    assert {(r.doc_id, r.rank) for r in found} == {(r[0], r[3]) for r in rows}


def test_changed_rows_do_not_verify(spark):
    rows = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), merkle_log.row_digest(F.col("id")).alias("leaf"))
    proven = merkle_log.manifest(rows)
    wrong = proven.filter(merkle_log.fold(merkle_log.row_digest(F.col("doc_id") + 1), F.col("proof")) == F.col("root"))
    assert proven.count() == 40 and wrong.count() == 0


def test_empty_table_and_single_row(spark):
    rows = spark.createDataFrame([(1, None, "ab" * 32)], "doc_id long, lang string, leaf string")
    (only,) = merkle_log.manifest(rows).collect()
    assert only.root == only.subroot == only.leaf and only.proof == []
    assert merkle_log.manifest(rows.limit(0)).collect() == []
