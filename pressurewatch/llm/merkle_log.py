"""A manifest of a data set that proves single rows: Merkle trees kept as append-only logs.

Every row is a leaf.  Two neighbouring nodes make one of the next level; a last node without
a neighbour makes one alone.  Each value of a key (such as the language) has a tree, and the roots
of these trees are the leaves of the tree that gives the root of all rows.

Builders take aligned blocks of leaves and write nodes in the order in which they are complete, children
before parents.  A node's place in such a log follows from the sizes of the subtrees before it, so the
siblings that prove a leaf are read from the log by position.  Tops of the blocks are the leaves of the
next round of blocks, so no task ever holds more than one block of a tree.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressurewatch.llm.shared import staged

PROOF = "array<struct<left: boolean, digest: string>>"
_PROOF = pa.list_(pa.struct([("left", pa.bool_()), ("digest", pa.string())]))


def row_digest(*columns: Column) -> Column:
    """SHA-256 (lowercase hex) of the values in order, each with its length in bytes; null values are marked."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in text]), 256)


def position(level: int, index: np.ndarray, leaves: int) -> np.ndarray:
    """Places in the log of a block of ``leaves`` of the nodes ``index`` (from 0) of ``level``.

    Before a whole subtree are all nodes that its last leaf follows; subtrees that lack leaves
    are completed after the last leaf, lowest first.
    """
    last = ((index + 1) << level) - 1
    whole = 2 * last - np.bitwise_count(last).astype(np.int64) + level
    lowest = (leaves & -leaves).bit_length()  # first level with an incomplete subtree
    return np.where(last < leaves, whole, 2 * leaves - leaves.bit_count() + level - lowest)


def log_nodes(leaves: list[str], height: int) -> list[str]:
    """The digests of a block's nodes in the order in which they are complete."""
    log: list[str] = []
    waiting: list[tuple[int, str]] = []  # whole subtrees without their right sibling: level and digest

    def complete(level: int, digest: str) -> None:
        log.append(digest)
        waiting.append((level, digest))

    def join() -> None:
        level, digest = waiting.pop()
        if waiting and waiting[-1][0] == level:
            digest = waiting.pop()[1] + digest
        complete(level + 1, hashlib.sha256(digest.encode()).hexdigest())

    for leaf in leaves:
        complete(0, leaf)
        while len(waiting) > 1 and waiting[-2][0] == waiting[-1][0]:
            join()
    while waiting[-1][0] < height:
        join()
    return log


def _shape(n: int, block: int, levels: int) -> tuple[int, int]:
    """Leaves and height of a block in a tree of ``n`` leaves."""
    return min(1 << levels, n - (block << levels)), min(levels, (n - 1).bit_length())


def _built(block: pa.Table, levels: int) -> pa.Table:
    tree, number, n = (block.column(c)[0].as_py() for c in ("tree", "block", "n"))
    leaves = block.column("digest").take(pa.array(np.argsort(block.column("rank").to_numpy()))).to_pylist()
    log = log_nodes(leaves, _shape(n, number, levels)[1])
    return pa.table({"tree": pa.array([tree], pa.string()), "block": pa.array([number], pa.int64()), "n": pa.array([n], pa.int64()),
                     "top": pa.array([log[-1]]), "log": pa.array([log], pa.list_(pa.string()))})


def _proofs(ranks: np.ndarray, log: dict, levels: int) -> pa.ListArray:
    """The siblings of each leaf up to the root: those in its block, then those of the block's top."""
    count, height = _shape(log["n"], log["block"], levels)
    above = log["above"] or []
    index = ranks - (log["block"] << levels)
    places = np.zeros((len(ranks), height + len(above)), np.int64)
    left, alone = np.zeros(places.shape, bool), np.zeros(places.shape, bool)
    for level in range(height):
        sibling = (index >> level) ^ 1
        alone[:, level] = sibling << level >= count
        places[:, level] = position(level, np.where(alone[:, level], 0, sibling), count)
        left[:, level] = sibling < index >> level
    places[:, height:] = len(log["log"]) + np.arange(len(above))
    left[:, height:] = [step["left"] for step in above]
    digests = pa.array(log["log"] + [step["digest"] for step in above], pa.string())
    steps = pa.StructArray.from_arrays([pa.array(left.ravel()), digests.take(pa.array(places.ravel(), mask=alone.ravel()))], fields=list(_PROOF.value_type))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(ranks) + 1) * places.shape[1], pa.int32()), steps)


def _ranked(leaves: DataFrame) -> DataFrame:
    """Adds ``rank`` (from 0, by ``key``) and ``n``, the leaves of the same tree.

    Rows are sorted over all partitions; only a count per tree and partition is summed up in order.
    """
    order = ["tree", "key", "digest"]
    placed = staged(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("place", 33).alias("part")
    parts = placed.groupBy("tree", part).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    in_tree = Window.partitionBy("tree")
    before = in_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select("tree", "part", F.sum("size").over(in_tree).alias("n"), (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return placed.withColumn("part", part).join(shifts, ["tree", "part"]).select(
        "tree", (F.col("place") + F.col("shift")).alias("rank"), "n", "digest", "own")


def _grown(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """Logs of all blocks, round after round, until every tree has a single top."""
    block = F.shiftright("rank", levels).alias("block")
    blocks = F.shiftright(F.col("n") + (1 << levels) - 1, levels)
    logs = []
    while not logs or not logs[-1].filter("block > 0").isEmpty():
        if logs:
            leaves = logs[-1].select("tree", F.col("block").alias("rank"), blocks.alias("n"), F.col("top").alias("digest"))
        nodes = leaves.select("tree", block, "rank", "n", "digest")
        logs.append(staged(nodes.groupBy("tree", "block").applyInArrow(
            lambda rows: _built(rows, levels), "tree string, block long, n long, top string, log array<string>"), "merkle-log"))
    return logs


def _with_proofs(leaves: DataFrame, logs: list[DataFrame], roots: DataFrame, levels: int) -> DataFrame:
    """``tree``, ``own`` and the whole proof of each leaf, read from the logs from the top down.

    ``roots`` has each tree's proof ``above`` its root.
    """
    def read(nodes: pa.Table, log: pa.Table) -> pa.Table:
        proofs = _proofs(nodes.column("rank").to_numpy(), log.to_pylist()[0], levels)
        return nodes.select(["tree", "rank", "own"]).append_column("above", proofs)

    def proven(nodes: DataFrame, log: DataFrame, above: DataFrame) -> DataFrame:
        own = nodes.schema["own"].dataType.simpleString()
        known = log.join(above, ["tree", "block"]).groupBy("tree", "block")
        return nodes.withColumn("block", F.shiftright("rank", levels)).groupBy("tree", "block").cogroup(known).applyInArrow(
            read, f"tree string, rank long, own {own}, above {PROOF}")

    above = roots.select("tree", F.lit(0).cast("long").alias("block"), "above")
    for below, log in zip(reversed(logs[:-1]), reversed(logs[1:])):
        tops = below.select("tree", F.col("block").alias("rank"), F.lit(None).cast("int").alias("own"))
        above = proven(tops, log, above).select("tree", F.col("rank").alias("block"), "above")
    return proven(leaves, logs[0], above)


def manifest(rows: DataFrame, *, leaf: str = "leaf", key: str = "doc_id", tree: str = "lang", levels: int = 10) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``; these replace columns of the same names.

    ``leaf`` holds each row's digest.  Rows with the same ``tree`` value (null is one of its own) form a tree,
    in order of ``key`` with nulls first; rows of equal keys go by their digest.  ``proof`` lists each level's sibling,
    from the leaf to the root of all rows: its digest, null for a node without sibling, and whether it stands
    left of the path.  No rows give an empty result.  All columns travel with their rows, so select only
    those that are needed: texts are not.  A block has up to 2 ** ``levels`` leaves; the result doesn't depend on it.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    own = F.struct(*[F.col(f"`{c}`") for c in kept])
    # The mark keeps null apart from empty text, and before it.
    mark = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    leaves = staged(_ranked(rows.select(mark.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("digest"), own.alias("own"))), "ranked-leaves")
    logs = _grown(leaves, levels)
    subroots = logs[-1].select("tree", F.col("top").alias("subroot"))
    trees = staged(_ranked(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("subroot").alias("digest"), F.struct("tree", "subroot").alias("own"))), "ranked-trees")
    upper = _grown(trees, levels)
    nothing = upper[-1].select("tree", F.array().cast(PROOF).alias("above"))
    roots = staged(_with_proofs(trees, upper, nothing, levels).join(upper[-1].select("tree", F.col("top").alias("root")), "tree").select("own.tree", "own.subroot", "root", "above"), "roots")
    return _with_proofs(leaves, logs, roots, levels).join(roots.drop("above"), "tree").select("own.*", "subroot", "root", F.col("above").alias("proof"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and a proof lead to; null for a null leaf."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(
        F.when(step["digest"].isNull(), node).when(step["left"], F.concat(step["digest"], node)).otherwise(F.concat(node, step["digest"])), 256))
