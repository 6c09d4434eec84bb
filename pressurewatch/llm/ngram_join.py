"""Near-duplicate texts: a self-join on the Jaccard similarity of word n-grams.

Every text gets a MinHash signature, cut into the labels of a forest of prefix tries.
Texts whose labels share a prefix in some tree meet in a trie node.  The prefixes start
at full length and are shortened until a pair at the threshold meets with the wanted
probability; in the node, its similarity is then computed exactly from the words.

Copies are joined once: texts with the same words share one representative.  A pair is
counted only in the first tree where it meets, so counts add up over all nodes, and
nodes pass on counts and a spanning forest, never their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressurewatch.llm.components import connected_components
from pressurewatch.llm.shared import runs, staged

TREES = 16
DEPTH = 8
#: Texts compared with each other in one task at a time; larger trie nodes are split into pairs of blocks.
BLOCK = 1024

#: What is known of a text in a trie node; ``words`` tells texts apart, as rows may share an id.
MEMBER = ["node", "tree", "part", "across", "id", "words", "labels"]
TEXT = "struct<id: long, words: binary>"

_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(1, 2**63, TREES * DEPTH, np.uint64) | np.uint64(1)
_TERMS = _RANDOM.integers(0, 2**63, TREES * DEPTH, np.uint64)
_PLACES = _RANDOM.integers(1, 2**63, 64, np.uint64) | np.uint64(1)


def prefix_length(threshold: float, recall: float) -> int:
    """The longest prefix at which a pair at the threshold meets in some tree with probability ``recall``."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - threshold**depth) ** TREES < recall:
        depth -= 1
    return depth


@lru_cache(maxsize=1)
def _word_characters() -> np.ndarray:
    """Whether each code point belongs to words: letters, digits and the underscore."""
    return np.array([c == 95 or chr(c).isalnum() for c in range(0x110000)])


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of the text, in order, whatever its case."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    inside = _word_characters()[codes]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    lengths = edges[1::2] - edges[::2]
    if not len(lengths):
        return np.zeros(0, np.uint64)
    begins = np.cumsum(lengths) - lengths
    place = np.arange(begins[-1] + lengths[-1]) - np.repeat(begins, lengths)
    mixed = np.add.reduceat((codes[inside] + np.uint64(1)) * _PLACES[place & 63], begins)
    return mixed ^ (mixed >> np.uint64(31))


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams; a text of fewer than n words has one, of all its words."""
    if not len(words):
        return words
    n = min(n, len(words))
    mixed = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        mixed = (mixed ^ words[i: len(words) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(hashes: np.ndarray) -> np.ndarray:
    """TREES * DEPTH minima, 16 bits each."""
    least = np.full(TREES * DEPTH, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), 512):
        part = hashes[start: start + 512]
        np.minimum(least, (_FACTORS[:, None] * part[None, :] + _TERMS[:, None]).min(axis=1), out=least)
    # The minima differ in their low bits; their high bits are all close to zero.
    return ((least * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(48)).astype(np.uint16)


def _digest(words: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(words.tobytes())


def _signatures(n: int):
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, labels = [], []
            for value in batch.column("text"):
                words = word_hashes(value.as_py())
                keys.append(_digest(words))
                labels.append(signature(shingles(words, n)).tobytes() if len(words) else None)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(keys, pa.binary()), pa.array(labels, pa.binary())], ["id", "words", "labels"])

    return signed


def _meetings(depth: int):
    """Keeps a node's members that meet another text there for the first time."""

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in runs(batches, "node"):
            first = _first_meetings(node, depth)
            keep = pa.array(first.any(axis=1) | first.any(axis=0))
            yield from node.select(MEMBER).filter(keep).combine_chunks().to_batches()

    return met


def _first_meetings(node: pa.Table, depth: int) -> np.ndarray:
    """Matrix of the pairs (row before column) that share no prefix in an earlier tree.

    In a node made of two parts of a larger one, only pairs across the parts count.
    """
    labels = np.frombuffer(b"".join(node.column("labels").to_pylist()), np.uint16).reshape(-1, TREES, DEPTH)
    prefixes = (labels[:, :, :depth] * _FACTORS[:depth]).sum(axis=2)
    tree = node.column("tree")[0].as_py()
    size = len(prefixes)
    pairs = np.triu(np.ones((size, size), bool), 1)
    if node.column("across")[0].as_py():
        part = node.column("part").to_numpy()
        pairs &= part[:, None] != part[None, :]
    for earlier in range(tree):
        pairs &= prefixes[:, earlier, None] != prefixes[None, :, earlier]
    return pairs


def _verified(n: int, threshold: float, depth: int):
    """Per member of a node: its similar texts there, and the first member it is connected with."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in runs(batches, "node"):
            node, sets = _read(node, n)
            similar = _similar(sets, threshold) & _first_meetings(node, depth)
            similar |= similar.T
            links = similar.sum(axis=1)
            member = node.select(["id", "words"]).combine_chunks().to_struct_array().combine_chunks()
            linked = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [member.take(pa.array(linked)), pa.array(links[linked]), member.take(pa.array(_first(similar)[linked]))], ["member", "links", "first"])

    return verify


def _read(node: pa.Table, n: int) -> tuple[pa.Table, list[np.ndarray]]:
    """The members of a node with their n-grams, each once: texts came by id, which rows may share."""
    sets: dict[bytes, tuple[int, np.ndarray]] = {}
    for row, (words, value) in enumerate(zip(node.column("words").to_pylist(), node.column("text"))):
        if words not in sets:
            hashes = word_hashes(value.as_py())
            if _digest(hashes) == words:
                sets[words] = row, shingles(hashes, n)
    return node.take([row for row, _ in sets.values()]), [found for _, found in sets.values()]


def _similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets have a Jaccard similarity of at least ``threshold``."""
    sizes = np.array([len(s) for s in sets])
    values, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[codes] > 1  # an n-gram of one text is in no intersection
    columns = np.cumsum(counts > 1) - 1
    owner, codes = owner[shared], columns[codes[shared]]
    order = np.argsort(codes, kind="stable")
    owner, codes = owner[order], codes[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = min(4096, int(codes[-1]) + 1 if len(codes) else 1)
    for start in range(0, int(codes[-1]) + 1 if len(codes) else 0, width):
        low, high = np.searchsorted(codes, [start, start + width])
        present = np.zeros((len(sets), width), np.float32)
        present[owner[low:high], codes[low:high] - start] = 1
        common += present @ present.T
    return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3


def _first(similar: np.ndarray) -> np.ndarray:
    """The first row that each row reaches over similar pairs."""
    first = np.arange(len(similar))
    while True:
        reached = np.minimum(first, np.where(similar, first[None, :], len(first)).min(axis=1, initial=len(first)))
        if (reached == first).all():
            return first
        first = reached


def near_duplicates(documents: DataFrame, *, id_column: str = "doc_id", text: str = "text", n: int = 5,
                    threshold: float = 0.8, recall: float = 0.998) -> DataFrame:
    """One row per document: its id, ``class_id``, ``copy_of``, ``links``.

    ``copy_of`` is the least id with the same words (case and punctuation aside); ``links`` counts the
    other such groups whose n-gram sets are similar, and ``class_id`` is the least id that can be
    reached over copies and links.  Texts without words, null ones included, are copies of each
    other and similar to nothing else.  Repeated rows stay and add no links; rows that share an id
    but not their text each get the result of their own text.  Ids must be whole numbers, and rows
    without one are left out.
    """
    depth = prefix_length(threshold, recall)
    own = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).filter("id IS NOT NULL")
    signed = staged(own.mapInArrow(_signatures(n), "id long, words binary, labels binary"), "signatures")
    groups = staged(signed.groupBy("words").agg(F.min("id").alias("id"), F.max("labels").alias("labels")), "distinct-texts")
    links = _links(groups, own, n, threshold, depth)
    classes = connected_components(links.filter("first < member").select(F.col("member").alias("a"), F.col("first").alias("b")))
    counts = links.groupBy("member.words").agg(F.sum("links").alias("links"))
    found = (groups.select("words", F.col("id").alias("copy_of"))
             .join(counts, "words", "left")
             .join(classes.select("node.words", F.col("component.id").alias("component")), "words", "left"))
    return signed.select("id", "words").join(found, "words").select(
        F.col("id").alias(id_column), F.coalesce("component", "copy_of").alias("class_id"), "copy_of",
        F.coalesce("links", F.lit(0)).alias("links"))


def _links(groups: DataFrame, texts: DataFrame, n: int, threshold: float, depth: int) -> DataFrame:
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    known = groups.filter("labels IS NOT NULL")
    nodes = known.select("words", tree.alias("tree"), "labels").select(
        "words", "tree", F.xxhash64("tree", F.expr(f"substring(labels, tree * {2 * DEPTH} + 1, {2 * depth})")).alias("node"))
    crowded = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    # A large node becomes pairs of parts; each text goes to every pair that has its part.
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    part = F.pmod(F.xxhash64("words"), parts).cast("int")
    members = nodes.join(crowded, "node").select("words", "tree", "node", parts.alias("parts"), part.alias("part"))
    members = members.select("words", "tree", "part", "node", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    members = members.select("words", "tree", "part", (F.col("part") != F.col("other")).alias("across"),
                             F.xxhash64("node", F.least("part", "other"), F.greatest("part", "other")).alias("node"))
    labelled = members.join(known, "words")
    meeting = labelled.select(MEMBER).repartition("node").sortWithinPartitions("node").mapInArrow(
        _meetings(depth), "node long, tree int, part int, across boolean, id long, words binary, labels binary")
    meeting = staged(meeting, "meetings")
    worded = meeting.join(texts, "id").select(*MEMBER, "text")
    return staged(worded.repartition("node").sortWithinPartitions("node", "id", "words").mapInArrow(
        _verified(n, threshold, depth), f"member {TEXT}, links long, first {TEXT}"), "links")


def keep_first(documents: DataFrame, *, id_column: str = "doc_id", text: str = "text", n: int = 5,
               threshold: float = 0.8) -> DataFrame:
    """``documents`` with only the document of least id from each class of near-duplicates.

    Of texts without words, one stays.  All rows of a kept id stay, and so do rows without an id.
    An id whose rows hold different texts goes only if each of them has a match that stays.
    """
    classes = near_duplicates(documents, id_column=id_column, text=text, n=n, threshold=threshold)
    extra = classes.groupBy(F.col(id_column).alias("__extra")).agg(
        F.bool_and(F.col("class_id") != F.col(id_column)).alias("__matched")).filter("__matched").select("__extra")
    return documents.join(extra, documents[id_column] == extra["__extra"], "left_anti")
