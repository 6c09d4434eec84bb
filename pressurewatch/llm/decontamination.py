"""Search for benchmark passages in documents with Wu-Manber multi-pattern search.

Benchmark items are cut into windows of consecutive words.  The search slides over
a document's words and looks only at the last few words under the window: a shift
table says how far it can move on when they can't end a match earlier; where they
may end one, a bucket of windows with that ending is compared word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: On lower-cased UTF-8: digits, ASCII letters and everything beyond ASCII make words.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
BLOCK = 2


def words_of(text: str | None) -> list[bytes]:
    """Words of the text with A-Z lower-cased; none for null."""
    return WORD.findall((text or "").encode("utf-8", "replace").lower())


class WindowSearch:
    """Wu-Manber tables for windows of one length, in words."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set[str]]):
        self.length, self.windows = length, windows
        self.block = min(BLOCK, length)
        self.farthest = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        for window in windows:
            for end in range(self.block, length + 1):
                ending = window[end - self.block: end]
                self.shifts[ending] = min(length - end, self.shifts.get(ending, self.farthest))
        self.buckets: dict[tuple[bytes, ...], set[bytes]] = defaultdict(set)
        for window in windows:
            self.buckets[window[-self.block:]].add(window[0])

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Start of every window that occurs, with its items."""
        length, block, farthest = self.length, self.block, self.farthest
        shift, buckets, windows = self.shifts.get, self.buckets, self.windows
        end, last = length, len(words)
        while end <= last:
            ending = tuple(words[end - block: end])
            step = shift(ending, farthest)
            if not step:
                start = end - length
                if words[start] in buckets[ending] and (items := windows.get(tuple(words[start:end]))) is not None:
                    yield start, items
                step = 1
            end += step


def window_searches(items: list[tuple[str | None, str | None]], length: int) -> list[WindowSearch]:
    """One search per window length: ``length`` words, or all words of a shorter item."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)
    for item_id, text in items:
        words = words_of(text)
        size = min(length, len(words))
        for start in range(len(words) - size + 1 if size else 0):
            by_length[size].setdefault(tuple(words[start: start + size]), set()).update([] if item_id is None else [item_id])
    return [WindowSearch(size, windows) for size, windows in sorted(by_length.items())]


def search_text(text: str | None, searches: list[WindowSearch]) -> tuple[int, list[tuple[int, int]], list[str]]:
    """Number of words, merged ranges of hit words and ids of the items found."""
    words = words_of(text)
    spans, found = [], set()
    for search in searches:
        for start, items in search.occurrences(words):
            spans.append((start, start + search.length))
            found |= items
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return len(words), merged, sorted(found)


def find_contamination(documents: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", window: int = 10,
                       items_at_once: int = 20_000) -> DataFrame:
    """``id_column``, ``n_words``, ``spans`` (hit word ranges) and ``item_ids`` for every row of ``documents``.

    The items go to the tasks in blocks of ``items_at_once``, each read against all documents, so tasks
    hold one block's tables at a time.  All items pass through Spark's driver and must fit there.  Null texts have no words.  Repeated items count once; items without an id mark words
    but aren't listed.  Repeated document rows each keep their row.
    """
    items = benchmark.select(F.col(item_id).cast("string"), F.col(item_text))
    docs = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    blocks = _item_blocks(items, items_at_once)
    found = docs.select("id", _search(blocks[0], window)("text").alias("found")) if len(blocks) == 1 else _merged(docs, blocks, window)
    return found.select(F.col("id").alias(id_column), "found.n_words", "found.spans", "found.item_ids")


def _item_blocks(items: DataFrame, at_once: int) -> list[list[tuple[str | None, str | None]]]:
    """The items in lists of at most ``at_once``, streamed through the driver one partition at a time."""
    blocks: list[list[tuple[str | None, str | None]]] = [[]]
    for row in items.toLocalIterator():
        if len(blocks[-1]) >= at_once:
            blocks.append([])
        blocks[-1].append((row[0], row[1]))
    return blocks


def _search(items: list[tuple[str | None, str | None]], window: int):
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    result = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("item_ids", pa.list_(pa.string()))])

    @F.arrow_udf("struct<n_words: long, spans: array<struct<start: int, end: int>>, item_ids: array<string>>")
    def searched(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        searches = window_searches(items, window)
        for column in columns:
            rows = (search_text(value.as_py(), searches) for value in column)
            yield pa.array([{"n_words": n, "spans": [{"start": a, "end": b} for a, b in spans], "item_ids": ids}
                            for n, spans, ids in rows], result)

    return searched


def _merged(docs: DataFrame, blocks: list[list[tuple[str | None, str | None]]], window: int) -> DataFrame:
    """Search block after block, adding each one's spans and items to the row."""
    found = docs.withColumn("found", _search(blocks[0], window)("text"))
    for block in blocks[1:]:
        more = found.withColumn("more", _search(block, window)("text"))
        spans = F.array_sort(F.concat("found.spans", "more.spans"))
        empty = F.array().cast("array<struct<start: int, end: int>>")
        joined = F.aggregate(spans, empty, lambda done, s: F.when(
            (F.size(done) > 0) & (s["start"] <= F.element_at(done, -1)["end"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end"))))
        ).otherwise(F.concat(done, F.array(s))))
        found = more.select("id", "text", F.struct(
            F.col("found.n_words").alias("n_words"), joined.alias("spans"),
            F.array_sort(F.array_union("found.item_ids", "more.item_ids")).alias("item_ids")).alias("found"))
    return found.select("id", "found")


def hit_words(spans: Column) -> Column:
    """Number of words in merged ranges."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text", window: int = 10,
                      items_at_once: int = 20_000) -> DataFrame:
    """The rows of ``documents`` whose text holds no passage of a benchmark item."""
    for block in _item_blocks(benchmark.select(F.col("item_id").cast("string"), "text"), items_at_once):
        documents = documents.filter(F.size(_search(block, window)(F.col(text))["spans"]) == 0)
    return documents
