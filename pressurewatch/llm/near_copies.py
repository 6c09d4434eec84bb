"""Groups of near copies, found with one hash per shingle.

A text is the set of its word shingles.  All hashes of a set are dealt over bins and the least of each bin
is kept (one-permutation hashing); an empty bin borrows from a filled one that a random order of its own
names first (optimal densification), so short texts work like long ones.  A few bins make a band,
and sets with an equal band share a bucket.

A bucket gives a star: its first set is compared with each other one, so there are never more candidate
pairs than bucket entries.  A star can miss a link between two of its outer sets.  Buckets whose sets are not
connected by then are searched for such links in a second step, which is exact and leaves out all that is
connected already.  Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressurewatch.llm.components import connected_components
from pressurewatch.llm.shared import runs, staged

BANDS = 20
#: Bins of a band.  Sets at a similarity of 0.8 share none of the bands in 3 cases of 100,000.
BAND_BINS = 4
#: Keys over which the comparisons of one star are spread.
SPREAD = 16
#: Sets compared with each other in one task; a larger bucket is split into pairs of blocks.
BLOCK = 512

_BINS = BANDS * BAND_BINS
_EDGES = (np.arange(_BINS, dtype=object) * 2**64 // _BINS).astype(np.uint64)
_LENDERS = np.random.default_rng(12).permuted(np.tile(np.arange(_BINS), (_BINS, 1)), axis=1)
_FACTORS = np.random.default_rng(13).integers(1, 2**63, (BANDS, BAND_BINS), np.uint64) | np.uint64(1)

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_PLACES = np.random.default_rng(14).integers(1, 2**63, 256, np.uint64) | np.uint64(1)

NODE = "struct<id: long, mark: long>"


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word between ASCII white space; A-Z count as lower case."""
    codes = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)  # bytes know ASCII letters only
    inside = ~_SPACE[codes]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    if not len(edges):
        return np.zeros(0, np.uint64)
    lengths = edges[1::2] - edges[::2]
    begins = np.cumsum(lengths) - lengths
    place = np.arange(begins[-1] + lengths[-1], dtype=np.int32) - np.repeat(begins.astype(np.int32), lengths)
    mixed = np.add.reduceat((codes[inside] + np.uint64(1)) * _PLACES[place & 255], begins)
    return mixed ^ (mixed >> np.uint64(31))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``size`` words; a shorter text is one shingle."""
    words = word_hashes(text)
    size = min(size, len(words))
    if not size:
        return words
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        mixed = (mixed ^ words[i: len(words) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed.sort()
    return mixed[np.append(True, mixed[1:] != mixed[:-1])]


def bands(hashes: np.ndarray) -> np.ndarray:
    """A key for each band of a non-empty set.  Bins are ranges of hash values, so sorted hashes need no pass."""
    first = np.searchsorted(hashes, _EDGES)
    filled = first < np.append(first[1:], len(hashes))
    lender = np.where(filled, np.arange(_BINS), _LENDERS[np.arange(_BINS), filled[_LENDERS].argmax(axis=1)])
    least = hashes[first[lender]].reshape(BANDS, BAND_BINS)
    mixed = ((least ^ (least >> np.uint64(29))) * _FACTORS).sum(axis=1)
    return (mixed ^ (mixed >> np.uint64(31))).view(np.int64)


def similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two sets share at least ``percent`` of their union, in whole numbers."""
    small, large = sorted((len(one), len(other)))
    if 100 * small < percent * large:
        return False
    both = np.concatenate([one, other])
    both.sort(kind="stable")
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (small + large - common)


def _digest(hashes: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(hashes.tobytes())


def _mark(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "little", signed=True)


def _signed(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for value in batch.column("text"):
                hashes = shingles(value.as_py(), size)
                digest = _digest(hashes)
                sets.append((len(hashes), digest, _mark(digest), bands(hashes)) if len(hashes) else (0, None, None, None))
            columns = [pa.array([s[i] for s in sets], kind) for i, kind in enumerate((pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.int64())))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n", "digest", "mark", "bands"])

    return sign


def _star_links(size: int, percent: int):
    """Compares the sets of each star with its hub, which comes first; only the hub's set is held."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        star, hub = None, None
        for batch in batches:
            found = []
            for row, node, text in zip(batch.select(["hub", "part", "outer"]).to_pylist(), batch.column("node").to_pylist(), batch.column("text")):
                hashes = shingles(text.as_py(), size)
                if _mark(_digest(hashes)) != node["mark"]:
                    continue  # another text of the same id
                if not row["outer"]:
                    star, hub = (row["hub"], row["part"]), hashes
                elif star == (row["hub"], row["part"]) and similar(hub, hashes, percent):
                    found.append((row["hub"], node))
            kind = batch.schema.field("node").type
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], kind), pa.array([f[1] for f in found], kind)], ["a", "b"])

    return compare


def _open_pairs(bucket: pa.Table, percent: int) -> np.ndarray:
    """Matrix of the pairs (row before column) of a bucket that may hold a link not seen so far.

    Left out are pairs that are connected, differ too much in size, met in an earlier band, or
    have been compared as part of the bucket's star.
    """
    keys = np.array(bucket.column("bands").to_pylist(), np.int64).reshape(-1, BANDS)
    sizes, group = bucket.column("n").to_numpy(), np.unique(bucket.column("group").to_numpy(), return_inverse=True)[1]
    part, hub = bucket.column("part").to_numpy(), bucket.column("is_hub").to_numpy()
    pairs = np.triu(group[:, None] != group[None, :], 1) & ~(hub[:, None] | hub[None, :])
    pairs &= 100 * np.minimum(sizes[:, None], sizes[None, :]) >= percent * np.maximum(sizes[:, None], sizes[None, :])
    if bucket.column("across")[0].as_py():
        pairs &= part[:, None] != part[None, :]
    for earlier in range(bucket.column("band")[0].as_py()):
        pairs &= keys[:, earlier, None] != keys[None, :, earlier]
    return pairs


def _open_members(percent: int):
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in runs(batches, "bucket"):
            pairs = _open_pairs(bucket, percent)
            yield from bucket.filter(pa.array(pairs.any(axis=0) | pairs.any(axis=1))).combine_chunks().to_batches()

    return choose


def _remaining_links(size: int, percent: int):
    """Links between sets of a bucket that are not connected yet; what a link connects is not compared again."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in runs(batches, "bucket"):
            sets, rows = [], []
            for row, (mark, text) in enumerate(zip(bucket.column("mark").to_pylist(), bucket.column("text"))):
                hashes = shingles(text.as_py(), size)
                if _mark(_digest(hashes)) == mark:
                    sets.append(hashes)
                    rows.append(row)
            bucket = bucket.take(rows)
            pairs = _open_pairs(bucket, percent)
            group = np.unique(bucket.column("group").to_numpy(), return_inverse=True)[1]
            links = []
            for a in range(len(sets)):
                for b in np.flatnonzero(pairs[a]).tolist():
                    if group[a] != group[b] and similar(sets[a], sets[b], percent):
                        links.append((a, b))
                        group[group == group[b]] = group[a]
            node = pa.StructArray.from_arrays([bucket.column(c).combine_chunks() for c in ("id", "mark")], ["id", "mark"])
            ends = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([node.take(pa.array(ends[:, 0])), node.take(pa.array(ends[:, 1]))], ["a", "b"])

    return compare


def near_copies(documents: DataFrame, *, id_column: str = "doc_id", text: str = "text", words: int = 4, percent: int = 80) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Words lie between ASCII white space; A-Z count as lower case.  Two documents are linked if they share at
    least ``percent`` of all their shingles of ``words`` words, and ``component_id`` is the least id that links
    lead to, the own one included.  A text with fewer words is one shingle.  Texts without words, null ones
    included, have no shingles and no links.  Repeated rows stay; rows that share an id but not their text each
    get the result of their own text.  Rows without an id are linked with nothing and have a null component.
    Ids must be whole numbers.  Other columns are ignored.
    """
    own = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    signed = staged(own.mapInArrow(_signed(words), "id long, n long, digest binary, mark long, bands array<long>"), "signatures")
    known = signed.filter("id IS NOT NULL AND digest IS NOT NULL")
    sets = staged(known.groupBy("digest").agg(F.min("id").alias("id"), F.first("mark").alias("mark"), F.first("n").alias("n"), F.first("bands").alias("bands")), "distinct-sets")
    entries = sets.select(F.struct("id", "mark").alias("node"), F.posexplode("bands").alias("band", "key")).select(F.xxhash64("band", "key").alias("bucket"), "band", "node")
    buckets = staged(entries.groupBy("bucket").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("size")).filter("size > 1"), "buckets")

    stars = staged(_star_candidates(entries, buckets), "stars")
    part = F.pmod(F.xxhash64("node"), F.lit(SPREAD)).alias("part")
    outer = stars.select("hub", part, F.lit(True).alias("outer"), "node")
    hubs = outer.select("hub", "part", F.lit(False).alias("outer"), F.col("hub").alias("node")).distinct()
    texts = own.filter("id IS NOT NULL")
    compared = outer.union(hubs).join(texts, F.col("node.id") == texts["id"]).select("hub", "part", "outer", "node", "text")
    links = staged(compared.repartition("hub", "part").sortWithinPartitions("hub", "part", "outer").mapInArrow(
        _star_links(words, percent), f"a {NODE}, b {NODE}"), "links")
    components = connected_components(links)
    more = _links_beyond_stars(sets, entries, buckets, components, texts, words, percent)
    if not more.isEmpty():
        components = connected_components(links.union(more))

    found = sets.select("digest", F.struct("id", "mark").alias("node")).join(components, "node", "left").select(
        "digest", F.coalesce("component.id", "node.id").alias("component_id"))
    documents_found = signed.select("id", "n", F.when(F.col("id").isNotNull(), F.col("digest")).alias("digest")).join(found, "digest", "left")
    return documents_found.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def _star_candidates(entries: DataFrame, buckets: DataFrame) -> DataFrame:
    """Each set with the hubs of its buckets, every pair once."""
    return entries.join(buckets, "bucket").filter("node <> hub").select("hub", "node").distinct()


def _links_beyond_stars(sets: DataFrame, entries: DataFrame, buckets: DataFrame, components: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links in buckets of three or more sets that the stars have not connected."""
    larger = entries.join(buckets.filter("size > 2"), "bucket").join(components, "node", "left")
    larger = larger.withColumn("group", F.xxhash64(F.coalesce("component", "node")))
    split = larger.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low <> high").select("bucket")
    # A large bucket becomes pairs of blocks; each set goes to every pair that has its block.
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    members = larger.join(split, "bucket").select("bucket", "band", "node", "group", (F.col("node") == F.col("hub")).alias("is_hub"), blocks.alias("blocks"),
                                                  F.pmod(F.xxhash64("node"), blocks).cast("int").alias("part"))
    members = members.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    members = members.withColumn("across", F.col("part") != F.col("other")).withColumn(
        "bucket", F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")))
    columns = ["bucket", "band", "group", "is_hub", "part", "across", "id", "mark", "n", "bands"]
    signed = members.join(sets, (F.col("node.id") == sets["id"]) & (F.col("node.mark") == sets["mark"])).select(columns)
    schema = "bucket long, band int, group long, is_hub boolean, part int, across boolean, id long, mark long, n long, bands array<long>"
    chosen = staged(signed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_open_members(percent), schema), "open-buckets")
    return staged(chosen.join(texts, "id").select(*columns, "text").repartition("bucket").sortWithinPartitions("bucket", "id").mapInArrow(
        _remaining_links(words, percent), f"a {NODE}, b {NODE}"), "more-links")
