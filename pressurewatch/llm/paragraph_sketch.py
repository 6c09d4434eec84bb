"""Fingerprints of documents that can be subtracted: invertible Bloom lookup sketches.

A text is cut into short passages, and each passage's digest is added to one cell in each of three rows
of cells: a count and the digests' exclusive-or.  A fingerprint holds the cells in use.  Subtracting two fingerprints
cancels all passages that their texts share.  Peeling then reads the others back: a cell that holds a
single digest gives it away, and taking it out of its other cells may leave single digests there.

Rows have so many cells that the passages of any two texts can be read back, however much their lengths differ; only
cells in use take space.  Fingerprints and their differences are columns of the row that holds the texts, so nothing
has to be grouped or joined for them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS = 3
#: Cells of a row, a power of two: more than the longest possible text has passages.
SIZE = 2**26
#: Up to eight words, or as much of a sentence or line as there is, with all that follows up to the next word.
PASSAGE = r"(?:[^\s.!?]{1,24}[^\S\n]*){1,8}[.!?\s]*|[.!?\s]+"
#: Bits of a digest that confirm the others.
CHECK_BITS = 16

FINGERPRINT = "struct<passages: int, cells: array<struct<cell: int, n: bigint, digest: bigint>>>"


def passages(text: Column) -> Column:
    """The distinct passages of a text; none for null and empty texts."""
    return F.array_distinct(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PASSAGE), F.lit(0)))


def _check(digest: Column) -> Column:
    return F.xxhash64(F.shiftrightunsigned(digest, CHECK_BITS)).bitwiseAND(2**CHECK_BITS - 1)


def _digest(passage: Column) -> Column:
    high = F.xxhash64(passage).bitwiseAND(-(2**CHECK_BITS))
    return high.bitwiseOR(_check(high))


def _place(digest: Column, row: Column) -> Column:
    """The digest's cell in a row.  Cells of the rows take turns."""
    return (F.xxhash64(digest, row).bitwiseAND(SIZE - 1) * ROWS + row).cast("int")


def _cell(place: Column, n: Column, digest: Column) -> Column:
    return F.struct(place.alias("cell"), n.cast("bigint").alias("n"), digest.alias("digest"))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, in which the value is computed once, however often it appears."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _summed(cells: Column) -> Column:
    """One entry a cell, in order of the cells.  Sorting brings a cell's entries together, so each is looked at once."""

    def total(entries: Column, start: Column, end: Column) -> Column:
        more = lambda t, e: _cell(t["cell"], t["n"] + e["n"], t["digest"].bitwiseXOR(e["digest"]))
        return F.aggregate(F.sequence(start + 1, end), F.get(entries, start), lambda t, i: more(t, F.get(entries, i)))

    def merged(entries: Column, starts: Column) -> Column:
        last = lambda i: F.coalesce(F.get(starts, i + 1), F.size(entries)) - 1
        one = lambda start, i: F.when(last(i) == start, F.get(entries, start)).otherwise(total(entries, start, last(i)))
        return F.when(F.size(starts) == F.size(entries), entries).otherwise(F.transform(starts, one))

    def in_order(entries: Column) -> Column:
        first = lambda i: (i == 0) | (F.get(entries, i - 1)["cell"] != F.get(entries, i)["cell"])
        return _with(F.filter(F.sequence(F.lit(0), F.size(entries) - 1), first), lambda starts: merged(entries, starts))

    return F.when(F.size(cells) < 2, cells).otherwise(_with(F.sort_array(cells), in_order))


def fingerprint(text: Column) -> Column:
    """The number of passages and the cells in use.  Texts with the same passages have equal fingerprints."""
    placed = lambda digest: F.array(*[_cell(_place(digest, F.lit(r)), F.lit(1), digest) for r in range(ROWS)])
    sketch = lambda digests: F.struct(F.size(digests).alias("passages"), _with(F.flatten(F.transform(digests, placed)), _summed).alias("cells"))
    return _with(F.transform(passages(text), _digest), sketch)


def fingerprints(texts: DataFrame, keys: Sequence[str], text: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint`` of each row."""
    return texts.select(*keys, fingerprint(F.col(text)).alias("fingerprint"))


def _confirmed(digest: Column) -> Column:
    return _check(digest) == digest.bitwiseAND(2**CHECK_BITS - 1)


def _belongs(c: Column) -> Column:
    """Whether the cell may hold one digest only: one is counted, and its place is here."""
    return (F.abs(c["n"]) == 1) & (c["cell"] == _place(c["digest"], F.pmod(c["cell"], F.lit(ROWS))))


def _in_use(cells: Column) -> Column:
    return F.filter(cells, lambda c: (c["n"] != 0) | (c["digest"] != 0))


def _turn(cells: Column, row: Column) -> Column:
    """Takes the single digests of a row out of the other rows.  Cell -1 counts what has been found."""

    def moved(c: Column) -> Column:
        others = [F.pmod(row + k, F.lit(ROWS)) for k in range(1, ROWS)]
        taken = [_cell(_place(c["digest"], other), -c["n"], c["digest"]) for other in others]
        single = (c["cell"] >= 0) & (F.pmod(c["cell"], F.lit(ROWS)) == row) & _belongs(c) & _confirmed(c["digest"])
        return F.when(single, F.array(*taken, _cell(F.lit(-1), F.lit(1), F.lit(0).cast("bigint")))).otherwise(F.array(c))

    return _in_use(_with(F.flatten(F.transform(cells, moved)), _summed))


def _apart(cells: Column, digests: Column) -> Column:
    """Whether no two of the distinct ``digests`` in these cells share a cell, so that each is alone in all of its own."""
    return (F.size(cells) == ROWS * F.size(digests)) & F.forall(digests, _confirmed) & F.forall(cells, _belongs)


def _peeled(cells: Column) -> Column:
    """Peels until no cell holds a single digest.  Digests that share no cells all come out at once."""
    is_left = lambda c: F.get(c, F.size(c) - 1)["cell"] >= 0
    # ROWS turns that find something empty a cell, so there can't be more of them than cells.
    turns = lambda left, count: F.aggregate(F.sequence(F.lit(0), count - 1), left, lambda c, i: F.when(is_left(c), _turn(c, F.pmod(i, F.lit(ROWS)))).otherwise(c))
    one_by_one = _with(turns(cells, F.lit(ROWS)), lambda left: F.when(is_left(left), turns(left, ROWS * F.size(left))).otherwise(left))
    return _with(F.array_distinct(F.transform(cells, lambda c: c["digest"])), lambda digests: F.when(
        _apart(cells, digests), F.array(_cell(F.lit(-1), F.size(digests), F.lit(0).cast("bigint")))).otherwise(one_by_one))


def difference(a: Column, b: Column) -> Column:
    """``differing`` and ``exact`` for two fingerprints.

    ``differing`` is the number of passages that only one text has.  It is ``exact`` unless some passages share all their
    cells, which is next to impossible; these are not counted then.
    """
    negative = F.transform(b["cells"], lambda c: _cell(c["cell"], -c["n"], c["digest"]))
    found = lambda cells: F.aggregate(cells, F.lit(0).cast("bigint"), lambda n, c: n + F.when(c["cell"] < 0, c["n"]).otherwise(0))
    unequal = _in_use(_with(F.concat(a["cells"], negative), _summed))
    return _with(_with(unequal, _peeled), lambda left: F.struct(
        found(left).alias("differing"), (~F.exists(left, lambda c: c["cell"] >= 0)).alias("exact")))


def differences(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys``, ``differing`` and ``exact`` for each pair of fingerprints ``a`` and ``b``; pairs without difference are left out."""
    unequal = pairs.filter(F.col("a.cells") != F.col("b.cells"))
    return unequal.select(*keys, F.inline(F.array(difference(F.col("a"), F.col("b")))))


def likeness(passages: Column, others: Column, differing: Column) -> Column:
    """Share of the passages of two texts that both have, from 0 to 1; 1 for equal fingerprints, empty ones included.

    ``passages`` and ``others`` are the numbers of passages in the fingerprints; null ``differing`` counts as none.
    """
    both = passages + others
    return F.when(both == 0, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), 1 - F.coalesce(differing, F.lit(0)) / both))
