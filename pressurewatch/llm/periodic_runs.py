"""Passages of a text that repeat themselves: a few words said over and over.

A run is a longest stretch of words in which every word equals the one a period
earlier.  Runs are found with a dictionary of basic factors: all stretches of 1, 2, 4, ...
words get a name, equal stretches the same one, each from the names of its two halves.
Next occurrences of a stretch that start no further apart than its length lie within
twice that length, so they form arithmetic progressions, whose step is a period.  Progressions
at neighbouring positions extend each other to the whole run.

Each period belongs to one length of stretches, the least power of two that is not below
it, so no run is found twice.  Stretches that occur once can't be part of a repetition and
are left out of all greater lengths, which leaves little to do in ordinary prose.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text that are searched together; a longer text is searched alone.
BYTES_AT_ONCE = 4_000_000

RESULT = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def repeated_stretches(names: np.ndarray, times: int = 4, least: int = 6) -> np.ndarray:
    """Rows of start, length and period of all runs in ``names``, by start, then period.

    ``names`` holds a whole number per word.  A run has at least ``least`` words and
    ``times`` (4 or more) periods; its period is the smallest that it has.
    """
    if times < 4:
        raise ValueError("runs of fewer than four periods can't be told from their factors alone")
    found = [np.zeros((0, 3), np.int64)]
    size, at, names = 1, np.arange(len(names)), names.astype(np.int64)
    while len(at):
        order = np.argsort(names, kind="stable")
        at, names = at[order], names[order]
        again = names[1:] == names[:-1]
        gaps = np.diff(at)
        close = again & (2 * gaps > size) & (gaps <= size)
        found.append(_progressions(at[:-1][close], gaps[close], size, times, least))
        # Names of the next length, from those of both halves; a stretch that occurs once has none.
        repeated = np.append(again, False) | np.insert(again, 0, False)[: len(at)]
        ranks = np.cumsum(np.insert(~again, 0, True)[: len(at)])
        at, ranks = at[repeated], ranks[repeated]
        order = np.argsort(at)
        at, ranks = at[order], ranks[order]
        second = np.searchsorted(at, at + size)
        whole = second < len(at)
        whole[whole] = at[second[whole]] == at[whole] + size
        names = ranks[whole] * (int(ranks.max(initial=0)) + 1) + ranks[second[whole]]
        at, size = at[whole], 2 * size
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _progressions(starts: np.ndarray, periods: np.ndarray, size: int, times: int, least: int) -> np.ndarray:
    """Runs from stretches of ``size`` words at ``starts`` that occur again a period later."""
    if not len(starts):
        return np.zeros((0, 3), np.int64)
    order = np.argsort(starts)
    starts, periods = starts[order], periods[order]
    breaks = np.flatnonzero((np.diff(starts) != 1) | (np.diff(periods) != 0)) + 1
    first, last = np.insert(breaks, 0, 0), np.append(breaks, len(starts)) - 1
    period = periods[first]
    length = starts[last] - starts[first] + size + period
    kept = length >= np.maximum(least, times * period)
    return np.stack([starts[first], length, period], 1)[kept]


def _groups(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts as bytes, in lists of about BYTES_AT_ONCE."""
    group, held = [], 0
    for value in texts:
        text = (value.as_py() or "").encode("utf-8", "replace")
        if group and held + len(text) > BYTES_AT_ONCE:
            yield group
            group, held = [], 0
        group.append(text)
        held += len(text)
    if group:
        yield group


def _searched(texts: list[bytes], times: int, least: int) -> pa.StructArray:
    words = [text.split() for text in texts]  # bytes are split at ASCII white space only
    ends = np.cumsum([0, *map(len, words)])
    known: dict[bytes, int] = defaultdict(count().__next__)  # a word's number is given when it is first looked up
    names = np.fromiter(map(known.__getitem__, chain.from_iterable(words)), np.int64, int(ends[-1]))
    # Names differ between texts, so no run goes beyond its own text.
    runs = repeated_stretches(names + np.repeat(np.arange(len(words)) * len(known), np.diff(ends)), times, least)
    owner = np.searchsorted(ends, runs[:, 0], side="right") - 1
    change = np.zeros(len(names) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    collapsed = [b" ".join(own) for own in words]
    for i in np.unique(owner).tolist():
        collapsed[i] = b" ".join(compress(words[i], kept[ends[i]: ends[i + 1]].tolist()))
    offsets = np.searchsorted(owner, np.arange(len(words) + 1))
    fields = [pa.array(runs[:, 0] - ends[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(ends), pa.int64()),
         pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(_RUN))),
         pa.array(collapsed, pa.binary()).cast(pa.string())], ["n_words", "runs", "collapsed"])


def periodic_runs(text: Column, times: int = 4, least: int = 6) -> Column:
    """Struct of ``n_words``, ``runs`` and ``collapsed`` for a text of words between ASCII white space.

    ``runs`` has the start (word number from 0), length and period of every run of at least ``times``
    periods and ``least`` words, by start, then period.  ``collapsed`` is the text with only the first
    period of each run, its words joined by single spaces.  Null, empty and blank texts have no words,
    no runs and an empty collapsed text.  Words are compared exactly, case and punctuation included.
    """

    @F.arrow_udf(RESULT)
    def searched(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.concat_arrays([_searched(group, times, least) for group in _groups(column)] or [_searched([], times, least)])

    return searched(text)


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, compared exactly; the first of equal ones.  Null if there is none."""
    return F.aggregate(F.slice(runs, 2, F.greatest(F.size(runs), F.lit(1))), F.get(runs, 0), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
