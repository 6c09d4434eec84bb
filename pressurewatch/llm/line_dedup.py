"""Removal of boilerplate lines by how common they are on their own site.

For every host, the pages that contain a line are divided by all pages of the host.
Lines above a ratio (menus, licence notes, footers) are dropped from that host's
texts; the same line on a host where it is rare stays.

Copies of a page are no sign of boilerplate, so pages with the same lines count once.  Where near copies
are joined later, each common line can be left on one page of its host, and the copies themselves whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys over which the pages of one host are spread; adaptive execution splits those that are still large.
SPREAD = 64
#: Words at either end of a line by which a changed copy of it is recognised.
END_WORDS = 3


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _ends(line: Column) -> list[Column]:
    return [F.xxhash64(F.substring_index(F.trim(line), " ", n), F.lit(n)) for n in (END_WORDS, -END_WORDS)]


def boilerplate_lines(pages: DataFrame, host: str = "source", text: str = "text", ratio: float = 0.1,
                      min_pages: int = 5, id_column: str | None = None) -> DataFrame:
    """Per host, the lines on more than ``ratio`` of its pages and on ``min_pages`` at least.

    ``lines`` holds their hashes, ``firsts`` the least id of a page with each of them (null without
    ``id_column``) and ``ends`` hashes of their first and last words.  Pages with the same lines count as
    one, and a page counts once for a line, however often it repeats it.  At most (lines per page / ratio)
    lines of a host can pass, so the result stays small for each host.  Counts are summed before
    the shuffle, so neither a large host nor a very common line gathers its rows in one task.
    """
    keys = F.transform(F.filter(F.split(F.col(text), "\n"), lambda line: F.trim(line) != ""),
                       lambda line: F.struct(_key(line).alias("line"), F.array(*_ends(line)).alias("ends")))
    own = pages.filter(F.col(host).isNotNull()).select(
        F.col(host).alias("host"), keys.alias("lines"), (F.col(id_column) if id_column else F.lit(None).cast("long")).alias("id"))
    own = own.groupBy("host", "lines").agg(F.min("id").alias("id"))
    totals = own.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    lines = own.select("host", "id", F.explode(F.array_distinct("lines")).alias("found"))
    counts = lines.groupBy("host", "found.line").agg(
        F.count(F.lit(1)).alias("with_line"), F.min("id").alias("first"), F.min("found.ends").alias("ends"))
    common = counts.filter(F.col("with_line") >= min_pages).join(totals, "host").filter(F.col("with_line") > ratio * F.col("pages"))
    found = common.groupBy("host").agg(F.collect_list(F.struct("line", "first", "ends")).alias("found"))
    return found.select("host", F.col("found.line").alias("lines"), F.col("found.first").alias("firsts"), F.flatten("found.ends").alias("ends"))


def _characters(lines: Column) -> Column:
    return F.length(F.array_join(lines, ""))


def drop_boilerplate(pages: DataFrame, host: str = "source", text: str = "text", ratio: float = 0.1,
                     min_pages: int = 5, dropped: str | None = None, leave_one: str | None = None) -> DataFrame:
    """``pages`` with boilerplate lines removed from ``text``; all other columns and rows unchanged.

    Other lines keep their order and their spaces.  Blank lines are never dropped, and a page of
    nothing but boilerplate ends up without words.  Null texts stay null, and rows without a host stay
    as they are.  ``dropped`` names an added column with the number of lines removed.

    ``leave_one`` names an id column and keeps every text somewhere: a line stays on the page of least id
    that has it (on all its pages if none has an id).  Pages that hold only boilerplate, or besides it mostly
    lines that begin or end like boilerplate, are copies of each other and stay whole, so that a later
    search for near-duplicates can choose one of them.
    """
    # Every host's lines are copied to SPREAD keys, so the pages of a large host are joined by many tasks.
    found = boilerplate_lines(pages, host, text, ratio, min_pages, leave_one).select(
        *[F.col(c).alias(f"__boilerplate_{c}") for c in ("host", "lines", "firsts", "ends")],
        F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("__boilerplate_part"))
    part = F.pmod(F.xxhash64(*[pages[c] for c, kind in pages.dtypes if "map<" not in kind]), F.lit(SPREAD))
    joined = pages.join(found, (pages[host] == found["__boilerplate_host"]) & (part == found["__boilerplate_part"]), "left")
    common, firsts, ends = (F.col(f"__boilerplate_{c}") for c in ("lines", "firsts", "ends"))
    given = F.split(F.col(text), "\n")
    kept = F.filter(given, lambda line: (F.trim(line) == "") | ~F.array_contains(common, _key(line)))
    changed = common.isNotNull() & F.col(text).isNotNull()
    if leave_one:
        variants = F.filter(kept, lambda line: (F.trim(line) != "") & (F.array_contains(ends, _ends(line)[0]) | F.array_contains(ends, _ends(line)[1])))
        changed &= 2 * _characters(variants) < _characters(F.filter(kept, lambda line: F.trim(line) != ""))
        place = lambda line: F.array_position(common, _key(line)).cast("int")
        kept = F.filter(given, lambda line: (F.trim(line) == "") | (place(line) == 0) | F.get(firsts, place(line) - 1).eqNullSafe(F.col(leave_one)))
    columns = [F.when(changed, F.array_join(kept, "\n")).otherwise(F.col(text)).alias(text) if c == text else F.col(f"`{c}`") for c in pages.columns]
    if dropped:
        columns.append(F.when(changed, F.size(given) - F.size(kept)).otherwise(0).alias(dropped))
    return joined.select(*columns)
