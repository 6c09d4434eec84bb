"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressurewatch.llm.shared import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its least node.

    In turns, each node hands its larger neighbours, then its smaller ones, over to the least of
    them.  The number of edges never grows, and long chains shorten by half, so the rounds grow
    with the logarithm of the longest path.  Each round is written to the shared folder.
    """
    now = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "edges")
    state = _digest(now)
    while state[0]:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        now = staged(smaller.filter("a <> b").distinct(), "edges")
        before, state = state, _digest(now)
        if state == before:
            break
    return now.select(F.explode(F.array("a", "b")).alias("node"), "b").groupBy("node").agg(F.min("b").alias("component"))


def _digest(edges: DataFrame) -> tuple[int, int]:
    """Number of edges and an order-free digest of them."""
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]
