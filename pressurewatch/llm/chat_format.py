"""Training examples from conversations, one for every assistant reply.

Each reply becomes an example of its own: all turns before it are context and only the
reply itself is trained on.  A turn is written as

    <|turn|>role NEWLINE text<|end|> NEWLINE

A ``<|`` inside a text gets a backslash (``<\\|``), and one that already has
backslashes gets one more, so no text can imitate a mark and every text can be read
back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from urllib.parse import quote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>\n"
_MARK = re.compile(r"<(\\*)\|")
#: Characters of examples handed on at once.
BATCH_CHARS = 4_000_000

EXAMPLES = "conversation long, reply long, text string, loss_start long, loss_end long, whole boolean"


def escape(text: str) -> str:
    return _MARK.sub(r"<\1\\|", text)


def unescape(text: Column) -> Column:
    """The original of an escaped text."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def prefix_examples(turns: Sequence[tuple[str, str]], trained: frozenset[str]) -> Iterator[tuple[int, str, int, int, bool]]:
    """(turn number, text, start and end of the trained part, holds every turn) for each reply.

    Turns after the last reply belong to no example; if there are any, a last row with nothing
    to train on holds the whole conversation, so that none is lost.
    """
    context = ""
    for number, (role, text) in enumerate(turns):
        head, body = f"{TURN}{quote_plus(role)}\n", escape(text)
        begin = len(context) + len(head)
        context = f"{context}{head}{body}{END}"
        last = number == len(turns) - 1
        if role in trained:
            yield number, context, begin, begin + len(body), last
        elif last:
            yield number, context, 0, 0, True


def expand_replies(turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text", trained_roles: Sequence[str] = ("assistant",)) -> DataFrame:
    """One row per reply: conversation, reply (turn position), text, trained range, ``whole``.

    Ranges count characters of ``text``.  Turns go by their number; equal numbers by role, then
    text, and repeated rows stay.  Null roles and texts count as empty, null turn numbers come
    first, and rows without a conversation are left out, as they belong to none.  Conversations
    stream through a sorted partition: a task holds one example and the turns of a conversation
    before it, never a group of conversations.
    """
    trained = frozenset(trained_roles)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0

        def batch() -> pa.RecordBatch:
            names = ["conversation", "reply", "text", "loss_start", "loss_end", "whole"]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_()]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

        for key, spoken in _conversations(batches):
            for example in prefix_examples(spoken, trained):
                rows.append((key, *example))
                size += len(example[1])
                if size > BATCH_CHARS:
                    yield batch()
                    rows, size = [], 0
        if rows:
            yield batch()

    own = turns.select(F.col(conversation).cast("long").alias("conversation"), F.col(turn).alias("turn"),
                       F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    ordered = own.filter("conversation IS NOT NULL").repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")
    return ordered.mapInArrow(expand, EXAMPLES)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple[str, str]]]]:
    current, spoken = None, []
    for batch in batches:
        for key, role, text in zip(*(batch.column(c).to_pylist() for c in ("conversation", "role", "text"))):
            if key != current:
                if spoken:
                    yield current, spoken
                current, spoken = key, []
            spoken.append((role, text))
    if spoken:
        yield current, spoken


def read_turns(text: Column) -> Column:
    """The turns (role, text) written in an example's text."""
    parts = F.filter(F.split(text, r"<\|turn\|>"), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        F.url_decode(F.substring_index(part, "\n", 1)).alias("role"),
        unescape(F.regexp_extract(part, r"(?s)^[^\n]*\n(.*)<\|end\|>\n$", 1)).alias("text")))


def read_trained(text: Column, start: Column, end: Column) -> Column:
    """The reply that an example trains on."""
    return unescape(F.substring(text, (start + 1).cast("int"), (end - start).cast("int")))


def read_back(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say, decoded again, as digests for comparison.

    ``n_turns`` and ``turns_sha256`` come from the example that holds the whole conversation (role,
    newline, text and newline of every turn); ``loss_chars`` and ``loss_sha256`` from the trained
    parts of all its examples in order.  Only trained parts and digests are shuffled.
    """
    turns = read_turns(F.col("text"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = examples.select("conversation", "reply", F.length("text").cast("long").alias("chars"),
                            F.when(F.col("whole"), turns).alias("turns"),
                            read_trained(F.col("text"), F.col("loss_start"), F.col("loss_end")).alias("trained"))
    parts = parts.select("conversation", "reply", "chars", "trained", F.size("turns").alias("n"),
                         F.when(F.col("turns").isNotNull(), F.sha2(spoken, 256)).alias("sha"))
    grouped = parts.groupBy("conversation").agg(
        F.max("n").cast("long").alias("n_turns"), F.max("sha").alias("turns_sha256"), F.sum("chars").alias("formatted_chars"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("reply", "trained"))), lambda r: r["trained"]), "").alias("trained"))
    return grouped.select("conversation", "n_turns", "turns_sha256", F.length("trained").cast("long").alias("loss_chars"),
                          F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")
