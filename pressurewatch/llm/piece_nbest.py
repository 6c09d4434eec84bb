"""The best segmentations of a text into the pieces of a SentencePiece vocabulary.

All ways to cut a text into pieces form a lattice.  A forward Viterbi pass gives the
best score of reaching every position; a backward A* search uses these scores as an
exact estimate of what is left, so it meets complete segmentations in order of their
score and never opens a path in vain.

Pieces hold no space but at their start and no line break, so the lattice falls apart
at spaces and line breaks.  Each part is searched alone, and the parts' best lists are
merged into those of the text.
"""

from __future__ import annotations

import heapq
import math
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Stands for a U+2581 of the text itself; no valid text holds a lone surrogate.
LITERAL = "\ud800"
_ROLL, _TOP = np.uint64(0x9E3779B97F4A7C15), np.uint64(44)
_PARTS = re.compile(r"\n| *[^ \n]+| +")
#: Parts remembered per Python worker; more are forgotten, not left out.
REMEMBERED_PARTS = 250_000
#: Longer parts are searched one by one.
JOINT_LENGTH = 40
TEXTS_AT_ONCE = 500
_EDIT = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])
_OTHERS = pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(_EDIT))]))


def _rolled(piece: str) -> int:
    value = 0
    for character in piece:
        value = (value + ord(character)) * int(_ROLL) % 2**64
    return value


class Vocabulary:
    """Pieces of a ``.model`` file with their scores.

    A file of the BPE kind scores its pieces by merge rank, which is no probability.  They get
    the log-probability that Zipf's law gives their rank instead.  Characters without a piece
    are written as bytes, at the price of a very rare piece for each.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if model.is_byte(i)}
        if len(self.bytes) != 256:
            raise ValueError("the vocabulary needs a piece for every byte")
        values = {i: bytes([b]) for b, i in self.bytes.items()}
        #: What each piece stands for in the decoded text.
        self.written = [values.get(i, p.replace(SPACE, " ").encode()) for i, p in enumerate(self.pieces)]
        usable = [i for i in range(len(self.pieces)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = {i: model.get_score(i) for i in usable}
        ranked = min(scores.values()) < -1000  # merge ranks
        total = math.log(math.log(len(scores)) + 0.58)
        self.scores = {self.pieces[i]: ((i,), -math.log(2 + max(0.0, min(-s, len(scores)))) - total if ranked else s) for i, s in scores.items()}
        #: Length of the longest piece by its first two characters.
        self.reaches: dict[str, int] = {}
        for piece in self.scores:
            self.reaches[piece[:2]] = max(len(piece), self.reaches.get(piece[:2], 1))
        self.byte_score = min(s for _, s in self.scores.values()) - 1
        self.longest = max(map(len, self.scores))
        self.characters = {p for p in self.scores if len(p) == 1} - {SPACE} | {" "}
        hashed = sorted((_rolled(p), i[0], score) for p, (i, score) in self.scores.items())
        #: For looking up many substrings at once; the last entry only stops the search.
        self.hashes = np.array([h for h, _, _ in hashed] + [2**64 - 1], np.uint64)
        self.likely = np.zeros(1 << 20, bool)  # by the top 20 bits of a hash
        self.likely[self.hashes[:-1] >> _TOP] = True
        self.hash_ids = np.array([i for _, i, _ in hashed] + [0], np.int32)
        self.hash_scores = np.array([s for _, _, s in hashed] + [-np.inf])
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.scores):
            raise ValueError("pieces that reach over a space or line break aren't supported")

    def covers(self, part: str) -> bool:
        """Whether every character has a piece of its own."""
        return self.characters.issuperset(part)

    def edges(self, text: str, start: int) -> list[tuple[int, tuple[int, ...], float]]:
        """Pieces that begin at ``start``: (end, ids, score).  A literal U+2581 is always bytes."""
        get = self.scores.get
        longest = self.reaches.get(text[start: start + 2], 1)
        found = [(end, *known) for end in range(start + 1, min(len(text), start + longest) + 1) if (known := get(text[start:end]))]
        if not found or found[0][0] != start + 1:
            raw = text[start].encode("utf-8", "replace") if text[start] != LITERAL else SPACE.encode()
            found.append((start + 1, tuple(self.bytes[b] for b in raw), self.byte_score * len(raw)))
        return found


def viterbi(text: str, vocabulary: Vocabulary) -> tuple[tuple[int, ...], float, float]:
    """Ids and score of the best segmentation, and the score of the second best (-inf if there is none)."""
    size = len(text)
    best, second = [-math.inf] * (size + 1), [-math.inf] * (size + 1)
    back: list[tuple[int, tuple[int, ...]]] = [(0, ())] * (size + 1)
    best[0] = 0.0
    for start in range(size):
        here, next_best = best[start], second[start]
        for end, ids, score in vocabulary.edges(text, start):
            total = here + score
            if total > best[end]:
                second[end] = max(best[end], next_best + score)
                best[end], back[end] = total, (start, ids)
            elif total > second[end]:
                second[end] = total
    pieces, at = [], size
    while at:
        at, ids = back[at]
        pieces.append(ids)
    return tuple(i for ids in reversed(pieces) for i in ids), best[size], second[size]


def nbest(text: str, n: int, vocabulary: Vocabulary) -> list[tuple[float, tuple[int, ...]]]:
    """The ``n`` best (score, ids) of one part, best first; fewer if no more exist.

    Of equal scores, the segmentation that is found first comes first, the same on every run.
    """
    size = len(text)
    reach = [0.0] + [-math.inf] * size
    into: list[list[tuple[int, tuple[int, ...], float]]] = [[] for _ in range(size + 1)]
    for start in range(size):
        for end, ids, score in vocabulary.edges(text, start):
            into[end].append((start, ids, score))
            reach[end] = max(reach[end], reach[start] + score)
    # -(score so far + best possible rest), order of arrival, pieces from here to the end, position, score so far
    agenda: list[tuple[float, int, tuple, int, float]] = [(-reach[size], 0, (), size, 0.0)]
    pushed = 0
    found: list[tuple[float, tuple[int, ...]]] = []
    while agenda and len(found) < n:
        _, _, tail, at, score = heapq.heappop(agenda)
        if not at:
            ids = []
            while tail:
                piece, tail = tail
                ids.extend(piece)
            found.append((score, tuple(ids)))
            continue
        for start, ids, more in into[at]:
            pushed += 1
            heapq.heappush(agenda, (-(score + more + reach[start]), pushed, (ids, tail), start, score + more))
    return found


def viterbi_together(parts: list[str], vocabulary: Vocabulary) -> list[tuple[bytes, float, float]]:
    """``viterbi`` of many parts of one length whose characters all have pieces, as int32 bytes."""
    count, size = len(parts), len(parts[0])
    codes = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32).reshape(count, size).T.astype(np.uint64)
    best, second = np.full((size + 1, count), -np.inf), np.full((size + 1, count), -np.inf)
    piece, length = np.zeros((size + 1, count), np.int32), np.zeros((size + 1, count), np.int32)
    best[0] = 0
    for start in range(size):
        rolled = np.zeros(count, np.uint64)
        for end in range(start + 1, min(size, start + vocabulary.longest) + 1):
            rolled = (rolled + codes[end - 1]) * _ROLL
            hit = np.flatnonzero(vocabulary.likely[rolled >> _TOP])
            found = np.searchsorted(vocabulary.hashes, rolled[hit])
            known = vocabulary.hashes[found] == rolled[hit]
            hit, found = hit[known], found[known]
            score = vocabulary.hash_scores[found]
            total, held = best[start, hit] + score, best[end, hit]
            better = total > held
            second[end, hit] = np.where(better, np.maximum(held, second[start, hit] + score), np.maximum(second[end, hit], total))
            hit, found = hit[better], found[better]
            best[end, hit], piece[end, hit], length[end, hit] = total[better], vocabulary.hash_ids[found], end - start
    ids, used, at, rows = np.zeros((count, size), np.int32), np.zeros(count, np.int64), np.full(count, size), np.arange(count)
    while len(rows):
        used[rows] += 1
        ids[rows, size - used[rows]] = piece[at[rows], rows]
        at[rows] -= length[at[rows], rows]
        rows = rows[at[rows] > 0]
    raw, width = ids.tobytes(), 4 * size
    return [(raw[(row + 1) * width - 4 * n: (row + 1) * width], score, score - other)
            for row, (n, score, other) in enumerate(zip(used.tolist(), best[size].tolist(), second[size].tolist()))]


class Encoder:
    """Remembers the best segmentation of frequent parts for as long as its Python worker lives."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.seen: dict[str, tuple[bytes, float, float]] = {}
        self.lists = lru_cache(maxsize=20_000)(lambda part, n: nbest(_marked(part), n, vocabulary))

    def learn(self, parts: set[str]) -> None:
        """Best ids of new parts as bytes, their score, and what the second best choice loses against it."""
        alike: dict[int, list[str]] = defaultdict(list)
        for part in parts:
            if len(part) <= JOINT_LENGTH and self.vocabulary.covers(part):
                alike[len(part)].append(part)
            else:
                ids, score, second = viterbi(_marked(part), self.vocabulary)
                self.seen[part] = (array("i", ids).tobytes(), score, score - second)
        for group in alike.values():
            self.seen.update(zip(group, viterbi_together([p.replace(" ", SPACE) for p in group], self.vocabulary)))

    def encode(self, texts: list[str | None], n: int) -> list[tuple[float, bytes, list]]:
        """Score and ids of each text's best segmentation, then n - 1 others, best first.

        Each other one is given by its score and its edits: start, length and new ids of the
        ranges in which it differs from the best.
        """
        cut = [_PARTS.findall(" " + text) if text else [] for text in texts]
        parts = set().union(*cut)
        new = parts.difference(self.seen)
        if len(self.seen) + len(new) > REMEMBERED_PARTS:
            self.seen.clear()
            new = parts
        self.learn(new)
        return [self._merged(parts, n) for parts in cut]

    def _merged(self, parts: list[str], n: int) -> tuple[float, bytes, list[tuple[float, list[tuple[int, int, bytes]]]]]:
        if not parts:
            return 0.0, b"", []
        ids, scores, losses = zip(*map(self.seen.__getitem__, parts))
        total = math.fsum(scores)
        # Only the n - 1 parts that lose least by their second choice can differ among the best n.
        left, choices = list(losses), {}
        while len(choices) < n - 1 and (least := min(left)) < math.inf:
            i = left.index(least)
            left[i] = math.inf
            choices[i] = self.lists(parts[i], n)
        best: list[tuple[float, tuple[tuple[int, int], ...]]] = [(0.0, ())]
        for i, found in choices.items():
            best = heapq.nsmallest(n, ((lost + found[0][0] - score, (*chosen, (i, c)) if c else chosen)
                                       for lost, chosen in best for c, (score, _) in enumerate(found)))
        starts = {i: sum(map(len, ids[:i])) // 4 for i in {i for _, chosen in best for i, _ in chosen}}
        others = [(total - lost, [(starts[i], len(ids[i]) // 4, array("i", choices[i][c][1]).tobytes()) for i, c in sorted(chosen)])
                  for lost, chosen in best[1:]]
        return total, b"".join(ids), others


def _marked(part: str) -> str:
    return part.replace(SPACE, LITERAL).replace(" ", SPACE)


@lru_cache(maxsize=1)
def encoder(model_file: str) -> Encoder:
    return Encoder(Vocabulary(model_file))


def decode(ids: list[int] | np.ndarray, vocabulary: Vocabulary) -> str:
    """The text that was encoded; exact for every text."""
    return b"".join(map(vocabulary.written.__getitem__, np.asarray(ids).tolist())).decode("utf-8", "replace")[1:]


def _segmentations(found: list[tuple[float, bytes, list]], restored: list[bool]) -> pa.StructArray:
    """Results of ``Encoder.encode`` as an array of score, ids and others, and whether each decodes to its text."""
    ends = np.concatenate([[0], np.cumsum([len(ids) // 4 for _, ids, _ in found])])
    ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(f[1] for f in found), np.int32)))
    others = [[{"score": s, "edits": [{"start": a, "length": k, "ids": np.frombuffer(new, np.int32)} for a, k, new in edits]}
               for s, edits in more] for _, _, more in found]
    return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.float64()), ids, pa.array(others, _OTHERS), pa.array(restored, pa.bool_())],
                                      ["score", "ids", "others", "restored"])


def encode_nbest(text: Column, model_file: str, n: int = 4) -> Column:
    """Struct of score and ids of the best segmentation, up to n - 1 ``others``, and ``restored``.

    The others, best first, are given by score and edits: ``ids`` replace ``length`` ids from
    ``start`` (counted from 0) of the best one, which keeps results small for long texts.  Null and
    empty texts have one segmentation, without ids.  ``restored`` tells whether decoding the ids gives the text
    back.  They are decoded where they were made: another Python worker for it would need a vocabulary
    of its own.  ``model_file`` must be readable on every executor.
    """

    @F.arrow_udf("struct<score: double, ids: array<int>, others: array<struct<score: double, edits: "
                 "array<struct<start: int, length: int, ids: array<int>>>>>, restored: boolean>")
    def encoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = encoder(model_file)
        for column in columns:
            # Objects and results exist for a few texts at a time only; whole batches of them would stay with the worker.
            for i in range(0, max(1, len(column)), TEXTS_AT_ONCE):
                texts = column.slice(i, TEXTS_AT_ONCE).to_pylist()
                found = pieces.encode(texts, n)
                yield _segmentations(found, [decode(np.frombuffer(ids, np.int32), pieces.vocabulary) == (value or "") for value, (_, ids, _) in zip(texts, found)])
        # Python workers live on for tasks of other stages, which need the memory.
        pa.default_memory_pool().release_unused()

    return encoded(text)


def decode_pieces(ids: Column, model_file: str) -> Column:
    """The text of an array of piece ids; null for null."""

    @F.arrow_udf("string")
    def decoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = encoder(model_file).vocabulary
        for column in columns:
            for i in range(0, max(1, len(column)), TEXTS_AT_ONCE):
                yield pa.array([None if not value.is_valid else decode(value.values.to_numpy(), vocabulary) for value in column.slice(i, TEXTS_AT_ONCE)], pa.string())
        pa.default_memory_pool().release_unused()

    return decoded(ids)


def segment_documents(documents: DataFrame, model_file: str, *, id_column: str = "doc_id", text: str = "text", n: int = 4) -> DataFrame:
    """``id_column``, ``score``, ``ids`` and ``others`` of every document, as ``encode_nbest`` gives them, and ``restored``.

    ``restored`` tells whether decoding the ids gives the text back; null counts as empty text.
    """
    return documents.select(F.col(id_column), encode_nbest(F.col(text), model_file, n).alias("found")).select(id_column, "found.*")
