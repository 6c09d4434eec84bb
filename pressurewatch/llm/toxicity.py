"""Toxicity scores from the most toxic passages of a text.

A word's score is its log-odds ratio between toxic and clean documents under a
Dirichlet prior that follows the words' overall frequencies, less a small cost
per word.  A document counts once for a word, however often it repeats it.  One linear scan over a text's word scores finds every maximal scoring
segment, that is every passage in which toxic words stand close together.  The
chance of finding such passages in clean text of the same length follows from
extreme-value statistics, and a logistic curve turns it into a probability.

Inflected forms share a stem, so a word without a score of its own takes that of
its longest scored prefix.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressurewatch.llm.shared import labelled_texts

WORD = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = range(4, 9)
#: Scores of words are remembered per Python worker, up to this many.
REMEMBERED_WORDS = 200_000

RESULT = "struct<score: double, passages: int, worst_start: int, worst_end: int>"


@dataclass(frozen=True)
class ToxicityModel:
    """``terms``: log-odds of toxic words and stems; ``cost``: what each word takes off a passage.

    ``decay`` and ``scale`` are the extreme-value parameters: a clean text of n words has
    about ``scale * n * exp(-decay * s)`` passages that score s or more.
    """

    terms: dict[str, float]
    cost: float
    decay: float
    scale: float
    slope: float
    offset: float


def maximal_segments(scores: Iterable[tuple[int, float]], cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) of a sequence of word scores.

    ``scores`` lists the words with a positive score by position; every other word
    scores ``-cost``.  Each segment keeps the running totals before and after it; a new
    one absorbs earlier segments while that raises the total, so the scan is linear.
    """
    # start, end, total before, total after, nearest earlier segment with a lower total before
    kept: list[tuple[int, int, float, float, int]] = []
    total, next_position = 0.0, 0
    for position, score in scores:
        total -= cost * (position - next_position)
        start, before = position, total
        total += score
        next_position = position + 1
        lower = len(kept) - 1
        while True:
            while lower >= 0 and kept[lower][2] >= before:
                lower = kept[lower][4]
            if lower < 0 or kept[lower][3] >= total:
                break
            start, _, before, _, further = kept[lower]
            del kept[lower:]
            lower = further
        kept.append((start, next_position, before, total, lower))
    return [(start, end, after - before) for start, end, before, after, _ in kept]


def _evidence(scores: list[float], words: int, model: ToxicityModel) -> float:
    """How unlikely passages with these scores are in clean text: -ln of the smallest chance over their ranks.

    By chance, the number of passages that score as much as the k-th follows a Poisson distribution;
    its tail from k on is bounded by the leading term.  Ranks at or below the mean are no evidence.
    """
    if not scores:
        return 0.0
    log_means = math.log(model.scale * max(words, 1)) - model.decay * np.sort(scores)[::-1]
    ranks = np.arange(1, len(scores) + 1)
    means = np.exp(np.minimum(log_means, 700))
    chances = means - ranks * log_means + np.cumsum(np.log(ranks))
    return float(min(700.0, np.max(chances, where=ranks > means, initial=0.0)))


class _Scorer:
    def __init__(self, model: ToxicityModel):
        self.model, self.seen = model, {}

    def word_score(self, word: str) -> float:
        score = self.model.terms.get(word, 0.0)
        for length in reversed(STEM_LENGTHS):
            if score:
                break
            if len(word) > length:
                score = self.model.terms.get(word[:length], 0.0)
        if len(self.seen) >= REMEMBERED_WORDS:
            self.seen.clear()
        self.seen[word] = score
        return score

    def segments(self, text: str | None) -> tuple[list[tuple[int, int, float]], int]:
        words = WORD.findall((text or "").lower())
        seen, fresh = self.seen, self.word_score
        hits = [(i, s - self.model.cost) for i, w in enumerate(words)
                if (s := seen[w] if w in seen else fresh(w))]
        return maximal_segments(hits, self.model.cost), len(words)


def _probability(evidence: float, model: ToxicityModel) -> float:
    return 1 / (1 + math.exp(-max(-60.0, min(60.0, model.slope * math.log1p(evidence) + model.offset))))


def _without_near_copies(sample: DataFrame) -> DataFrame:
    """One text of each group with the same least word-pair hash.

    Near copies mostly share it.  Their common words would otherwise look like the mark of a label.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for text in batch.column("text").to_pylist():
                words = WORD.findall(text.lower())
                keys.append(min((crc32(f"{a} {b}".encode()) for a, b in zip(words, words[1:])), default=0))
            yield batch.append_column("least_pair", pa.array(keys, pa.int64()))

    return sample.mapInArrow(keyed, "text string, label int, least_pair long").dropDuplicates(["least_pair"]).drop("least_pair")


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = (Counter(), Counter())
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            counts[label].update(set(WORD.findall(text.lower())))
        words = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), pa.array([counts[1][w] for w in words], pa.int64()),
             pa.array([counts[0][w] for w in words], pa.int64())], ["term", "toxic", "clean"])


def term_log_odds(counts: DataFrame, prior_share: float, min_odds: float, min_z: float, max_terms: int) -> list[tuple[str, float]]:
    """The toxic terms of ``counts`` (term, toxic, clean), most significant first.

    Log-odds ratios under an informative Dirichlet prior that is worth ``prior_share`` of all
    counted words and spread like them.  Kept are terms ``min_z`` standard deviations above zero
    and with at least ``min_odds``, so that a language with more toxic documents than others
    doesn't make its common words toxic.
    """
    totals = counts.filter("is_word").agg(F.sum("toxic"), F.sum("clean")).first()
    toxic, clean = (totals[0] or 0), (totals[1] or 0)
    if not toxic or not clean:
        return []
    prior, prior_words = prior_share * (F.col("toxic") + F.col("clean")), prior_share * (toxic + clean)
    odds = lambda n, total: F.log((n + prior) / (total + prior_words - n - prior))
    scored = counts.select(
        "term", (odds(F.col("toxic"), toxic) - odds(F.col("clean"), clean)).alias("odds"),
        (1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior)).alias("variance"))
    z = F.col("odds") / F.sqrt("variance")
    return [(r[0], r[1]) for r in scored.filter((z >= min_z) & (F.col("odds") >= min_odds)).orderBy(z.desc(), "term").limit(max_terms).select("term", "odds").collect()]


def fit_toxicity(documents: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", label: str = "toxic",
                 per_class: int = 6000, prior_share: float = 0.05, min_odds: float = 2.0, min_z: float = 3.0,
                 max_terms: int = 20_000, cost: float = 0.05) -> ToxicityModel:
    """Learn toxic words from a sample of at most 4 * ``per_class`` labelled documents.

    ``max_terms`` bounds the model, not the texts it scores.  Without toxic or without
    clean documents the model holds no terms and scores every text alike, near 0.
    """
    sample = _without_near_copies(labelled_texts(documents, labels, label, per_class, id_column))
    words = sample.mapInArrow(_word_counts, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    length = F.length("term")
    stems = F.transform(F.array(*[F.lit(n) for n in STEM_LENGTHS]), lambda n: F.when(length > n, F.substring(F.col("term"), F.lit(1), n)))
    terms = F.concat(F.array(F.struct(F.col("term").alias("term"), F.lit(True).alias("is_word"))),
                     F.transform(F.filter(stems, lambda s: s.isNotNull()), lambda s: F.struct(s.alias("term"), F.lit(False).alias("is_word"))))
    counted = words.select(F.explode(terms).alias("t"), "toxic", "clean").groupBy("t.term", "t.is_word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).filter("toxic + clean >= 3")
    # A stem is also a word when both forms occur; the more toxic of the two scores counts.
    odds: dict[str, float] = {}
    for term, value in term_log_odds(counted, prior_share, min_odds, min_z, max_terms):
        odds[term] = max(value, odds.get(term, 0.0))
    plain = ToxicityModel(odds, cost, 1.0, 1.0, 1.0, 0.0)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(plain)
        for batch in batches:
            found = [scorer.segments(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([n for _, n in found], pa.int64()),
                 pa.array([[s[2] for s in segments] for segments, _ in found], pa.list_(pa.float64()))],
                ["label", "words", "scores"])

    return _calibrated(plain, sample.mapInArrow(passages, "label int, words long, scores array<double>").collect())


def _calibrated(plain: ToxicityModel, sample: list) -> ToxicityModel:
    """Fit the extreme-value parameters on clean texts, then the logistic curve on both kinds."""
    clean = [r for r in sample if r.label == 0]
    scores = np.array(sorted(s for r in clean for s in r.scores))
    words = sum(r.words for r in clean) or 1
    floor = min(plain.terms.values(), default=1.0) - plain.cost
    # Exponential tail above the smallest possible passage score, with half a passage added.
    decay = (len(scores) + 1) / (np.sum(scores - floor) + 1.0) if len(scores) else 1.0
    decay = float(min(max(decay, 0.2), 3.0))
    scale = (len(scores) + 0.5) / words * math.exp(decay * floor)
    model = ToxicityModel(plain.terms, plain.cost, decay, scale, 1.0, -2.0)
    x = np.array([math.log1p(_evidence(r.scores, r.words, model)) for r in sample])
    y = np.array([float(r.label) for r in sample])
    if not len(y) or y.min() == y.max():
        return ToxicityModel(plain.terms, plain.cost, decay, scale, 1.0, -5.0)
    weights = np.full(len(y), 1 / len(y))
    design, beta = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):  # ridge-penalised Newton steps
        p = 1 / (1 + np.exp(-design @ beta))
        gradient = design.T @ (weights * (p - y)) + 1e-4 * beta
        hessian = (design * (weights * p * (1 - p))[:, None]).T @ design + 1e-4 * np.eye(2)
        beta -= np.linalg.solve(hessian, gradient)
    return ToxicityModel(plain.terms, plain.cost, decay, scale, float(beta[0]), float(beta[1]))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct of score (0 to 1), number of toxic passages and the word range of the worst one.

    Every word of the text is read.  Null, empty and wordless texts have no passage, a null
    range and the lowest score.
    """

    @F.arrow_udf(RESULT)
    def scored(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(model)
        for column in columns:
            out = []
            for value in column:
                segments, words = scorer.segments(value.as_py())
                worst = max(segments, key=lambda s: (s[2], -s[0]), default=(None, None, 0.0))
                out.append({"score": _probability(_evidence([s[2] for s in segments], words, model), model), "passages": len(segments),
                            "worst_start": worst[0], "worst_end": worst[1]})
            yield pa.array(out, pa.struct([("score", pa.float64()), ("passages", pa.int32()),
                                           ("worst_start", pa.int32()), ("worst_end", pa.int32())]))

    return scored(text)
