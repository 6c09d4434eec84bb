"""Language identification with a sparse linear model on character n-grams.

Texts become TF-IDF vectors of hashed n-grams of one to three characters.  A
multinomial logistic regression is trained on them with the
follow-the-regularised-leader rule under an elastic-net penalty, which leaves most
weights at exactly zero.  A temperature fitted on texts held back from training
calibrates its probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressurewatch.llm.shared import sample_per_class

UNDETERMINED = "und"
BUCKETS = 1 << 15
#: Characters hashed at once; bounds memory on very long texts.
SPAN = 1 << 18
_LETTER = re.compile(r"[^\W\d_]")


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: (BUCKETS, languages), already multiplied by the inverse document frequencies."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    temperature: float


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and counts of all hashed n-grams of the lower-cased text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(codes), SPAN):
        part = codes[start: start + SPAN + 2]  # n-grams may begin in this span and end after it
        own = min(SPAN, len(codes) - start)
        rolled = np.zeros(len(part), np.uint32)
        for n in (1, 2, 3):
            if len(part) < n:
                break
            rolled = rolled[: len(part) - n + 1] * np.uint32(0x9E3779B1) + part[n - 1:] + np.uint32(n)
            mixed = rolled[:own] * np.uint32(0x85EBCA6B)
            counts += np.bincount(mixed >> np.uint32(17), minlength=BUCKETS)
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets]


def _vector(buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = (1 + np.log(counts)) * idf[buckets]
    return values / (np.sqrt(values @ values) or 1.0)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_language_model(documents: DataFrame, *, text: str = "text", language: str = "lang", id_column: str = "doc_id",
                       per_language: int = 1200, passes: int = 3) -> LanguageModel:
    """Learn the languages named in ``language`` from at most 2 * ``per_language`` texts of each.

    Rows without a language or without a letter teach nothing.  The n-grams are counted on the
    executors; the driver gets at most BUCKETS counts a text.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(*ngram_counts(t), y) for t, y in zip(batch.column("text").to_pylist(), batch.column("language").to_pylist()) if _LETTER.search(t)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0].astype(np.int32).tobytes() for r in rows], pa.binary()),
                 pa.array([r[1].astype(np.int32).tobytes() for r in rows], pa.binary()),
                 pa.array([r[2] for r in rows], pa.string())], ["buckets", "counts", "language"])

    known = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"), F.col(language).alias("language"))
    sample = sample_per_class(known.filter(F.col("text").isNotNull()), "id", "language", per_language)
    rows = sample.select("text", "language").mapInArrow(counted, "buckets binary, counts binary, language string").collect()
    rows = sorted((r.language, bytes(r.buckets), bytes(r.counts)) for r in rows)
    return train(rows, passes)


def train(rows: list[tuple[str, bytes, bytes]], passes: int, *, rate: float = 0.5, smoothing: float = 1.0,
          lasso: float = 0.01, ridge: float = 0.01, seed: int = 11) -> LanguageModel:
    """Follow the regularised leader over the rows; every fifth one is kept for the temperature."""
    languages = sorted({language for language, _, _ in rows})
    vectors = [(np.frombuffer(b, np.int32), np.frombuffer(c, np.int32)) for _, b, c in rows]
    frequency = np.zeros(BUCKETS)
    for buckets, _ in vectors:
        frequency[buckets] += 1
    idf = np.log((1 + len(rows)) / (1 + frequency)) + 1
    k = len(languages)
    # One bucket more: it stands for the constant term.
    pull, energy = np.zeros((BUCKETS + 1, k)), np.zeros((BUCKETS + 1, k))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = pull[at]
        return np.where(np.abs(z) <= lasso, 0.0, -(z - np.sign(z) * lasso) / ((smoothing + np.sqrt(energy[at])) / rate + ridge))

    data = [(np.append(b, BUCKETS), np.append(_vector(b, c, idf), 1.0), languages.index(rows[i][0])) for i, (b, c) in enumerate(vectors)]
    held, used = data[::5], [d for i, d in enumerate(data) if i % 5] or data
    random = np.random.default_rng(seed)
    for _ in range(passes):
        for i in random.permutation(len(used)):
            at, x, label = used[i]
            w = weights(at)
            error = _softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error[None, :]
            grown = energy[at] + gradient * gradient
            pull[at] += gradient - (np.sqrt(grown) - np.sqrt(energy[at])) / rate * w
            energy[at] = grown
    final = weights(slice(None))
    logits, truth = np.array([x @ final[at] for at, x, _ in held]), np.array([y for _, _, y in held], int)
    temperature = 1.0
    if len(truth) and k > 1:
        loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
        temperature = float(min(np.geomspace(0.1, 5, 60), key=loss))
    return LanguageModel(languages, idf, final[:-1].astype(np.float32), final[-1], temperature)


def identify(text: str | None, model: LanguageModel) -> tuple[str, float]:
    if not text or not model.languages or not _LETTER.search(text):
        return UNDETERMINED, 0.0
    buckets, counts = ngram_counts(text)
    logits = _vector(buckets, counts, model.idf) @ model.weights[buckets] + model.offsets
    chances = _softmax(logits / model.temperature)
    best = int(chances.argmax())
    return model.languages[best], float(chances[best])


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of the most likely language and its probability, from the whole text.

    Null texts and texts without a letter are undetermined, with probability 0.  Of equally
    likely languages the first by name is taken.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def identified(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [identify(value.as_py(), model) for value in column]
            yield pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    return identified(text)
