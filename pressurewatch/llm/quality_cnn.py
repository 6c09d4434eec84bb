"""Quality scores from a small convolutional network over the bytes of a text.

A text is cut into chunks that overlap by the width of a filter, so every run of
bytes lies whole in some chunk.  Learned filters slide over each chunk; a chunk
keeps each filter's largest response.  The mean and the maximum of these over all
chunks feed one logistic unit.  Forward and backward passes are plain numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressurewatch.llm.shared import labelled_texts

WIDTH = 6
CHUNK = 256
#: Chunks that pass through the network together; bounds memory on very long texts.
CHUNKS_AT_ONCE = 256


@dataclass(frozen=True)
class ByteNetwork:
    """``filters``: (WIDTH, 256, n) weights by byte; ``weights``: for the mean, then the maximum."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float


def byte_chunks(text: str | None) -> np.ndarray:
    """Rows of CHUNK + WIDTH - 1 bytes that cover the whole text; the end is padded with zeros."""
    data = (text or "").encode("utf-8", "replace")
    count = max(1, -(-max(len(data) - WIDTH + 1, 1) // CHUNK))
    padded = np.zeros(count * CHUNK + WIDTH - 1, np.uint8)
    padded[: len(data)] = np.frombuffer(data, np.uint8)[: len(padded)]
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK + WIDTH - 1)[::CHUNK]


def _pair_tables(filters: np.ndarray) -> np.ndarray:
    """Responses to each pair of neighbouring bytes: half as many look-ups as single bytes."""
    return (filters[0::2, :, None, :] + filters[1::2, None, :, :]).reshape(WIDTH // 2, 65536, -1)


def _responses(chunks: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """(chunk, position, filter) responses before the bias."""
    pairs = (chunks[:, :-1].astype(np.int32) << 8) | chunks[:, 1:]
    out = tables[0][pairs[:, 0:CHUNK]]
    for j in range(1, WIDTH // 2):
        out += tables[j][pairs[:, 2 * j: 2 * j + CHUNK]]
    return out


def _pooled(chunks: np.ndarray, tables: np.ndarray, bias: np.ndarray) -> np.ndarray:
    parts = [_responses(chunks[i: i + CHUNKS_AT_ONCE], tables).max(axis=1) for i in range(0, len(chunks), CHUNKS_AT_ONCE)]
    return np.maximum(np.concatenate(parts) + bias, 0)


def fit_quality(documents: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", label: str = "quality",
                per_class: int = 1500, filters: int = 16, epochs: int = 12, seed: int = 7) -> ByteNetwork:
    """Train the network on at most 4 * ``per_class`` labelled texts.

    Training reads whole texts, as scoring does; they are sent to the driver, so ``per_class``
    bounds what it holds.  Without labels of both kinds the network answers with the one label it
    has seen, or 0.5.
    """

    sample = labelled_texts(documents, labels, label, per_class, id_column)
    return train(sorted((r.text, r.label) for r in sample.collect()), filters, epochs, seed)


def train(rows: list[tuple[str, int]], filters: int, epochs: int, seed: int) -> ByteNetwork:
    """Adam on the logistic loss, both labels weighted alike; gradients pass through the pooled positions."""
    random = np.random.default_rng(seed)
    params = {"filters": random.normal(0, 0.15, (WIDTH, 256, filters)).astype(np.float32),
              "bias": np.full(filters, 0.05, np.float32), "weights": random.normal(0, 0.1, 2 * filters).astype(np.float32),
              "offset": np.zeros(1, np.float32)}
    y = np.array([label for _, label in rows], np.float32)
    if not len(y) or y.min() == y.max():
        offset = 0.0 if not len(y) else (4.0 if y[0] == 1 else -4.0)
        return ByteNetwork(params["filters"], params["bias"], np.zeros(2 * filters, np.float32), offset)
    texts = [byte_chunks(text) for text, _ in rows]
    importance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y).mean())
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in params.items()}
    step = 0
    for epoch in range(epochs):
        order = random.permutation(len(rows))
        rate = 0.01 * (1 - epoch / epochs) + 0.0005
        for batch in np.array_split(order, -(-len(order) // 48)):
            step += 1
            gradients = _gradients(params, [texts[i] for i in batch], y[batch], importance[batch])
            for k, g in gradients.items():
                first, second = moments[k]
                first += 0.1 * (g - first)
                second += 0.01 * (g * g - second)
                params[k] -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)
    return ByteNetwork(params["filters"], params["bias"], params["weights"], float(params["offset"][0]))


def _gradients(params: dict, texts: list[np.ndarray], y: np.ndarray, importance: np.ndarray) -> dict:
    chunks = np.concatenate(texts)
    sizes = np.array([len(t) for t in texts])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    n = params["filters"].shape[2]
    tables, where, pooled = _pair_tables(params["filters"]), [], []
    for i in range(0, len(chunks), CHUNKS_AT_ONCE):
        responses = _responses(chunks[i: i + CHUNKS_AT_ONCE], tables)
        where.append(responses.argmax(axis=1))
        pooled.append(np.take_along_axis(responses, where[-1][:, None, :], 1)[:, 0])
    where, pooled = np.concatenate(where), np.concatenate(pooled) + params["bias"]
    active = pooled > 0
    pooled = np.maximum(pooled, 0)
    mean, top = np.add.reduceat(pooled, starts) / sizes[:, None], np.maximum.reduceat(pooled, starts)
    features = np.concatenate([mean, top], 1)
    p = 1 / (1 + np.exp(-np.clip(features @ params["weights"] + params["offset"], -30, 30)))
    error = (importance * (p - y) / len(y)).astype(np.float32)
    owner = np.repeat(np.arange(len(texts)), sizes)
    spread = error[owner, None] * (params["weights"][None, :n] / sizes[owner, None]
                                   + params["weights"][None, n:] * (pooled == top[owner]))
    spread *= active
    slopes = np.zeros(params["filters"].shape, np.float32)
    flat = np.arange(n)[None, :]
    for j in range(WIDTH):
        byte = np.take_along_axis(chunks, where + j, 1).astype(np.int64)
        slopes[j] = np.bincount((byte * n + flat).ravel(), spread.ravel(), 256 * n).reshape(256, n)
    decay = 1e-4
    return {"filters": slopes + decay * params["filters"] / 50, "bias": spread.sum(0),
            "weights": features.T @ error + decay * params["weights"], "offset": np.array([error.sum()], np.float32)}


def network_score(text: str | None, model: ByteNetwork, tables: np.ndarray) -> float:
    pooled = _pooled(byte_chunks(text), tables, model.bias)
    total = float(np.concatenate([pooled.mean(0), pooled.max(0)]) @ model.weights) + model.offset
    return float(1 / (1 + np.exp(-np.clip(total, -60, 60))))


def quality(text: Column, model: ByteNetwork) -> Column:
    """Probability that a text is of high quality, from all of its bytes.

    Null counts as empty text; an empty text gets the network's answer to padding alone.
    """

    @F.arrow_udf("double")
    def scored(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = _pair_tables(model.filters)
        for column in columns:
            yield pa.array([network_score(value.as_py(), model, tables) for value in column], pa.float64())

    return scored(text)
