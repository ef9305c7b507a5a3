"""Document quality classifier: hashed word n-gram logistic regression.

Words and symbol runs, alone and in pairs, are hashed into a fixed number of
buckets; all immediate repetitions of a word share one.  Follow-the-regularised-leader updates fit one model per training
shard; the shards' weights are averaged.  A document's score is the sparse dot
product of its bucket frequencies with the weights, through a sigmoid.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.text import WORDS_AND_SYMBOLS, Tokens, ngrams, tokenize, within_rows

BITS = 20
#: Frequencies are shares of a document's tokens; this brings them near 1.
SCALE = 10.0
_REPEATED = np.uint64(0xA5A5A5A5A5A5A5A5)


@dataclass(frozen=True)
class Training:
    """Per-coordinate step size, regularisation, passes over the rows, and rows per shard."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.1
    l2: float = 0.01
    passes: int = 4
    shards: int = 8


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """Hashes of neighbouring tokens; any token followed by itself is one and the same pair."""
    pairs = ngrams(hashes, 2)
    pairs[hashes[1:] == hashes[:-1]] = _REPEATED
    return pairs


def _features(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of one document and their scaled frequencies; bucket 0 is the constant 1."""
    if not len(tokens):
        return np.zeros(1, np.int64), np.ones(1)
    found, times = np.unique(_buckets(np.concatenate([tokens, _pairs(tokens)])), return_counts=True)
    values = times * (SCALE / len(tokens))
    keep = found != 0
    return np.concatenate([[0], found[keep]]), np.concatenate([[1.0], values[keep]])


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], training: Training) -> np.ndarray:
    """Weights after the given passes of FTRL-proximal updates, one row at a time."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * training.l1 - z[at]
        return np.where(np.abs(z[at]) <= training.l1, 0.0, pull / ((training.beta + np.sqrt(n[at])) / training.alpha + training.l2))

    for _ in range(training.passes):
        for at, x, y in rows:
            w = weights(at)
            g = (1.0 / (1.0 + np.exp(-np.clip(w @ x, -30, 30))) - y) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / training.alpha * w
            n[at] += g * g
    return weights(slice(None))


def fit(sample: DataFrame, text: str = "text", training: Training = Training()) -> np.ndarray:
    """Fit on ``(key, y, text)`` rows and return one weight per bucket.

    The first column is the key; it decides a row's shard and place.  Without
    rows, all weights are 0 and every document scores one half.
    """
    key = sample.columns[0]

    def train(part: pa.Table) -> pa.Table:
        part = part.sort_by([("place", "ascending"), (key, "ascending")])
        y, rows = part["y"].to_pylist(), []
        for tokens in tokenize(part[text].combine_chunks() if part.num_rows else pa.array([], pa.string()), WORDS_AND_SYMBOLS):
            rows += [(*_features(x), y[i]) for i, x in enumerate(tokens.documents(), tokens.first)]
        w = follow_the_leader(rows, training)
        at = np.flatnonzero(w)
        return pa.table({"bucket": at, "w": w[at]})

    models = (
        sample.withColumn("place", F.xxhash64(F.col(key), F.lit(1)))
        .withColumn("shard", F.pmod("place", F.lit(training.shards)))
        .groupBy("shard").applyInArrow(lambda t: train(t), "bucket long, w double")
    )
    summed = models.groupBy("bucket").agg(F.sum("w").alias("w")).toPandas()
    out = np.zeros(1 << BITS, np.float32)
    out[summed["bucket"].to_numpy(np.int64)] = summed["w"].to_numpy() / training.shards
    return out


def scores(tokens: Tokens, weights: np.ndarray) -> np.ndarray:
    """Score in 0 to 1 of every document of a slice."""
    single = np.concatenate([[0.0], np.cumsum(weights[_buckets(tokens.hashes)], dtype=np.float64)])
    pairs = weights[_buckets(_pairs(tokens.hashes))] * within_rows(tokens.offsets, 2)
    double = np.concatenate([[0.0], np.cumsum(pairs, dtype=np.float64)])
    a, b = tokens.offsets[:-1], tokens.offsets[1:]
    last = len(double) - 1
    total = single[b] - single[a] + double[np.minimum(b, last)] - double[np.minimum(a, last)]
    margin = weights[0] + total * SCALE / np.maximum(b - a, 1)
    return 1.0 / (1.0 + np.exp(-np.clip(margin, -30, 30)))


def scorer(weights: np.ndarray, text: str | Column = "text") -> Column:
    """A column with each text's score; ``weights`` has a fixed size and travels with the task."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [scores(tokens, weights) for tokens in tokenize(texts, WORDS_AND_SYMBOLS)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return score.asNondeterministic()(text)  # keeps Spark from scoring twice


def score_documents(documents: DataFrame, weights: np.ndarray, text: str = "text", name: str = "score") -> DataFrame:
    """``documents`` with a column ``name``: the score of each whole text, null and empty ones included.

    Nothing is shuffled.  Every row is kept; equal texts score alike.
    """
    return documents.withColumn(name, scorer(weights, text))
