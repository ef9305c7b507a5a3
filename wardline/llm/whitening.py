"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The principal components of the centred rows X are its right singular vectors.  They
come from alternating products Xv and X'u, each pair of which is one pass over the
rows.  Both sides are kept orthogonal to all earlier vectors.  The long left vectors
are never stored: every u is X times a short vector w, so that u'Xv follows from w and
the short products X'u.  What is left for Spark's driver is a bidiagonal matrix of
as many rows as there were passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.workspace import run_dir, save

#: Numbers in one stored block of centred rows.
BLOCK_VALUES = 1 << 19
#: A singular vector is exact enough when its residual is below this share of the largest singular value.
PRECISION = 1e-14
#: Smaller singular values, relative to the largest, cannot be told from zero.
LEAST = 1e-7
_LONG = 1 << 63


@dataclass(frozen=True)
class Whitening:
    """``count`` fitted vectors with exact ``sums``; component i is column i of ``axes``, by falling ``variances``."""

    count: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.count for s in self.sums])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def exact_sums(vectors: DataFrame, vector: str, width: int) -> tuple[int, list[int]]:
    """Number of rows and the sum of each dimension, in whole numbers of any size."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, high, low = 0, np.zeros(width, np.int64), np.zeros(width, np.int64)
        for batch in batches:
            x = _matrix(batch[vector], width)
            count, high, low = count + len(x), high + (x >> 32).sum(axis=0), low + (x & 0xFFFFFFFF).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"i": np.arange(width + 1), "high": np.append(high, 0), "low": np.append(low, count)})

    wide = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")]
    rows = vectors.select(vector).mapInArrow(add, "i long, high long, low long").groupBy("i").agg(*wide).collect()
    sums = {r["i"]: (int(r["high"]) << 32) + int(r["low"]) for r in rows}
    return sums.get(width, 0), [sums.get(i, 0) for i in range(width)]


def _centred_blocks(vectors: DataFrame, vector: str, mean: np.ndarray) -> DataFrame:
    width, most = len(mean), max(1, BLOCK_VALUES // max(1, len(mean)))

    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch[vector], width) - mean
            yield pa.RecordBatch.from_pydict({"block": [x[i:i + most].tobytes() for i in range(0, len(x), most)]})

    return vectors.select(vector).mapInArrow(centre, "block binary")


def _summed(blocks: DataFrame, width: int, count: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part`` over all blocks: ``count`` numbers a task, added up in one more task."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(count)
        for batch in batches:
            for block in batch["block"]:
                total += part(np.frombuffer(block.as_buffer(), np.float64).reshape(-1, width))
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [np.frombuffer(r.as_buffer(), np.float64) for batch in batches for r in batch["sums"]]
        yield pa.RecordBatch.from_pydict({"sums": [sum(rows, np.zeros(count)).tobytes()]})

    row = blocks.mapInArrow(multiply, "sums binary").repartition(1).mapInArrow(add, "sums binary").first()
    return np.frombuffer(bytes(row[0]), np.float64)


def _apart(x: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """``x`` without its share in the orthonormal ``basis``, taken out twice against rounding."""
    for _ in range(2 if basis else 0):
        x = x - np.array(basis).T @ (np.array(basis) @ x)
    return x


def singular_vectors(
    gram: Callable[[np.ndarray], np.ndarray], width: int, wanted: int, known: list[np.ndarray], enough: float, seed: int = 0,
) -> list[tuple[float, np.ndarray]]:
    """``(value, right vector)`` of up to ``wanted`` largest singular values of X beside the ``known`` vectors.

    ``gram(w)`` is X'(Xw).  Stops early, with nothing, once all values are sure to lie
    below ``enough``.  Values that occur more than once may be found only once.
    """
    start = _apart(np.random.default_rng(seed).standard_normal(width), known)
    right, left, images, alphas, betas = [start / np.linalg.norm(start)], [], [], [], []
    while True:
        v = right[-1]
        w = v - sum((y @ v * u for u, y in zip(left, images, strict=True)), np.zeros(width))
        y = gram(w)
        for u, image in zip(left, images, strict=True):
            over = u @ y
            w, y = w - over * u, y - over * image
        alpha = float(np.sqrt(max(w @ y, 0.0)))
        if alpha <= LEAST * max(alphas, default=0.0) or alpha == 0.0:
            betas, beta = betas[:-1], 0.0  # the last right vector adds nothing
            right = right[:-1]
        else:
            left.append(w / alpha)
            images.append(y / alpha)
            alphas.append(alpha)
            rest = _apart(images[-1], known + right)
            beta = float(np.linalg.norm(rest))
        if not alphas:
            return []
        size = len(alphas)
        outer, values, inner = np.linalg.svd(np.diag(alphas) + np.diag(betas[:size - 1], 1))
        residual = np.abs(beta * outer[-1, :wanted])
        full = beta <= LEAST * values[0] or len(known) + size >= width
        if not full and enough and values[0] + residual[0] < enough:
            return []
        if full or (size >= wanted and residual.max() <= PRECISION * values[0]):
            return [(float(s), np.array(right[:size]).T @ q) for s, q in zip(values[:wanted], inner, strict=False)]
        betas.append(beta)
        right.append(rest / beta)


def fit(vectors: DataFrame, components: int, vector: str = "vector") -> tuple[Whitening, float]:
    """Fit on each distinct vector of whole numbers once; all have one length.

    Also returns the largest deviation of the whitened vectors' covariance from the
    identity.  After a first search, further ones start at random beside the vectors
    found, until none turns up a larger value: equal variances are all found.
    Directions without variance are no components.
    """
    folder = run_dir(vectors.sparkSession, "whitening")
    distinct = save(vectors.select(vector).distinct(), f"{folder}/distinct")
    width = distinct.agg(F.max(F.size(vector))).first()[0] or 1
    count, sums = exact_sums(distinct, vector, width)
    mean = np.array([s / max(count, 1) for s in sums])
    blocks = save(_centred_blocks(distinct, vector, mean), f"{folder}/centred")
    gram = lambda w: _summed(blocks, width, width, lambda x: (x @ w) @ x)
    best: list[tuple[float, np.ndarray]] = []
    while count and width > len(best):
        least = best[components - 1][0] if len(best) >= components else 0.0
        more = singular_vectors(gram, width, components, [v for _, v in best], least * (1 + LEAST), len(best))
        more = [m for m in more if m[0] > LEAST * (best or more)[0][0]]
        best = sorted(best + more, key=lambda m: -m[0])
        if not more or more[0][0] <= least:
            break
    best = best[:components]
    axes, values = np.array([v for _, v in best]).reshape(len(best), width).T, np.array([s for s, _ in best])
    scale = axes * np.sqrt(count) / values

    def moments(x: np.ndarray) -> np.ndarray:
        z = x @ scale
        return np.concatenate([(z.T @ z).ravel(), z.sum(axis=0), [(x * x).sum()]])

    size = len(best)
    found = _summed(blocks, width, size * size + size + 1, moments) / max(count, 1)
    covariance = found[:size * size].reshape(size, size) - np.outer(found[size * size:-1], found[size * size:-1])
    error = float(np.abs(covariance - np.eye(size)).max(initial=0.0))
    return Whitening(count, sums, axes, values**2 / max(count, 1), float(found[-1])), error


def deviations(x: np.ndarray, count: int, sums: list[int]) -> list[int | None]:
    """Exact sum over dimensions of ``(count * x - sum)^2`` of each row; null beyond 64 bits."""
    reach = max((abs(s) for s in sums), default=0) + count * max(int(x.max(initial=0)), -int(x.min(initial=0)))
    whole = x if reach * reach * max(len(sums), 1) < _LONG else x.astype(object)
    far = ((whole * count - np.array(sums, whole.dtype)) ** 2).sum(axis=1).tolist() if len(sums) else [0] * len(x)
    return [d if d < _LONG else None for d in far]


def whiten(vectors: DataFrame, components: int = 4, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``(key, component, n, deviation, whitened, explained, identity_error)``: one row per vector and component.

    ``vector`` holds whole numbers.  Null vectors take no part; shorter vectors are
    filled up with zeros.  Every row is returned, repeated ones included, though
    equal vectors count once in the fit.  Components are numbered from 1; there are
    fewer if the vectors vary in fewer directions, and none if they are all equal.
    """
    given = vectors.where(F.col(vector).isNotNull()).select(F.col(key).alias("key"), F.col(vector).cast("array<long>").alias("vector"))
    width = given.agg(F.max(F.size("vector"))).first()[0] or 1
    full = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    rows = given.select("key", full.alias("vector"))
    model, error = fit(rows, components)
    scale, mean, share = model.axes / np.sqrt(model.variances), model.mean if model.count else np.zeros(width), model.variances / (model.total_variance or 1.0)

    @F.arrow_udf("deviation long, parts array<struct<whitened:double,explained:double>>")
    def project(column: pa.Array) -> pa.Array:
        x = _matrix(column, width)
        parts = [[{"whitened": w, "explained": e} for w, e in zip(z, share.tolist(), strict=True)] for z in ((x - mean) @ scale).tolist()]
        kind = pa.list_(pa.struct([("whitened", pa.float64()), ("explained", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(deviations(x, model.count, model.sums), pa.int64()), pa.array(parts, kind)], ["deviation", "parts"])

    projected = rows.select("key", project.asNondeterministic()("vector").alias("p"))
    return projected.select("key", "p.deviation", F.posexplode("p.parts").alias("place", "part")).select(
        F.col("key").alias(key), (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
        "part.whitened", "part.explained", F.lit(error).alias("identity_error"))
