"""Exact top-k search by inner product with ball trees.

Vectors are dealt to shards of bounded size and queries to blocks.  A task builds
a ball tree over its shard and walks a block of queries down from its root: nodes come
in order of their upper bound, and a query skips the whole branch below a node whose
bound is under its current k-th score.  Each query first searches one shard; the k-th score found
there is shared with the searches of all other shards.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.workspace import cut

SHARD_ROWS = 16_384
BLOCK_QUERIES = 4_096
LEAF = 256
_LOWEST = np.iinfo(np.int64).min


@dataclass(frozen=True)
class Ball:
    """Rows of a shard inside a ball, and the two balls that they are split into unless it is a leaf."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    parts: tuple[Ball, ...] = ()

    def bounds(self, queries: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The highest inner product that a point in the ball can have with each query, rounded up."""
        highest = queries @ self.centre + lengths * self.radius
        return highest + 1e-9 * np.abs(highest) + 1e-6


def ball_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Ball:
    """Split at the median of the widest axis until a ball holds at most ``LEAF`` points or only copies of one."""
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    centre, parts = own.mean(axis=0), ()
    if len(rows) > LEAF and (spread := np.ptp(own, axis=0)).max(initial=0) > 0:
        order = rows[np.argsort(own[:, int(np.argmax(spread))], kind="stable")]
        parts = tuple(ball_tree(points, half) for half in np.array_split(order, 2))
    return Ball(rows, centre, float(np.sqrt(((own - centre) ** 2).sum(axis=1).max())), parts)


def search(
    queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query number, id, score)`` of the k best points per query, none of them below ``least``.

    Ties go to the smaller id.  Scores are exact: where products could exceed what
    floating point holds, integers are multiplied.
    """
    q, p = queries.astype(np.float64), points.astype(np.float64)
    exact = np.abs(q).max(initial=0) * np.abs(p).max(initial=0) * max(q.shape[1], 1) < 2**52
    lengths = np.sqrt((q**2).sum(axis=1))
    kth = least.copy()
    best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    waiting: list[tuple[float, int, Ball, np.ndarray, np.ndarray]] = []
    number_of = count()

    def wait(ball: Ball, asking: np.ndarray) -> None:
        bounds = ball.bounds(q[asking], lengths[asking])
        heappush(waiting, (-bounds.max(), next(number_of), ball, asking, bounds))

    wait(ball_tree(p), np.arange(len(q)))
    while waiting:
        _, _, ball, asking, bounds = heappop(waiting)
        open_ = asking[bounds >= kth[asking]]
        if not len(open_):
            continue  # no query can gain anything from this branch
        if ball.parts:
            for part in ball.parts:
                wait(part, open_)
            continue
        rows = ball.rows
        scores = (q[open_] @ p[rows].T).astype(np.int64) if exact else queries[open_] @ points[rows].T
        a, b = np.nonzero((scores >= kth[open_][:, None]) & (ids[rows][None, :] != query_ids[open_][:, None]))
        number = np.concatenate([best[0], open_[a]])
        found = np.concatenate([best[1], ids[rows][b]])
        score = np.concatenate([best[2], scores[a, b]])
        order = np.lexsort((found, -score, number))
        number, found, score = number[order], found[order], score[order]
        place = np.arange(len(number)) - np.searchsorted(number, number)
        best = tuple(x[place < k] for x in (number, found, score))
        last = place == k - 1
        kth[number[last]] = np.maximum(kth[number[last]], score[last])
    return best


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return flat.reshape(rows, -1) if len(flat) else np.zeros((rows, 0), np.int64)


def _searched(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Top k of each (shard, block) pair that has rows on both sides."""

    def pair(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            none = pa.array([], pa.int64())
            return pa.table({"query_id": none, "vec_id": none, "score": none})
        own = left["query"].to_numpy()
        number, found, score = search(
            _matrix(left["v"], left.num_rows), own, left["least"].to_numpy(), _matrix(right["v"], right.num_rows), right["id"].to_numpy(), k)
        return pa.table({"query_id": own[number], "vec_id": found, "score": score})

    keys = ("dim", "shard", "block")
    return queries.groupBy(*keys).cogroup(points.groupBy(*keys)).applyInArrow(lambda a, b: pair(a, b), "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, is_query: Column, k: int, id_column: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k highest inner products of every query row.

    ``vector`` holds integers.  Candidates are all rows of another id and the same
    length.  Rows without an id take no part; of query rows that share an id, the
    smallest vector asks.  Each pair of a shard and a query block is one task's work,
    bounded by ``SHARD_ROWS`` and ``BLOCK_QUERIES``.
    """
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(vector).isNotNull())
    points = cut(rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("v"), F.size(vector).alias("dim"), is_query.alias("asks")))
    total, asking = points.agg(F.count("id"), F.count(F.when(F.col("asks"), 1))).first()
    shards, blocks = max(1, -(-total // SHARD_ROWS)), max(1, -(-asking // BLOCK_QUERIES))
    spread = lambda seed, n: F.pmod(F.xxhash64("query", "v", F.lit(seed)), F.lit(n)).cast("int")
    held = points.drop("asks").withColumn("shard", F.pmod(F.xxhash64("id", "v"), F.lit(shards)).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    queries = (
        points.where("asks").groupBy(F.col("id").alias("query")).agg(F.min("v").alias("v"))
        .withColumn("dim", F.size("v")).withColumn("block", spread(2, blocks)).withColumn("home", spread(3, shards))
    )
    first = cut(_searched(queries.withColumn("shard", F.col("home")).withColumn("least", F.lit(_LOWEST)), held, k))
    known = first.groupBy("query_id").agg(F.when(F.count("score") >= k, F.min("score")).alias("least"))
    others = (
        queries.join(known, F.col("query") == F.col("query_id"), "left").drop("query_id")
        .withColumn("least", F.coalesce("least", F.lit(_LOWEST)))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard != home")
    )
    found = first if shards == 1 else first.unionByName(_searched(others, held, k))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
