"""Incremental k-means over arriving vectors (Structured Streaming).

Each micro-batch assigns its points to the nearest current centre (written as
a side output), folds the batch's per-cluster sums into the centres with the
forgetful update, and commits the new centres and weights under its batch id.
The centres are model-sized (k x dim) and the only thing the driver holds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import clustering as cu
from wardline.streaming.state import CommittedState, run_available

STATE_SCHEMA = "cluster int, centre array<double>, weight double"


def _state_arrays(state: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    rows = sorted(state.collect(), key=lambda r: r["cluster"])
    return np.array([r["centre"] for r in rows], dtype=float), np.array([r["weight"] for r in rows], dtype=float)


def _state_frame(spark: SparkSession, centres: np.ndarray, weights: np.ndarray) -> DataFrame:
    rows = [(i, [float(x) for x in c], float(w)) for i, (c, w) in enumerate(zip(centres, weights))]
    return spark.createDataFrame(rows, STATE_SCHEMA)


def kmeans_batch_step(spark: SparkSession, out: str, k: int, dim: int, decay: float = 1.0,
                      seed: int = cu.SEED, init_weight: float = 0.5, key: str = "Member_ID",
                      column: str = "components"):
    """The ``foreachBatch`` function: assign, write assignments, update, commit."""
    committed = CommittedState(spark, f"{out}/state", STATE_SCHEMA)

    def step(batch: DataFrame, batch_id: int) -> None:
        last, state = committed.last()
        if batch_id <= last:
            return
        if state is None:
            centres, weights = cu.random_centres(k, dim, seed), np.full(k, init_weight)
        else:
            centres, weights = _state_arrays(state)
        assigned = batch.select(key, column, cu.nearest(F.col(column), centres).alias("cluster"))
        path = f"{out}/assignments/batch_id={batch_id}"
        assigned.write.mode("overwrite").parquet(path)
        sums, counts = cu.batch_moments(spark.read.parquet(path), centres, column)
        centres, weights = cu.streaming_update(centres, weights, sums, counts, decay)
        committed.commit(batch_id, _state_frame(spark, centres, weights))

    return step


def streaming_kmeans(spark: SparkSession, source_dir: str, out: str, dim: int, k: int = 3, decay: float = 1.0,
                     seed: int = cu.SEED, files_per_batch: int = 1, key: str = "Member_ID",
                     column: str = "components") -> DataFrame:
    """Run (or resume) the stream over ``source_dir``; returns the final (cluster, centre, weight)."""
    source = (
        spark.readStream.schema(f"{key} string, {column} array<double>")
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    run_available(source, kmeans_batch_step(spark, out, k, dim, decay, seed, key=key, column=column),
                  f"{out}/checkpoint")
    _, state = CommittedState(spark, f"{out}/state", STATE_SCHEMA).last()
    if state is None:
        centres, weights = cu.random_centres(k, dim, seed), np.full(k, 0.5)
        return _state_frame(spark, centres, weights)
    return state


def one_batch_kmeans(points: DataFrame, k: int = 3, decay: float = 1.0, seed: int = cu.SEED,
                     key: str = "Member_ID", column: str = "components") -> DataFrame:
    """Incremental k-means fed all points as a single batch; (key, cluster) by the updated centres."""
    dim = len(points.select(column).first()[0])
    centres, weights = cu.random_centres(k, dim, seed), np.full(k, 0.5)
    sums, counts = cu.batch_moments(points, centres, column)
    centres, _ = cu.streaming_update(centres, weights, sums, counts, decay)
    return points.select(key, cu.nearest(F.col(column), centres).alias("cluster"))
