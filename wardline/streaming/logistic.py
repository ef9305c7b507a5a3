"""Streaming logistic regression: score each arriving batch, then learn from it.

Samples arrive as long (patient_id, label, idx, value) rows in ascending
patient order.  Every micro-batch is first scored with the weights learned from
all earlier batches (written as a side output), then the SGD pass continues
from those weights over the batch in patient order.  Weights are committed per
batch id, so the final weights equal one sequential pass over all samples
whatever the batch boundaries.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from wardline.operators import linear as li
from wardline.streaming.state import CommittedState, run_available

STATE_SCHEMA = "idx int, weight double"
SAMPLE_SCHEMA = "patient_id long, label int, idx int, value double"


def _weights_frame(spark: SparkSession, w: np.ndarray, seen: np.ndarray) -> DataFrame:
    ix = np.flatnonzero(seen)
    return spark.createDataFrame([(int(i), float(w[i])) for i in ix], STATE_SCHEMA)


def logistic_batch_step(spark: SparkSession, out: str, eta: float = 0.01, mu: float = 0.0,
                        block_rows: int = 200_000):
    committed = CommittedState(spark, f"{out}/state", STATE_SCHEMA)

    def step(batch: DataFrame, batch_id: int) -> None:
        last, state = committed.last()
        if batch_id <= last:
            return
        path = f"{out}/batches/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        samples = spark.read.parquet(path)
        weights = state if state is not None else spark.createDataFrame([], STATE_SCHEMA)
        li.linear_score(samples, weights).write.mode("overwrite").parquet(f"{out}/scores/batch_id={batch_id}")
        initial = None
        if state is not None:
            rows = state.collect()
            width = max(r["idx"] for r in rows) + 1 if rows else 0
            w, seen = np.zeros(width), np.zeros(width, dtype=bool)
            for r in rows:
                w[r["idx"]], seen[r["idx"]] = r["weight"], True
            initial = {(0,): (w, seen)}
        learned = li.sgd_groups(samples.withColumn("_g", samples["label"] * 0), ["_g"], eta, mu,
                                initial=initial, block_rows=block_rows)
        w, seen = learned[(0,)] if learned else (np.zeros(0), np.zeros(0, dtype=bool))
        committed.commit(batch_id, _weights_frame(spark, w, seen))

    return step


def streaming_logistic(spark: SparkSession, source_dir: str, out: str, eta: float = 0.01, mu: float = 0.0,
                       files_per_batch: int = 1) -> DataFrame:
    """Run (or resume) the stream over ``source_dir``; returns the final (idx, weight)."""
    source = spark.readStream.schema(SAMPLE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    run_available(source, logistic_batch_step(spark, out, eta, mu), f"{out}/checkpoint")
    _, state = CommittedState(spark, f"{out}/state", STATE_SCHEMA).last()
    return state if state is not None else spark.createDataFrame([], STATE_SCHEMA)
