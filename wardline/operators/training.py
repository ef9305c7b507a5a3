"""Data-parallel training of the numpy networks on Spark.

Each gradient step broadcasts the parameters, every task sums the loss and
gradient over the rows it holds (``mapInPandas``), and one grouped sum per
parameter position combines the tasks' partial sums.  The driver applies an
Adam update to the model-sized vector.  An epoch is a fixed number of steps,
each over one hash slice of the training rows, followed by a forward pass per
split that yields its loss and accuracy.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from typing import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators import networks as nn


@dataclass
class Task:
    """How to run one network over a pandas batch of rows."""
    loss_grad: Callable      # (params, pdf) -> (loss sum, grads dict, predictions)
    forward: Callable        # (params, pdf) -> (loss sum, predictions)
    correct: Callable        # (predictions, pdf) -> number right
    columns: list


def _partition_sums(data: DataFrame, task: Task, shapes: dict, params: dict, with_grad: bool) -> np.ndarray:
    """[gradient..., loss, rows, correct] summed over all rows of ``data``."""
    spark = data.sparkSession
    shared = spark.sparkContext.broadcast(nn.flatten(params))
    size = sum(int(np.prod(s)) for s in shapes.values())

    def run(batches):
        p = nn.unflatten(shared.value, shapes)
        total = np.zeros(size + 3)
        for pdf in batches:
            if pdf.empty:
                continue
            if with_grad:
                loss, grads, pred = task.loss_grad(p, pdf)
                total[:size] += nn.flatten(grads)
            else:
                loss, pred = task.forward(p, pdf)
            total[size:] += (loss, len(pdf), task.correct(pred, pdf))
        yield pd.DataFrame({"pos": np.arange(size + 3, dtype=np.int32), "g": total})

    sums = data.select(*task.columns).mapInPandas(run, "pos int, g double").groupBy("pos").agg(F.sum("g").alias("g"))
    got = sums.toPandas()
    shared.unpersist()
    out = np.zeros(size + 3)
    out[got["pos"].to_numpy()] = got["g"].to_numpy()
    return out


def evaluate(data: DataFrame, task: Task, params: dict) -> tuple[float, float]:
    """(mean loss, accuracy) of ``params`` over ``data``."""
    shapes = {k: v.shape for k, v in params.items()}
    s = _partition_sums(data, task, shapes, params, with_grad=False)
    n = max(s[-2], 1.0)
    return s[-3] / n, s[-1] / n


def evaluate_splits(data: DataFrame, task: Task, params: dict, split_col: str = "split") -> dict:
    """{split: (mean loss, accuracy)} for every value of ``split_col``, in one pass."""
    spark = data.sparkSession
    shapes = {k: v.shape for k, v in params.items()}
    shared = spark.sparkContext.broadcast(nn.flatten(params))

    def run(batches):
        p = nn.unflatten(shared.value, shapes)
        totals: dict = {}
        for pdf in batches:
            for split, part in pdf.groupby(split_col):
                loss, pred = task.forward(p, part)
                t = totals.setdefault(split, np.zeros(3))
                t += (loss, len(part), task.correct(pred, part))
        rows = [(sp, i, float(v)) for sp, t in totals.items() for i, v in enumerate(t)]
        yield pd.DataFrame(rows, columns=["split", "pos", "g"])

    sums = (
        data.select(*task.columns, split_col).mapInPandas(run, "split string, pos int, g double")
        .groupBy("split", "pos").agg(F.sum("g").alias("g")).toPandas()
    )
    shared.unpersist()
    out = {}
    for split, part in sums.groupby("split"):
        v = dict(zip(part["pos"], part["g"]))
        n = max(v.get(1, 0.0), 1.0)
        out[split] = (v.get(0, 0.0) / n, v.get(2, 0.0) / n)
    return out


def train(train_rows: DataFrame, evaluated: DataFrame, task: Task, params: dict, slices_path: str,
          epochs: int = 10, steps_per_epoch: int = 4, lr: float = 0.01, key: str = "key"):
    """Adam over hash slices of ``train_rows``; returns (curve rows, params per epoch).

    The training rows are written once, partitioned by slice, so each step reads
    only its own slice.  After every epoch all rows of ``evaluated`` are scored
    in one pass, per value of its ``split`` column.
    """
    shapes = {k: v.shape for k, v in params.items()}
    size = sum(int(np.prod(s)) for s in shapes.values())
    slice_of = F.pmod(F.xxhash64(key), F.lit(steps_per_epoch)).cast("int")
    train_rows.withColumn("_slice", slice_of).write.mode("overwrite").partitionBy("_slice").parquet(slices_path)
    sliced = train_rows.sparkSession.read.parquet(slices_path)
    w = nn.flatten(params).astype(float)
    m, v = np.zeros_like(w), np.zeros_like(w)
    b1, b2, eps, t = 0.9, 0.999, 1e-8, 0
    curve, history = [], []
    for epoch in range(1, epochs + 1):
        for step in range(steps_per_epoch):
            part = sliced.where(F.col("_slice") == step)
            s = _partition_sums(part, task, shapes, nn.unflatten(w, shapes), with_grad=True)
            if s[size + 1] == 0:
                continue
            grad = s[:size] / s[size + 1]
            t += 1
            m = b1 * m + (1 - b1) * grad
            v = b2 * v + (1 - b2) * grad ** 2
            w = w - lr * (m / (1 - b1 ** t)) / (np.sqrt(v / (1 - b2 ** t)) + eps)
        current = nn.unflatten(w.copy(), shapes)
        history.append(current)
        for name, (loss, acc) in sorted(evaluate_splits(evaluated, task, current).items()):
            curve.append((epoch, name, float(loss), float(acc)))
    return curve, history


def best_epoch(curve: list, split: str = "valid") -> int:
    """The first epoch with the highest accuracy on ``split``."""
    scored = [(acc, -epoch) for epoch, name, _, acc in curve if name == split]
    return -max(scored)[1]


# -- the two trainable networks as tasks ----------------------------------------------

def signal_task(mean: np.ndarray, scale: np.ndarray, noise: float = 0.0) -> Task:
    """Perceptron over standardised signal samples (``signal`` array, integer ``label``).

    Training adds normal ``noise`` to the samples, drawn anew but reproducibly at every
    step, so that the network doesn't learn single segments by heart.
    """

    def features(pdf):
        return (np.stack(pdf["signal"].to_numpy()).astype(float) - mean) / scale

    def loss_grad(p, pdf):
        x = features(pdf)
        if noise:
            seed = zlib.crc32(x[:1].tobytes(), zlib.crc32(p["b2"].tobytes()))
            x = x + noise * np.random.default_rng(seed).standard_normal(x.shape)
        return nn.mlp_loss_grad(p, x, pdf["label"].to_numpy().astype(int))

    def forward(p, pdf):
        prob, y = nn.mlp_forward(p, features(pdf)), pdf["label"].to_numpy().astype(int)
        return float(-np.log(np.clip(prob[np.arange(len(y)), y], 1e-300, None)).sum()), prob

    def correct(prob, pdf):
        return float((prob.argmax(1) == pdf["label"].to_numpy()).sum())

    return Task(loss_grad, forward, correct, ["signal", "label"])


def visit_task() -> Task:
    """Recurrent network over ``visits`` (array of code-id arrays), binary ``label``."""

    def visits(pdf):
        return [[list(v) for v in seq] for seq in pdf["visits"]]

    def loss_grad(p, pdf):
        return nn.visit_rnn_loss_grad(p, visits(pdf), pdf["label"].to_numpy().astype(float))

    def forward(p, pdf):
        prob, y = nn.visit_rnn_forward(p, visits(pdf)), pdf["label"].to_numpy().astype(float)
        return float(-np.log(np.where(y == 1, prob, 1 - prob) + 1e-12).sum()), prob

    def correct(prob, pdf):
        return float(((prob > 0.5).astype(int) == pdf["label"].to_numpy()).sum())

    return Task(loss_grad, forward, correct, ["visits", "label"])
