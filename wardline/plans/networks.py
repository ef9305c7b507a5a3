"""Neural-network jobs: five-class signal segments and visit-sequence mortality.

Rows are split reproducibly by key (train, valid, test), written once, and
then read by every training step and evaluation pass.  Training is
data-parallel (see ``wardline.operators.training``); scoring runs the network
inside tasks on the rows each task holds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import keyed_uniform
from wardline.operators import networks as nn
from wardline.operators import signals as sg
from wardline.operators import training as tr
from wardline.plans import sequences as sp
from wardline.sources import readers as rd
from wardline.sources.tables import load
from wardline.workspace import run_dir, save

SEED = 6250
CLASSES = 5


def _with_split(rows: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """About 20% test, 20% valid, the rest train, by a keyed draw."""
    draw = keyed_uniform(seed, F.col(key))
    return rows.withColumn("split", F.when(draw <= 0.2, "test").when(draw <= 0.4, "valid").otherwise("train"))


# -- signals ------------------------------------------------------------------------

def _signal_data(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    rows = _with_split(rd.read_signals(load(spark, data_dir, "seizure_signals")), "segment")
    filled = sg.fill_missing_samples(rows, rows.where("split = 'train'"))
    return save(filled.select("segment", "signal", "label", "split"), f"{out}/signals")


def _sample_moments(train: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Per-position mean and deviation over training segments (one grouped aggregate)."""
    stats = (
        train.select(F.posexplode("signal").alias("pos", "x"))
        .groupBy("pos").agg(F.avg("x").alias("m"), F.stddev_pop("x").alias("s"))
        .toPandas().sort_values("pos")
    )
    scale = stats["s"].to_numpy()
    return stats["m"].to_numpy(), np.where(scale > 0, scale, 1.0)


def fit_signal_network(spark: SparkSession, data: DataFrame, hidden: int = 16, epochs: int = 20,
                       steps_per_epoch: int = 8, lr: float = 0.02, noise: float = 0.0):
    """(params, mean, scale, curve, best epoch) of the perceptron on the 'train' rows."""
    train_rows = data.where(F.col("split") == "train")
    mean, scale = _sample_moments(train_rows)
    task = tr.signal_task(mean, scale, noise)
    init = nn.mlp_init(len(mean), hidden, CLASSES, SEED)
    slices = f"{run_dir(spark, 'signal_training')}/slices"
    curve, history = tr.train(train_rows, data, task, init, slices, epochs, steps_per_epoch, lr, key="segment")
    best = tr.best_epoch(curve)
    return history[best - 1], mean, scale, curve, best


def score_signals(signals: DataFrame, network: str, params: dict, mean=None, scale=None, layers: int = 2) -> DataFrame:
    """(segment, label, probabilities, prediction) from a supplied network.

    ``network`` is 'mlp', 'conv' or 'rnn'; samples are standardised by ``mean``
    and ``scale`` when given.
    """
    spark = signals.sparkSession
    shapes = {k: v.shape for k, v in params.items()}
    shared = spark.sparkContext.broadcast(nn.flatten(params))
    centre = np.zeros(1) if mean is None else np.asarray(mean)
    spread = np.ones(1) if scale is None else np.asarray(scale)

    def run(batches):
        p = nn.unflatten(shared.value, shapes)
        for pdf in batches:
            if pdf.empty:
                continue
            x = (np.stack(pdf["signal"].to_numpy()).astype(float) - centre) / spread
            if network == "mlp":
                prob = nn.mlp_forward(p, x)
            elif network == "conv":
                prob = nn.conv_forward(p, x, layers)
            else:
                prob = nn.signal_rnn_forward(p, x)
            yield pd.DataFrame({
                "segment": pdf["segment"], "label": pdf["label"].astype("int32"),
                "probabilities": list(prob), "prediction": prob.argmax(1).astype("int32"),
            })

    return signals.select("segment", "signal", "label").mapInPandas(
        run, "segment string, label int, probabilities array<double>, prediction int"
    )


def signal_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete segment scored by the perceptron fitted on the training segments."""
    out = run_dir(spark, "signal_score")
    data = _signal_data(spark, data_dir, out)
    params, mean, scale, _, _ = fit_signal_network(spark, data)
    return score_signals(data, "mlp", params, mean, scale)


# -- visit sequences ----------------------------------------------------------------

def _sequence_data(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, int]:
    seqs, vocab = sp._sequences(spark, data_dir, out)
    data = save(_with_split(seqs, "patient_id"), f"{out}/sequences")
    return data, int(vocab.count())


def fit_sequence_network(spark: SparkSession, data: DataFrame, n_codes: int, embed: int = 32, hidden: int = 16,
                         epochs: int = 10, steps_per_epoch: int = 4, lr: float = 0.01):
    """(params, curve, best epoch) of the visit network; best = first epoch with top valid accuracy."""
    train_rows = data.where(F.col("split") == "train")
    init = nn.visit_rnn_init(max(n_codes, 1), embed, hidden, SEED)
    slices = f"{run_dir(spark, 'sequence_training')}/slices"
    curve, history = tr.train(train_rows, data, tr.visit_task(), init, slices, epochs, steps_per_epoch, lr,
                              key="patient_id")
    best = tr.best_epoch(curve)
    return history[best - 1], curve, best


def score_sequences(sequences: DataFrame, params: dict) -> DataFrame:
    """(patient_id, label, probability, prediction) from a supplied visit network."""
    spark = sequences.sparkSession
    shapes = {k: v.shape for k, v in params.items()}
    shared = spark.sparkContext.broadcast(nn.flatten(params))

    def run(batches):
        p = nn.unflatten(shared.value, shapes)
        for pdf in batches:
            if pdf.empty:
                continue
            prob = nn.visit_rnn_forward(p, [[list(v) for v in seq] for seq in pdf["visits"]])
            yield pd.DataFrame({"patient_id": pdf["patient_id"], "label": pdf["label"].astype("int32"),
                                "probability": prob, "prediction": (prob > 0.5).astype("int32")})

    return sequences.select("patient_id", "label", "visits").mapInPandas(
        run, "patient_id long, label int, probability double, prediction int"
    )


def _params_frame(spark: SparkSession, params: dict) -> DataFrame:
    rows = [(k, [int(x) for x in v.shape], [float(x) for x in v.ravel()]) for k, v in sorted(params.items())]
    return spark.createDataFrame(rows, "name string, shape array<int>, value array<double>")


def _curve_frame(spark: SparkSession, network: str, curve: list, best: int) -> DataFrame:
    rows = [(network, e, s, loss, acc, e == best) for e, s, loss, acc in curve]
    return spark.createDataFrame(rows, "network string, epoch int, split string, loss double, accuracy double, best boolean")


def sequence_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every patient's visit sequence scored by the network fitted on the training patients."""
    out = run_dir(spark, "sequence_score")
    data, n_codes = _sequence_data(spark, data_dir, out)
    params, _, _ = fit_sequence_network(spark, data, n_codes)
    return score_sequences(data, params).select("patient_id", "label", "probability")


def sequence_mortality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test patients scored with the best-validation epoch; writes its parameters and the curve."""
    out = run_dir(spark, "sequence_mortality_model")
    data, n_codes = _sequence_data(spark, data_dir, out)
    params, curve, best = fit_sequence_network(spark, data, n_codes)
    save(_params_frame(spark, params), f"{out}/best_params")
    save(_curve_frame(spark, "visit_rnn", curve, best), f"{out}/learning_curve")
    scored = score_sequences(data.where(F.col("split") == "test"), params)
    return save(scored, f"{out}/test_predictions")


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss and accuracy per epoch and split for both networks; ``best`` marks the kept epoch."""
    out = run_dir(spark, "learning_curve")
    signals = _signal_data(spark, data_dir, out)
    _, _, _, s_curve, s_best = fit_signal_network(spark, signals)
    seqs, n_codes = _sequence_data(spark, data_dir, out)
    _, q_curve, q_best = fit_sequence_network(spark, seqs, n_codes)
    return _curve_frame(spark, "signal_mlp", s_curve, s_best).unionByName(
        _curve_frame(spark, "visit_rnn", q_curve, q_best)
    )
