"""Networks that are trained once, stored as tables and scored from the store.

A stored network is a table of named parameters; the signal network's holds the
training means and deviations of the samples too, and the visit network comes with
its code vocabulary.  Scoring reads these tables and trains nothing.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import keyed_uniform
from wardline.functions.ranking import with_row_number
from wardline.operators import metrics as me
from wardline.plans import networks as nets
from wardline.plans import sequences as sp
from wardline.sources.tables import SIGNAL_WIDTH, load
from wardline.workspace import run_dir, save

FOLDS = 5
#: Hidden units of the signal perceptron; fewer do worse on the validation segments, more hardly better.
SIGNAL_UNITS = 128
#: Noise added to the standardised samples in training; chosen on the validation segments too.
SIGNAL_NOISE = 0.7


def save_network(spark: SparkSession, params: dict, path: str) -> None:
    """Store named parameters of any shape, replacing those stored before."""
    save(nets._params_frame(spark, params), path)


def load_network(spark: SparkSession, path: str) -> dict:
    return {r["name"]: np.array(r["value"]).reshape(r["shape"]) for r in spark.read.parquet(path).collect()}


# -- signal segments ------------------------------------------------------------------

def _filled(segments: DataFrame, means: np.ndarray) -> DataFrame:
    """Signals of full width; samples that are missing or not a number take the mean at their place."""
    filler = F.array(*[F.lit(float(m)) for m in means])

    def sample(i):
        x = F.get("signal", i).cast("double")
        return F.coalesce(F.when(~F.isnan(x), x), F.get(filler, i))

    return segments.withColumn("signal", F.transform(F.sequence(F.lit(0), F.lit(len(means) - 1)), sample))


def train_signal_network(spark: SparkSession, segments: DataFrame, path: str) -> dict:
    """Train on the 'train' segments, keep the epoch that is best on 'validation', and store it."""
    known = segments.where(F.col("split").isin("train", "validation") & F.col("y").between(1, 5)).select(
        F.col("segment_id").cast("string").alias("segment"), "signal", (F.col("y") - 1).cast("int").alias("label"),
        F.when(F.col("split") == "train", "train").otherwise("valid").alias("split"))
    samples = known.where("split = 'train'").select(F.posexplode("signal").alias("at", "x")).where(~F.isnan("x"))
    found = dict(samples.groupBy("at").agg(F.avg("x")).collect())
    means = np.array([found.get(i, 0.0) for i in range(SIGNAL_WIDTH)])
    data = save(_filled(known, means), f"{path}-samples")
    params, mean, scale, _, _ = nets.fit_signal_network(spark, data, hidden=SIGNAL_UNITS, noise=SIGNAL_NOISE)
    stored = params | {"mean": mean, "scale": scale, "filler": means}
    save_network(spark, stored, path)
    return stored


def score_segments(segments: DataFrame, network: dict) -> DataFrame:
    """(id, probabilities, prediction) of every segment, gaps and odd lengths included."""
    own = {k: v for k, v in network.items() if k not in ("mean", "scale", "filler")}
    rows = _filled(segments, network["filler"]).select(F.col("segment_id").cast("string").alias("segment"), "signal", F.lit(0).alias("label"))
    return nets.score_signals(rows, "mlp", own, network["mean"], network["scale"]).select(
        F.col("segment").cast("long").alias("id"), "probabilities", "prediction")


# -- visit sequences -------------------------------------------------------------------

def _split_patients(sequences: DataFrame, seed: int = nets.SEED) -> DataFrame:
    """A fifth of the patients each for test and validation, in a fixed random order."""
    order = [keyed_uniform(seed, F.col("patient_id")), F.col("patient_id")]
    place = with_row_number(sequences.select("patient_id"), order, "place").withColumn("place", F.col("place") % FOLDS)
    split = F.when(F.col("place") == 0, "test").when(F.col("place") == 1, "valid").otherwise("train")
    return sequences.join(place.select("patient_id", split.alias("split")), "patient_id")


def train_visit_network(spark: SparkSession, data_dir: str, path: str) -> tuple[DataFrame, dict]:
    """Store the network and its vocabulary; returns the split sequences and the parameters."""
    sequences, vocabulary = sp._sequences(spark, data_dir, path)
    data = save(_split_patients(save(sequences, f"{path}/sequences")), f"{path}/split")
    params, _, _ = nets.fit_sequence_network(spark, data, vocabulary.count())
    save_network(spark, params, f"{path}/parameters")
    return data, params


def sequence_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every patient with split, probability of death and prediction; writes accuracy and ROC AUC per split."""
    out = run_dir(spark, "sequence_model_quality")
    data, _ = train_visit_network(spark, data_dir, f"{out}/network")
    split = data.select("patient_id", F.when(F.col("split") == "valid", "validation").otherwise(F.col("split")).alias("split"))
    scored = nets.score_sequences(data, load_network(spark, f"{out}/network/parameters"))
    scored = save(scored.join(split, "patient_id").select("patient_id", "label", "split", "probability", "prediction"), f"{out}/scores")
    quality = []
    for name in ("train", "validation", "test"):
        own = scored.where(F.col("split") == name)
        accuracy = own.agg(F.avg((F.col("prediction") == F.col("label")).cast("int")).alias("accuracy"))
        quality.append(me.roc_auc(own).crossJoin(accuracy).withColumn("split", F.lit(name)))
    save(reduce(DataFrame.unionByName, quality), f"{out}/quality")
    return scored


def stored_network_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments and patients scored by fresh networks and by the same ones read back from their store."""
    out = run_dir(spark, "stored_network_scores")
    segments, parts = load(spark, data_dir, "signal_segments"), []
    fresh = train_signal_network(spark, segments, f"{out}/signal")
    data, params = train_visit_network(spark, data_dir, f"{out}/visits")

    def visits(network: dict) -> DataFrame:
        p = F.col("probability")
        return nets.score_sequences(data, network).select(
            F.col("patient_id").alias("id"), F.array(1 - p, p).alias("probabilities"), "prediction")

    for name, before, after in (
        ("signal", score_segments(segments, fresh), score_segments(segments, load_network(spark, f"{out}/signal"))),
        ("sequence", visits(params), visits(load_network(spark, f"{out}/visits/parameters"))),
    ):
        reloaded = after.select("id", "prediction", F.col("probabilities").alias("reloaded_probabilities"))
        parts.append(before.drop("prediction").join(reloaded, "id").select(
            F.lit(name).alias("network"), "id", "prediction", "probabilities", "reloaded_probabilities"))
    return parts[0].unionByName(parts[1])
