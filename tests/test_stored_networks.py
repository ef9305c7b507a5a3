"""Stored networks: scores from the store, and their quality on rows not learnt from."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline.operators import metrics as me
from wardline.plans import sequences, signals
from wardline.plans import stored_networks as store
from wardline.workspace import run_dir


def test_parameters_survive_storing_and_replace_earlier_ones(spark):
    path = f"{run_dir(spark, 'test_store')}/network"
    store.save_network(spark, {"old": np.ones(3)}, path)
    params = {"w": np.array([[0.1, -2.5e-300], [1 / 3, 7.0]]), "b": np.zeros(1)}
    store.save_network(spark, params, path)
    back = store.load_network(spark, path)
    assert back.keys() == params.keys() and all((back[k] == params[k]).all() for k in params)


def test_gaps_and_odd_lengths_take_the_means(spark):
    rows = spark.createDataFrame([(1, [1.0, None, float("nan"), 4.0]), (2, [5.0]), (3, [])], "segment_id long, signal array<float>")
    got = {r.segment_id: r.signal for r in store._filled(rows, np.array([10.0, 20.0, 30.0])).collect()}
    assert got == {1: [1.0, 20.0, 30.0], 2: [5.0, 20.0, 30.0], 3: [10.0, 20.0, 30.0]}


def test_stored_networks_score_alike_and_well(spark, sf_dir):
    scored = store.stored_network_scores(spark, sf_dir).cache()
    apart = F.aggregate(F.zip_with("probabilities", "reloaded_probabilities", lambda a, b: F.abs(a - b)), F.lit(0.0), lambda s, x: s + x)
    assert scored.agg(F.max(apart)).first()[0] < 1e-9
    segments = spark.read.parquet(f"{sf_dir}/signal_segments.parquet")
    own = scored.where("network = 'signal'").join(segments, F.col("id") == F.col("segment_id"))
    assert own.count() == segments.count()
    assert own.where("split = 'test'").agg(F.avg((F.col("prediction") == F.col("y") - 1).cast("int"))).first()[0] >= 0.75
    patients = sequences.visit_sequence_etl(spark, sf_dir).select("patient_id", "label")
    risk = scored.where("network = 'sequence'").join(patients, F.col("id") == F.col("patient_id"))
    assert risk.count() == patients.count()
    assert me.roc_auc(risk.withColumn("probability", F.col("probabilities")[1])).first().auc >= 0.6


def test_visit_network_is_judged_on_unseen_patients(spark, sf_dir):
    scored = store.sequence_model_quality(spark, sf_dir)
    shares = {r.split: r["count"] / scored.count() for r in scored.groupBy("split").count().collect()}
    assert shares["test"] == pytest.approx(0.2, abs=0.02) and shares["validation"] == pytest.approx(0.2, abs=0.02)
    assert me.roc_auc(scored.where("split = 'test'")).first().auc >= 0.6


def test_signals_are_as_wide_as_their_columns(spark):
    folder = run_dir(spark, "test_signals")
    spark.createDataFrame([("a", 1.0, 2.0, 3)], "segment string, X1 float, X2 float, y int").write.parquet(f"{folder}/seizure_signals.parquet")
    assert [(r.signal, r.label) for r in signals.read_signals(spark, folder).collect()] == [([1.0, 2.0], 2)]
