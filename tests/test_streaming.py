"""Incremental k-means and streaming logistic regression over file streams."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from wardline.streaming import kmeans as sk
from wardline.streaming.state import CommittedState, stage_as_files
from wardline.workspace import run_dir


def _points(spark, n=40, dim=3, seed=1):
    rng = np.random.default_rng(seed)
    rows = [(f"p{i:03d}", [float(x) for x in rng.normal(size=dim) + (5 if i % 2 else -5)]) for i in range(n)]
    return spark.createDataFrame(rows, "Member_ID string, components array<double>")


def test_streaming_kmeans_weights_and_restart(spark):
    out = run_dir(spark, "test_stream_kmeans")
    points = _points(spark)
    first = points.where("Member_ID < 'p020'")
    second = points.where("Member_ID >= 'p020'")
    source = f"{out}/source"
    stage_as_files(first, source, "Member_ID", 2)
    sk.streaming_kmeans(spark, source, f"{out}/run", dim=3)
    stage_as_files(second, source, "Member_ID", 2)
    state = sk.streaming_kmeans(spark, source, f"{out}/run", dim=3).collect()
    assert sum(r.weight for r in state) == pytest.approx(1.5 + 40)
    # The same files in one uninterrupted run reach the same state.
    one = run_dir(spark, "test_stream_kmeans_one")
    stage_as_files(first, f"{one}/source", "Member_ID", 2)
    stage_as_files(second, f"{one}/source", "Member_ID", 2)
    again = sk.streaming_kmeans(spark, f"{one}/source", f"{one}/run", dim=3).collect()
    for a, b in zip(sorted(state), sorted(again)):
        assert np.allclose(a.centre, b.centre) and a.weight == pytest.approx(b.weight)
    assigned = spark.read.parquet(f"{out}/run/assignments")
    assert assigned.count() == 40


def test_staged_files_are_bounded_and_continue_each_other(spark):
    folder = f"{run_dir(spark, 'test_stage')}/source"
    rows = spark.range(300).selectExpr("id % 100 as patient_id", "id as value")
    stage_as_files(rows, folder, "patient_id", 2, file_rows=60)
    stage_as_files(rows.withColumn("patient_id", F.col("patient_id") + 100), folder, "patient_id", 2)
    files = spark.read.parquet(folder).groupBy("_metadata.file_path").agg(
        F.min("_metadata.file_modification_time").alias("at"), F.min("patient_id").alias("first"),
        F.max("patient_id").alias("last"), F.count("value").alias("rows")).orderBy("at").collect()
    assert [(f["first"], f["last"], f["rows"]) for f in files] == [
        *((i, i + 19, 60) for i in range(0, 100, 20)), (100, 149, 150), (150, 199, 150)]


def test_replayed_batch_is_not_applied_twice(spark):
    out = run_dir(spark, "test_replay")
    step = sk.kmeans_batch_step(spark, out, k=2, dim=3)
    batch = _points(spark, n=10)
    step(batch, 0)
    state = CommittedState(spark, f"{out}/state", sk.STATE_SCHEMA)
    before = sorted(state.last()[1].collect())
    step(batch, 0)
    assert sorted(state.last()[1].collect()) == before
    assert sum(r.weight for r in before) == pytest.approx(1.0 + 10)
