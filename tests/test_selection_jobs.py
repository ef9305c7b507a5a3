"""Known answers for code filters, cohort selection, bag shares and missing signal samples."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wardline.operators import phenotype as ph
from wardline.operators import sampling as sa
from wardline.operators import signals as sg
from wardline.plans import classification, linear_models, sequences


def test_code_filter_compares_whole_codes_and_prefixes(spark):
    rows = spark.createDataFrame([("v77.1 ",), ("648.01",), ("250",), ("250.1",), ("250.1",), (None,)], "code string")
    codes = spark.createDataFrame([("V77.1",), ("648",), ("V77.1",)], "code string")
    kept = ph.filter_codes(rows, "code", codes, ["250."]).collect()
    assert sorted(r.code for r in kept) == ["250.1", "250.1", "v77.1 "]
    assert ph.filter_codes(rows, "code", codes.limit(0), []).count() == 0


def test_cohort_selection_ignores_null_ids(spark):
    cohort = lambda *ids: spark.createDataFrame([(i,) for i in ids], "Member_ID string")
    chosen = ph.cohort_select([cohort("1", "2", "3", None), cohort("3", "2", "2", None)], [cohort("2", None)])
    assert [r.Member_ID for r in chosen.collect()] == ["3"]


@pytest.mark.parametrize("patients", [1_000, 1_499, 20_000])
def test_every_bag_holds_its_share(spark, patients):
    rows = spark.range(patients).withColumnRenamed("id", "patient_id")
    shares = [r["count"] / patients for r in sa.bag_samples(rows).groupBy("model_id").count().collect()]
    assert len(shares) == 5 and all(abs(s - 0.4) <= 0.02 for s in shares)


def test_missing_samples_take_the_known_mean(spark):
    rows = spark.createDataFrame([(1, [1.0, None]), (2, [3.0, None]), (3, [None, 5.0])], "id int, signal array<double>")
    filled = sg.fill_missing_samples(rows, rows.where("id < 3")).orderBy("id").collect()
    assert [r.signal for r in filled] == [[1.0, 0.0], [3.0, 0.0], [2.0, 5.0]]


def test_every_test_segment_is_classified_despite_gaps(spark, small_dir, tmp_path):
    """A gap in every segment, made for the test, costs no row."""
    signals = spark.read.parquet(os.path.join(small_dir, "seizure_signals.parquet"))
    gap = F.when(F.crc32("segment") % 2 == 0, F.lit(None)).otherwise(F.col("X1")).cast("float")
    other = F.when(F.crc32("segment") % 2 == 1, F.lit(None)).otherwise(F.col("X2")).cast("float")
    signals.withColumn("X1", gap).withColumn("X2", other).write.parquet(f"{tmp_path}/seizure_signals.parquet")
    whole = classification.mlp_classifier(spark, small_dir).select("segment")
    gaps = classification.mlp_classifier(spark, str(tmp_path)).select("segment")
    assert gaps.count() == whole.count() > 0


def test_prediction_files_hold_equal_patients_and_exact_probabilities(spark, small_dir):
    rows = linear_models.export_predictions(spark, small_dir)
    scored = linear_models.linear_score(spark, small_dir)
    assert rows.where("hard_label != cast(soft_label > 0.5 as int)").count() == 0
    assert rows.join(scored, "patient_id").where("soft_label = probability").count() == rows.count() == scored.count()


def test_padded_batches_keep_visits_and_equal_lengths(spark, small_dir):
    rows = sequences.padded_batches(spark, small_dir).toPandas()
    for _, batch in rows.groupby("batch"):
        assert len(batch) <= 32 and batch.padded.map(len).nunique() == 1
        assert batch.sort_values(["length", "patient_id"], ascending=[False, True]).position.tolist() == list(range(len(batch)))
    assert (rows.padded.map(len) >= rows.length).all()


def test_stored_models_score_as_before(spark, small_dir):
    rows = linear_models.model_store_round_trip(spark, small_dir).collect()
    assert rows and {r.model for r in rows} == {"sgd", "ensemble"}
    assert len({(r.model, r.patient_id) for r in rows}) == len(rows)
    assert all(r.probability == r.reloaded_probability for r in rows)
