"""Jobs without a SQL statement: brute-force equivalences and the laws they keep."""

from __future__ import annotations

import numpy as np
import pytest
from wardline.operators import sampling as sa
from wardline.plans import classification as cp
from wardline.plans import linear_models as lm
from wardline.plans import mortality as mo
from wardline.plans import networks as nw


def test_split_and_bags_are_reproducible_and_complete(spark, sf_dir):
    patients = mo._scaled(spark, sf_dir).select("patient_id").distinct()
    n = patients.count()
    first = sorted(sa.train_test_split(patients).collect())
    assert first == sorted(sa.train_test_split(patients).collect())
    assert len(first) == n and len({r.patient_id for r in first}) == n
    share = sum(r.split == "test" for r in first) / n
    assert 0.1 < share < 0.3
    bags = sa.bag_samples(patients).groupBy("model_id").count().collect()
    assert sorted(r.model_id for r in bags) == [1, 2, 3, 4, 5]
    assert all(0.3 < r["count"] / n < 0.5 for r in bags)


def test_grid_marks_the_best_auc(spark, small_dir):
    rows = lm.grid_search(spark, small_dir, etas=(0.01, 0.1), mus=(0.0,)).collect()
    assert len(rows) == 2 and sum(r.is_best for r in rows) == 1
    best = [r for r in rows if r.is_best][0]
    assert best.auc == max(r.auc for r in rows)


def test_classifiers_score_every_test_patient_consistently(spark, sf_dir):
    train, test = cp._vectors(spark, sf_dir)
    want = {r.patient_id for r in test.select("patient_id").collect()}
    for job in (cp.logistic_classifier, cp.tree_classifier):
        rows = job(spark, sf_dir).collect()
        assert {r.patient_id for r in rows} == want
        assert all(r.prediction == int(r.probability > 0.5) for r in rows)
    svm = cp.svm_classifier(spark, sf_dir).collect()
    assert all(r.prediction == int(r.margin > 0) for r in svm)


def test_reports_stay_in_range(spark, sf_dir):
    bench = cp.classifier_benchmark(spark, sf_dir).collect()
    assert {(r.model, r.split) for r in bench} == {(m, s) for m in ("logistic", "svm", "tree") for s in ("train", "test")}
    for r in bench + cp.cross_validation_report(spark, sf_dir).collect():
        assert 0.0 <= r.accuracy <= 1.0 and 0.0 <= r.auc <= 1.0
    forest = cp.forest_test_predictions(spark, sf_dir, trees=10).collect()
    assert forest and all(0.0 <= r.probability <= 1.0 for r in forest)


def test_network_scores_are_distributions(spark, sf_dir):
    signals = nw.signal_score(spark, sf_dir).collect()
    assert signals
    for r in signals:
        assert sum(r.probabilities) == pytest.approx(1.0)
        assert r.prediction == int(np.argmax(r.probabilities))
    seqs = nw.sequence_score(spark, sf_dir).collect()
    assert len({r.patient_id for r in seqs}) == len(seqs)
    assert all(0.0 <= r.probability <= 1.0 for r in seqs)
    curve = nw.learning_curve(spark, sf_dir).collect()
    for network in ("signal_mlp", "visit_rnn"):
        valid = [r for r in curve if r.network == network and r.split == "valid"]
        best = [r for r in valid if r.best]
        assert len(best) == 1
        top = max(r.accuracy for r in valid)
        assert best[0].accuracy == top and best[0].epoch == min(r.epoch for r in valid if r.accuracy == top)
