"""Sequences, signals, linear models and metrics."""

from __future__ import annotations

import numpy as np
import pytest

from compare import assert_same
from conftest import duck
from wardline.operators import metrics as me
from wardline.operators import sequences as sq
from wardline.plans import linear_models as lm
from wardline.plans import linear_models_sql as lq
from wardline.plans import sequences as se
from wardline.plans import sequences_sql as sq_sql
from wardline.plans import signals as si
from wardline.plans import signals_sql as si_sql

CASES = [
    (se.roll_up_icd9, sq_sql.ROLL_UP_ICD9_SQL),
    (se.visit_sequence_etl, sq_sql.VISIT_SEQUENCE_ETL_SQL),
    (se.feature_count, sq_sql.FEATURE_COUNT_SQL),
    (se.visit_matrix, sq_sql.VISIT_MATRIX_SQL),
    (si.read_signals, si_sql.READ_SIGNALS_SQL),
    (si.multiclass_metrics, si_sql.MULTICLASS_METRICS_SQL),
    (si.confusion_matrix, si_sql.CONFUSION_MATRIX_SQL),
    (lm.linear_score, lq.LINEAR_SCORE_SQL),
    (lm.ensemble_score, lq.ENSEMBLE_SCORE_SQL),
    (lm.classification_metrics, lq.CLASSIFICATION_METRICS_SQL),
    (lm.roc_auc, lq.ROC_AUC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir).sql(sql))


def test_roc_curve_has_one_point_per_distinct_score(spark, sf_dir):
    con = duck(sf_dir)
    con.register("scored", lm.linear_score(spark, sf_dir).toPandas())
    assert_same(lm.roc_curve(spark, sf_dir), con.sql(lq.ROC_CURVE_SQL))


def test_classification_metrics_example(spark):
    rows = [(1, 1)] * 3 + [(1, 0)] + [(0, 1)] * 2 + [(0, 0)] * 4
    scored = spark.createDataFrame(rows, "label int, prediction int")
    r = me.classification_metrics(scored).first()
    assert (round(r.accuracy, 6), round(r.auc, 6), round(r.precision, 6), round(r.recall, 6), round(r.f1, 6)) == (
        0.7, round(17 / 24, 6), 0.6, 0.75, round(2 / 3, 6))


def test_purity_examples(spark):
    def table(counts):
        rows, pid = [], 0
        for c, per_label in enumerate(counts):
            for label, n in enumerate(per_label, start=1):
                for _ in range(n):
                    rows.append((str(pid), c, label))
                    pid += 1
        df = spark.createDataFrame(rows, "Member_ID string, cluster int, label int")
        return df.select("Member_ID", "cluster"), df.select("Member_ID", "label")

    a, lab = table([[0, 1, 5], [1, 4, 1], [3, 0, 2]])
    assert abs(me.cluster_purity(a, lab).first().purity - 12 / 17) < 1e-9
    a, lab = table([[0, 53, 10], [0, 1, 60], [0, 16, 0]])
    assert abs(me.cluster_purity(a, lab).first().purity - 129 / 140) < 1e-9


def test_visit_matrix_counts(spark):
    seqs = spark.createDataFrame([(1, 0, [[0, 0, 2], [], [1]])], "patient_id long, label int, visits array<array<int>>")
    got = {(r.visit_no, r.idx): r.n for r in sq.visit_matrix(seqs).collect()}
    assert got == {(0, 0): 2, (0, 2): 1, (2, 1): 1}


def test_icd9_roll_up(spark):
    from pyspark.sql import functions as F
    from wardline.functions.columns import icd9_category

    codes = ["V1046", "V090", "135", "1890", "19889", "E9352", "E935"]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = [r.k for r in df.select(icd9_category(F.col("c")).alias("k")).collect()]
    assert got == ["V10", "V09", "135", "189", "198", "E935", "E935"]
    assert len(set(got)) == 6
