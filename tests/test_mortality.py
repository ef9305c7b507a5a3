"""Mortality jobs against their reference SQL and hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from conftest import duck
from wardline.operators import cohorts as co
from wardline.operators import features as fe
from wardline.plans import mortality as m
from wardline.plans import mortality_sql as q
from wardline.sources.tables import EVENTS, OUTCOMES

CASES = [
    (m.read_outcomes, q.READ_OUTCOMES_SQL),
    (m.alive_events, q.ALIVE_EVENTS_SQL),
    (m.deceased_events, q.DECEASED_EVENTS_SQL),
    (m.index_dates, q.INDEX_DATES_SQL),
    (m.align_events, q.ALIGN_EVENTS_SQL),
    (m.observation_window, q.OBSERVATION_WINDOW_SQL),
    (m.drop_missing_values, q.DROP_MISSING_VALUES_SQL),
    (m.aggregate_events, q.AGGREGATE_EVENTS_SQL),
    (m.build_vocabulary, q.BUILD_VOCABULARY_SQL),
    (m.encode_features, q.ENCODE_FEATURES_SQL),
    (m.max_scale, q.MAX_SCALE_SQL),
    (m.label_samples, q.LABEL_SAMPLES_SQL),
    (m.mortality_feature_etl, q.MORTALITY_FEATURE_ETL_SQL),
    (m.assemble_vectors, q.ASSEMBLE_VECTORS_SQL),
    (m.event_count_stats, q.EVENT_COUNT_STATS_SQL),
    (m.encounter_count_stats, q.ENCOUNTER_COUNT_STATS_SQL),
    (m.record_length_stats, q.RECORD_LENGTH_STATS_SQL),
    (m.event_statistics_report, q.EVENT_STATISTICS_REPORT_SQL),
    (m.top_codes, q.TOP_CODES_SQL),
    (m.read_event_log, q.READ_EVENT_LOG_SQL),
    (m.kfold_folds, q.KFOLD_FOLDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir).sql(sql))


def test_read_svmlight_round_trip(spark, sf_dir):
    assert_same(m.read_svmlight(spark, sf_dir), duck(sf_dir).sql(q.READ_SVMLIGHT_SQL), digits=3)


def _events(spark, rows):
    return spark.createDataFrame(rows, EVENTS)


def test_window_edges_and_missing_index(spark):
    day = dt.date(2120, 1, 1)
    rows = [
        (1, "DIAG1", None, day - dt.timedelta(days=2001), 1.0),
        (1, "DIAG1", None, day - dt.timedelta(days=2000), 1.0),
        (1, "DIAG2", None, day, 1.0),
        (2, "LAB1", None, day, None),
        (2, "LAB1", None, day - dt.timedelta(days=3), 5.0),
    ]
    events = _events(spark, rows)
    deaths = co.read_outcomes(spark.createDataFrame([(1, day + dt.timedelta(days=30), 1)], OUTCOMES))
    index = {r.patient_id: r.index_date for r in co.index_dates(events, deaths).collect()}
    assert index == {1: day, 2: day}  # patient 2's last event has a NULL value and still counts
    kept = co.observation_window(events, co.index_dates(events, deaths)).where("patient_id = 1").collect()
    assert sorted(r.event_date for r in kept) == [day - dt.timedelta(days=2000), day]


def test_max_scale_two_and_five(spark):
    enc = spark.createDataFrame([(1, 7, 2.0), (2, 7, 5.0), (3, 8, 0.0)], "patient_id long, idx int, value double")
    got = {r.patient_id: r.value for r in fe.max_scale(enc).collect()}
    assert got == {1: 0.4, 2: 1.0, 3: 0.0}


def test_median_interpolates(spark):
    prof = spark.createDataFrame([(1, "alive", 1, 1, 6), (2, "alive", 1, 1, 2116)],
                                 "patient_id long, cohort string, n_events long, n_days long, length long")
    row = co.record_length_stats(prof).first()
    assert row.median_length == 1061.0 and row.avg_length == 1061.0


def test_outcomes_ignore_label_zero_and_repeats(spark):
    raw = spark.createDataFrame([(1, dt.date(2120, 1, 5), 1), (1, dt.date(2120, 3, 1), 1), (2, dt.date(2120, 1, 1), 0)], OUTCOMES)
    rows = co.read_outcomes(raw).collect()
    assert [(r.patient_id, r.outcome_date) for r in rows] == [(1, dt.date(2120, 1, 5))]


def test_alive_and_deceased_partition(spark, small_dir):
    events = m.load(spark, small_dir, "patient_events")
    total = events.count()
    assert m.alive_events(spark, small_dir).count() + m.deceased_events(spark, small_dir).count() == total


def test_svmlight_line_format(spark):
    from wardline.sources.svmlight import svmlight_lines

    vec = spark.createDataFrame(
        [(5, 1, [(2, 0.5), (0, 1.0 / 3)])], "patient_id long, label int, features array<struct<idx:int,value:double>>"
    ).withColumn("features", F.array_sort("features"))
    line = svmlight_lines(vec).first().line
    assert line == "1 0:0.333333 2:0.500000 "


def test_a_patient_s_events_are_joined_in_parts(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        events = spark.range(900).selectExpr(
            "id % 2 as patient_id", "concat('c', id % 30) as event_id", "date'2020-01-01' as timestamp", "1.0D as value")
        index = spark.createDataFrame([(0, 1), (1, 0)], "patient_id long, label int").selectExpr("*", "date'2020-01-02' as index_date")
        counts = fe.aggregate_events(co.observation_window(events, index))
        plan = counts._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(patient_id" in plan and plan.count("Exchange hashpartitioning") == 3
        assert counts.count() == 30 and {r.n for r in counts.collect()} == {30}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_index_rows_copied_to_all_parts_are_not_broadcast(spark, tmp_path, capsys):
    events = spark.createDataFrame([(1, "DIAG1", "made up", dt.date(2020, 1, 1), 1.0), (2, "LAB2", "made up", dt.date(2020, 1, 2), 2.0)], EVENTS)
    co.index_dates(events, co.read_outcomes(spark.createDataFrame([], OUTCOMES))).write.parquet(f"{tmp_path}/index")
    joined = co.with_index(events, spark.read.parquet(f"{tmp_path}/index"))
    joined.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert joined.count() == 2
