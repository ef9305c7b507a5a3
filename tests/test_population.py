"""Patient register, survival, code risk and ordered exports, against SQL and worked examples."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from compare import assert_same
from conftest import duck
from wardline.operators import population as po
from wardline.plans import mortality, population
from wardline.plans import population_sql as sql
from wardline.sources import files


@pytest.mark.parametrize("job,statement", [
    (population.patient_registry, sql.PATIENT_REGISTRY_SQL),
    (population.survival_by_diagnosis, sql.SURVIVAL_BY_DIAGNOSIS_SQL),
    (mortality.code_risk, sql.CODE_RISK_SQL),
], ids=["registry", "survival", "code_risk"])
def test_matches_sql(spark, sf_dir, job, statement):
    assert_same(job(spark, sf_dir), duck(sf_dir).sql(statement))


def test_member_ids_that_are_no_whole_numbers_are_set_aside(spark):
    from pyspark.sql import functions as F

    rows = spark.createDataFrame([(" 007 ",), ("7",), ("7.5",), ("x",), ("",), (None,), ("9" * 30,)], "m string")
    records, aside = po.split_feeds({"visits": (rows, F.col("m"), F.lit(None).cast("date"))})
    assert [r.patient_id for r in records.collect()] == [7, 7]
    assert {r.member for r in aside.collect()} == {"7.5", "x", "", None, "9" * 30} and aside.first().feed == "visits"


def test_survival_counts_the_living_while_they_are_seen(spark):
    times = spark.createDataFrame([("a", 5, True), ("a", 5, False), ("a", 8, True), ("b", 3, False)], "g string, days int, died boolean")
    got = [tuple(r) for r in po.survival_curve(times, "g").orderBy("days").collect()]
    assert [r[:4] for r in got] == [("a", 5, 3, 1), ("a", 8, 1, 1)]
    assert [r[4] for r in got] == pytest.approx([2 / 3, 0])


def test_code_risk_of_a_worked_example(spark):
    rows = [(p, int(p < 30 or 100 <= p < 110), "all") for p in range(200)]
    rows += [(p, label, "half") for p, label, _ in rows if p < 100]
    got = {r.event_id: r for r in po.code_risk(spark.createDataFrame(rows, "patient_id long, label int, event_id string")).collect()}
    assert (got["half"].n_patients, got["half"].n_deceased) == (100, 30)
    assert (got["half"].risk_ratio, got["half"].chi_square) == pytest.approx((3.0, 12.5))
    assert (got["all"].risk_ratio, got["all"].chi_square) == (None, None)


def test_an_export_replaces_the_earlier_one_and_comes_back_unchanged(spark, monkeypatch):
    monkeypatch.setattr(files, "FILE_RECORDS", 7)
    path = f"{tempfile.mkdtemp(prefix='wardline-export-')}/t"
    odd = [None, "", " ", " a ", ",", '"', '""', "\\", '\\"', "a\nb", "a\r\nb", "\r", "\n", "é漢", "null", "NaN", "\\N", "#x", "\t", "a,\"b\"\n", "'"]
    numbers = [None, float("nan"), 0.1 + 0.2, -0.0, 1e-300, float("inf"), float("-inf"), 1 / 3]
    rows = [(i, t, numbers[i % len(numbers)]) for i, t in enumerate(odd * 3)] + [(0, None, None)]
    table = spark.createDataFrame(rows, "id long, text string, x double")
    order = ["id", "text", "x"]
    for header, sep in ((False, ","), (True, "|")):
        files.write_table(table.limit(50), path, sep, header)
        files.write_table(table.repartition(5), path, sep, header, order)
        got = files.read_table(spark, path, table.schema, sep, header).orderBy("line_no").collect()
        assert [r.line_no for r in got] == list(range(1, len(rows) + 1))
        assert [repr(tuple(r)[1:]) for r in got] == [repr(tuple(r)) for r in table.orderBy(*order).collect()]


def test_exported_events_keep_their_order(spark, small_dir):
    got = [tuple(r)[1:] for r in mortality.export_aligned_events(spark, small_dir).orderBy("line_no").collect()]
    want = mortality.align_events(spark, small_dir).orderBy("patient_id", "event_id", "time_difference", "value").collect()
    assert list(map(repr, got)) == [repr(tuple(r)) for r in want] and got


def test_tasks_of_the_register_count_a_bounded_number_of_records(spark, monkeypatch, capsys):
    monkeypatch.setattr(po, "TASK_RECORDS", 10)
    records = spark.range(95).selectExpr("id % 3 as patient_id", "date_add(date'2020-01-01', cast(id as int)) as day")
    patients = spark.createDataFrame([], "subject_id long, sex string, dob string, dod string")
    outcomes = spark.createDataFrame([(1, dt.date(2020, 4, 1), 1)], "patient_id long, timestamp date, label int")
    register = po.patient_registry(patients, outcomes, records)
    register.explain()
    assert capsys.readouterr().out.count(", 10), REPARTITION_BY_NUM") == 3
    assert {r.patient_id: (r.n_records, r.n_after_death) for r in register.collect()} == {0: (32, 0), 1: (32, 1), 2: (31, 0)}
