"""CSV registration and export, the model store, code filters and cohort selection."""

from __future__ import annotations

import datetime as dt
import tempfile
from wardline.operators import phenotype as ph
from wardline.sources import files, readers


def test_register_csv_drops_malformed_rows(spark):
    folder = tempfile.mkdtemp(prefix="wardline-csv-")
    path = f"{folder}/visits.csv"
    with open(path, "w") as f:
        # Made-up rows for the test; the third has a non-numeric count.
        f.write("Member_ID,n\nm1,3\nm2,4\nm3,many\n")
    table = files.register_csv(spark, path, schema="Member_ID string, n int")
    assert sorted(r.Member_ID for r in table.collect()) == ["m1", "m2"]
    assert spark.sql("SELECT sum(n) AS s FROM visits").first().s == 7


def test_write_predictions_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="wardline-pred-")
    scored = spark.createDataFrame([(3, 0.2, 0), (1, 0.9, 1), (2, 0.5, 0)],
                                   "patient_id long, probability double, prediction int")
    files.write_predictions(scored, f"{folder}/soft")
    back = spark.read.option("header", True).csv(f"{folder}/soft").collect()
    assert [(int(r.patient_id), float(r.label)) for r in back] == [(1, 0.9), (2, 0.5), (3, 0.2)]


def test_filter_codes_and_cohort_select(spark):
    rows = spark.createDataFrame([("a", "250.01"), ("b", "401.9"), ("c", "V77.1"), ("d", None)],
                                 "Member_ID string, code string")
    codes = spark.createDataFrame([("401.9",), ("401.9",)], "code string")
    kept = ph.filter_codes(rows, "code", codes, prefixes=("250",))
    assert sorted(r.Member_ID for r in kept.collect()) == ["a", "b"]
    assert sorted(r.Member_ID for r in ph.filter_codes(rows, "code", prefixes=("V",)).collect()) == ["c"]
    a = spark.createDataFrame([("a",), ("b",), ("c",), ("c",)], "Member_ID string")
    b = spark.createDataFrame([("b",), ("c",)], "Member_ID string")
    x = spark.createDataFrame([("c",)], "Member_ID string")
    assert [r.Member_ID for r in ph.cohort_select([a, b], [x]).collect()] == ["b"]


def test_csv_rows_do_not_depend_on_the_columns_read(spark):
    path = f"{tempfile.mkdtemp(prefix='wardline-csv-')}/notes.csv"
    with open(path, "w", newline="") as f:
        # Made-up rows for the test: a quoted line break, a short row, a long row and a wrong type.
        f.write('id,note,n\n1," a ""b"",\r\nc\\",2\n2,short\n3,long,4,5\n4,,\n5,x,many\n')
    table = files.register_csv(spark, path, schema="id long, note string, n int")
    assert [tuple(r) for r in table.orderBy("id").collect()] == [(1, ' a "b",\r\nc\\', 2), (4, None, None)]
    assert table.count() == len(table.select("note").collect()) == len(table.select("id").collect()) == 2


def test_event_log_is_counted_while_bad_rows_are_set_aside(spark):
    day = dt.date(2120, 1, 2)
    rows = [(1, "DIAG1", "x", day, 1.0), (1, "DIAG1", "x", day, 1.0), (2, "LAB2", None, day, float("nan")),
            (None, "DRUG3", "x", day, 1.0), (3, "lab4", "x", day, 1.0), (3, "LAB5", "x", None, 1.0)]
    events = spark.createDataFrame(rows, "patient_id long, event_id string, event_description string, timestamp date, value double")
    folder = tempfile.mkdtemp(prefix="wardline-log-")
    valid, bad = readers.split_event_log(events, folder)
    assert sorted((r.patient_id, r.kind, r.value) for r in valid.where("value is not null").collect()) == [(1, "DIAG", 1.0)] * 2
    assert {r.reason for r in bad.collect()} == {"missing patient_id", "unknown event kind", "missing timestamp"}
    assert [tuple(r) for r in spark.read.parquet(f"{folder}/counts").collect()] == [(6, 3, 3)] and valid.count() == 3
