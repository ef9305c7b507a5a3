"""Each feed row gets the first outcome that applies, and no row is lost or repeated."""

from __future__ import annotations

from collections import Counter

from wardline.plans import feed_audit
from wardline.sources.tables import load


def _outcomes(rows):
    return Counter(r.outcome for r in rows.collect())


def test_diagnoses_of_unknown_visits_come_first(spark):
    visits = spark.createDataFrame([("a",), ("a",), ("b",)], "Encounter_ID string")
    rows = spark.createDataFrame([("a", "1"), ("a", "1"), ("b", None), ("c", None), ("A", "1")], "Encounter_ID string, code string")
    found = feed_audit.audit_diagnoses(rows, visits, "Encounter_ID", "code")
    assert found.columns == ["Encounter_ID", "code", "outcome"]
    assert _outcomes(found) == {"sound": 2, "no_code": 1, "no_visit": 2}


def test_labs_and_orders_without_number_or_time(spark):
    day = "2101-02-03T04:05:06Z"
    labs = spark.createDataFrame(
        [("110 mg/dL", day), ("1,234.5", None), ("pending", None), ("NaN", day), (None, day)], "Numeric_Result string, Date_Resulted string")
    assert _outcomes(feed_audit.audit_labs(labs)) == {"sound": 1, "no_time": 1, "no_number": 3}
    orders = spark.createDataFrame([(day,), ("soon",), (None,)], "Order_Date string")
    assert _outcomes(feed_audit.audit_medications(orders)) == {"sound": 1, "no_time": 2}


def test_counts_add_up_to_each_feed(spark, small_dir):
    total = Counter()
    for row in feed_audit.clinical_feed_audit(spark, small_dir).collect():
        total[row.feed] += row.n_rows
    assert total == {feed: load(spark, small_dir, feed).count() for feed in total} and len(total) == 4
