"""Phenotyping jobs against their reference SQL and every rule branch."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same
from conftest import duck
from wardline.operators import phenotype as ph
from wardline.plans import phenotyping as p
from wardline.plans import phenotyping_sql as q

CASES = [
    (p.clean_lab_feed, q.CLEAN_LAB_FEED_SQL),
    (p.conform_medications, q.CONFORM_MEDICATIONS_SQL),
    (p.encounter_diagnoses, q.ENCOUNTER_DIAGNOSES_SQL),
    (p.phenotype_population, q.PHENOTYPE_POPULATION_SQL),
    (p.abnormal_labs, q.ABNORMAL_LABS_SQL),
    (p.first_drug_precedes, q.FIRST_DRUG_PRECEDES_SQL),
    (p.t2dm_phenotype_job, q.T2DM_PHENOTYPE_JOB_SQL),
    (p.phenotype_cases, q.PHENOTYPE_CASES_SQL),
    (p.phenotype_controls, q.PHENOTYPE_CONTROLS_SQL),
    (p.phenotype_summary, q.PHENOTYPE_SUMMARY_SQL),
    (p.domain_features, q.DOMAIN_FEATURES_SQL),
    (p.read_code_list, q.READ_CODE_LIST_SQL),
    (p.filtered_domain_features, q.FILTERED_DOMAIN_FEATURES_SQL),
    (p.latest_records, q.LATEST_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir).sql(sql))


T0 = dt.datetime(2120, 1, 1, 8, 0, 0)


def _label(spark, dx_codes=(), meds=(), labs=()):
    dx = spark.createDataFrame([("p", "e", T0, c, 1) for c in dx_codes] or [("x", "e", T0, "000", 1)],
                               "Member_ID string, Encounter_ID string, dx_time timestamp, code string, sequence int")
    md = spark.createDataFrame([("p", t, d) for d, t in meds] or [("x", T0, "none")],
                               "Member_ID string, order_time timestamp, drug_name string")
    lb = spark.createDataFrame([("p", T0, n, v) for n, v in labs] or [("x", T0, "none", 1.0)],
                               "Member_ID string, result_time timestamp, result_name string, value double")
    rows = ph.phenotype_labels(ph.patient_flags(dx, md, lb)).where("Member_ID = 'p'").collect()
    return (rows[0].label, rows[0].case_path) if rows else None


def test_case_paths(spark):
    later = T0 + dt.timedelta(days=1)
    assert _label(spark, ["250.00"]) == (1, "a")
    assert _label(spark, ["250.00"], [("lantus", T0)]) == (1, "b")
    assert _label(spark, ["250.00"], [("metformin", T0), ("lantus", later)]) == (1, "c")
    assert _label(spark, ["250.00"], [("metformin", T0), ("lantus", T0)]) == (3, None)
    assert _label(spark, ["250.00", "250.01"]) == (3, None)


def test_control_rules(spark):
    assert _label(spark, labs=[("glucose", 109.0)]) == (2, None)
    assert _label(spark, labs=[("glucose", 110.0)]) == (3, None)
    assert _label(spark, labs=[("glucose", 90.0), ("hba1c", 6.0)]) == (3, None)
    assert _label(spark, ["790.21"], labs=[("glucose", 90.0)]) == (3, None)
    assert _label(spark, labs=[("hba1c", 5.0)]) == (3, None)
    assert _label(spark, labs=[("glucose, csf", 500.0)]) == (2, None)


def test_number_parsing(spark):
    from pyspark.sql import functions as F
    from wardline.functions.columns import parse_number

    df = spark.createDataFrame([("1,234.5",), ("110 mg/dL",), ("pending",), ("<5",), ("NaN",), ("",), (None,)], "t string")
    got = [r.v for r in df.select(parse_number(F.col("t")).alias("v")).collect()]
    assert got == [1234.5, 110.0, None, None, None, None, None]


def test_lab_numbers_are_searched_in_few_places(spark):
    from wardline.sources.readers import clean_lab_feed

    labs = spark.range(3).selectExpr("'1' as Member_ID", "'2120-01-01T00:00:00Z' as Date_Resulted", "'HbA1c' as Result_Name",
                                     "concat(id, ',5 %') as Numeric_Result")
    cleaned = clean_lab_feed(labs)
    assert sorted(r.value for r in cleaned.collect()) == [5.0, 15.0, 25.0]
    plan = cleaned._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.count("regexp_extract(") <= 4 and "regexp_replace(" not in plan
