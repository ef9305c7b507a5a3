"""Audit of the clinical feeds: how many rows are sound, and what is wrong with the others."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import parse_instant, parse_number
from wardline.sources.tables import load
from wardline.workspace import run_dir, save


def audit_diagnoses(diagnoses: DataFrame, visits: DataFrame, visit_id: str, code: str) -> DataFrame:
    """``diagnoses`` with an ``outcome``: ``no_visit``, ``no_code`` or ``sound``; repeated visits add no rows."""
    known = visits.select(F.col(visit_id).alias("_visit")).distinct()
    outcome = F.when(F.col("_visit").isNull(), "no_visit").when(F.col(code).isNull(), "no_code").otherwise("sound")
    return diagnoses.join(known, F.col(visit_id) == F.col("_visit"), "left").withColumn("outcome", outcome).drop("_visit")


def audit_medications(orders: DataFrame) -> DataFrame:
    """``orders`` with an ``outcome``: ``no_time`` or ``sound``."""
    return orders.withColumn("outcome", F.when(parse_instant(F.col("Order_Date")).isNull(), "no_time").otherwise("sound"))


def audit_labs(labs: DataFrame) -> DataFrame:
    """``labs`` with an ``outcome``: ``no_number``, ``no_time`` or ``sound``."""
    outcome = F.when(parse_number(F.col("Numeric_Result")).isNull(), "no_number").when(
        parse_instant(F.col("Date_Resulted")).isNull(), "no_time")
    return labs.withColumn("outcome", outcome.otherwise("sound"))


def clinical_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per feed and outcome; the rows that are not sound are written, one table per feed."""
    out = run_dir(spark, "clinical_feed_audit")
    audited = {
        "encounter_dx": audit_diagnoses(
            load(spark, data_dir, "encounter_dx"), load(spark, data_dir, "encounter"), "Encounter_ID", "code"),
        "diagnoses_icd": audit_diagnoses(
            load(spark, data_dir, "diagnoses_icd"), load(spark, data_dir, "admissions"), "HADM_ID", "ICD9_CODE"),
        "medication_orders": audit_medications(load(spark, data_dir, "medication_orders")),
        "lab_results": audit_labs(load(spark, data_dir, "lab_results")),
    }
    counts = []
    for feed, rows in audited.items():
        rows = rows.withColumn("feed", F.lit(feed))
        save(rows.where("outcome != 'sound'"), f"{out}/{feed}")
        counts.append(rows.groupBy("feed", "outcome").agg(F.count(F.lit(1)).alias("n_rows")))
    return reduce(DataFrame.unionByName, counts)
