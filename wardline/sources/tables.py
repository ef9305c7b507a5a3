"""Explicit schemas for the raw tables and a typed Parquet loader.

Every reader declares its schema instead of inferring it, so a renamed or
retyped column fails at the scan and column pruning reaches the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EVENTS = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_description", T.StringType()),
    T.StructField("timestamp", T.DateType()),
    T.StructField("value", T.DoubleType()),
])

OUTCOMES = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("timestamp", T.DateType()),
    T.StructField("label", T.IntegerType()),
])

FEATURE_MAP = T.StructType([
    T.StructField("idx", T.IntegerType()),
    T.StructField("event_id", T.StringType()),
])

ENCOUNTER = T.StructType([
    T.StructField("Encounter_ID", T.StringType()),
    T.StructField("Member_ID", T.StringType()),
    T.StructField("Encounter_DateTime", T.StringType()),
])

ENCOUNTER_DX = T.StructType([
    T.StructField("Encounter_ID", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("sequence", T.IntegerType()),
])

MEDICATION_ORDERS = T.StructType([
    T.StructField("Member_ID", T.StringType()),
    T.StructField("Order_Date", T.StringType()),
    T.StructField("Drug_Name", T.StringType()),
])

LAB_RESULTS = T.StructType([
    T.StructField("Member_ID", T.StringType()),
    T.StructField("Date_Resulted", T.StringType()),
    T.StructField("Result_Name", T.StringType()),
    T.StructField("Numeric_Result", T.StringType()),
])

PATIENT = T.StructType([
    T.StructField("subject_id", T.LongType()),
    T.StructField("sex", T.StringType()),
    T.StructField("dob", T.StringType()),
    T.StructField("dod", T.StringType()),
])

ADMISSIONS = T.StructType([
    T.StructField("SUBJECT_ID", T.LongType()),
    T.StructField("HADM_ID", T.LongType()),
    T.StructField("ADMITTIME", T.TimestampType()),
])

DIAGNOSES_ICD = T.StructType([
    T.StructField("HADM_ID", T.LongType()),
    T.StructField("SEQ_NUM", T.IntegerType()),
    T.StructField("ICD9_CODE", T.StringType()),
])

SIGNAL_WIDTH = 178

SEIZURE_SIGNALS = T.StructType(
    [T.StructField("segment", T.StringType())]
    + [T.StructField(f"X{i}", T.FloatType()) for i in range(1, SIGNAL_WIDTH + 1)]
    + [T.StructField("y", T.IntegerType())]
)

SIGNAL_SEGMENTS = T.StructType([
    T.StructField("segment_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("signal", T.ArrayType(T.FloatType())),
    T.StructField("y", T.IntegerType()),
])

CODE_ALLOWLIST = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("kind", T.StringType()),
])

SCHEMAS = {
    "patient_events": EVENTS,
    "mortality_events": OUTCOMES,
    "event_feature_map": FEATURE_MAP,
    "encounter": ENCOUNTER,
    "encounter_dx": ENCOUNTER_DX,
    "medication_orders": MEDICATION_ORDERS,
    "lab_results": LAB_RESULTS,
    "patient": PATIENT,
    "admissions": ADMISSIONS,
    "diagnoses_icd": DIAGNOSES_ICD,
    "seizure_signals": SEIZURE_SIGNALS,
    "signal_segments": SIGNAL_SEGMENTS,
    "code_allowlist": CODE_ALLOWLIST,
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``{data_dir}/{name}.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
