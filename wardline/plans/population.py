"""Population jobs: a register of all patients, and survival after each diagnosis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import icd9_category, parse_instant, utc_day
from wardline.operators import cohorts as co
from wardline.operators import population as po
from wardline.sources.tables import load
from wardline.workspace import run_dir, save


def patient_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known patient with birth, death, the span of their records and those dated after death.

    Writes the records whose member id isn't a whole number, with their feed.
    """
    instants = {"encounter": "Encounter_DateTime", "medication_orders": "Order_Date", "lab_results": "Date_Resulted"}
    feeds = {name: (load(spark, data_dir, name), F.col("Member_ID"), utc_day(parse_instant(F.col(at)))) for name, at in instants.items()}
    feeds["patient_events"] = (load(spark, data_dir, "patient_events"), F.col("patient_id"), F.col("timestamp"))
    feeds["admissions"] = (load(spark, data_dir, "admissions"), F.col("SUBJECT_ID"), utc_day(F.col("ADMITTIME")))
    records, aside = po.split_feeds(feeds)
    save(aside, f"{run_dir(spark, 'patient_registry')}/set_aside")
    return po.patient_registry(load(spark, data_dir, "patient"), load(spark, data_dir, "mortality_events"), records)


def survival_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival after the first admission with each diagnosis category; the living count for as long as they were seen."""
    admissions = load(spark, data_dir, "admissions").select(
        "HADM_ID", F.col("SUBJECT_ID").alias("patient_id"), utc_day(F.col("ADMITTIME")).alias("day"))
    diagnoses = load(spark, data_dir, "diagnoses_icd").where("ICD9_CODE is not null")
    entries = diagnoses.select("HADM_ID", icd9_category(F.col("ICD9_CODE")).alias("category")).join(admissions, "HADM_ID")
    events = load(spark, data_dir, "patient_events").select("patient_id", F.col("timestamp").alias("day"))
    seen = admissions.select("patient_id", "day").unionByName(events).groupBy("patient_id").agg(F.max("day").alias("last_day"))
    deaths = co.read_outcomes(load(spark, data_dir, "mortality_events"))
    exits = seen.join(deaths, "patient_id", "left").select(
        "patient_id", F.coalesce("outcome_date", "last_day").alias("exit_day"), F.col("outcome_date").isNotNull().alias("died"))
    return po.survival_curve(po.survival_times(entries, exits, "category"), "category").select(
        "category", "days", "n_at_risk", "n_deaths", "survival")
