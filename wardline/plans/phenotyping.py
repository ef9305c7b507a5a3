"""Phenotyping jobs over the visit, diagnosis, medication and lab feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import phenotype as ph
from wardline.sources import readers as rd
from wardline.sources.tables import load
from wardline.workspace import run_dir, save


def feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Typed (diagnoses, medications, labs) of the phenotyping feed."""
    dx = rd.encounter_diagnoses(load(spark, data_dir, "encounter"), load(spark, data_dir, "encounter_dx"))
    meds = rd.conform_medications(load(spark, data_dir, "medication_orders"))
    labs = rd.clean_lab_feed(load(spark, data_dir, "lab_results"))
    return dx, meds, labs


def clean_lab_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lab rows; the number of rows dropped for unparseable values is logged."""
    raw = load(spark, data_dir, "lab_results")
    out = run_dir(spark, "clean_lab_feed")
    counts = raw.agg(F.count(F.lit(1)).alias("rows"))
    kept = save(rd.clean_lab_feed(raw), f"{out}/labs")
    dropped = counts.select((F.col("rows") - F.lit(kept.count())).alias("dropped_unparseable"))
    save(dropped, f"{out}/dropped_count")
    return kept


def conform_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.conform_medications(load(spark, data_dir, "medication_orders"))


def encounter_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.encounter_diagnoses(load(spark, data_dir, "encounter"), load(spark, data_dir, "encounter_dx"))


def phenotype_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return ph.phenotype_population(*feeds(spark, data_dir))


def abnormal_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ph.abnormal_labs(rd.clean_lab_feed(load(spark, data_dir, "lab_results")))


def first_drug_precedes(spark: SparkSession, data_dir: str) -> DataFrame:
    meds = rd.conform_medications(load(spark, data_dir, "medication_orders"))
    return ph.first_drug_precedes(meds, ph.T2DM_MED, ph.T1DM_MED)


def diabetes_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis records whose code is diabetes-related, by list or by the prefix ``250.``."""
    codes = spark.createDataFrame([(c,) for c in ph.DM_RELATED_DX], "code string")
    return ph.filter_codes(encounter_diagnoses(spark, data_dir), "code", codes, ["250."])


def type2_patients_on_both_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with a type 2 diagnosis and orders of both drug kinds, but no type 1 diagnosis."""
    dx, meds = encounter_diagnoses(spark, data_dir), conform_medications(spark, data_dir)

    def having(rows: DataFrame, column: str, listed: tuple[str, ...]) -> DataFrame:
        plain = sorted({v.strip().lower() for v in listed})
        return rows.where(F.lower(F.trim(column)).isin(plain)).select(F.trim("Member_ID").alias("Member_ID"))

    orders = [having(meds, "drug_name", drugs) for drugs in (ph.T1DM_MED, ph.T2DM_MED)]
    return ph.cohort_select([having(dx, "code", ph.T2DM_DX), *orders], [having(dx, "code", ph.T1DM_DX)])


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ph.phenotype_labels(ph.patient_flags(*feeds(spark, data_dir)))


def t2dm_phenotype_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case, control or other per patient; writes labels and counts per label and path."""
    out = run_dir(spark, "t2dm_phenotype_job")
    labels = save(_labels(spark, data_dir), f"{out}/labels")
    save(labels.groupBy("label", "case_path").agg(F.count(F.lit(1)).alias("n_patients")), f"{out}/summary")
    return labels


def phenotype_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labels(spark, data_dir).where(F.col("label") == 1).select("Member_ID", "case_path")


def phenotype_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    dx, _, labs = feeds(spark, data_dir)
    return ph.phenotype_controls(dx, labs)


def phenotype_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labels(spark, data_dir).groupBy("label", "case_path").agg(F.count(F.lit(1)).alias("n_patients"))


def domain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ph.domain_features(*feeds(spark, data_dir))


def read_code_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.read_code_list(load(spark, data_dir, "code_allowlist"))


def filtered_domain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ph.filter_features(domain_features(spark, data_dir), read_code_list(spark, data_dir))


def latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ph.latest_records(*feeds(spark, data_dir))
