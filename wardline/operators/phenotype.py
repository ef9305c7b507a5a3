"""Rule-based type 2 diabetes phenotyping and per-patient domain features.

Every rule is a per-patient flag, so all rules are evaluated by a single
aggregate over the union of the three feeds instead of one set operation per
rule.  Criteria are data: the defaults below can be replaced per call.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Diagnosis codes, drug names and lab thresholds of the published type 2
# diabetes criteria, as the rules use them (codes are dotted ICD-9 text).
T1DM_DX = (
    "250.01", "250.03", "250.11", "250.13", "250.21", "250.23", "250.31", "250.33", "250.41", "250.43",
    "250.51", "250.53", "250.61", "250.63", "250.71", "250.73", "250.81", "250.83", "250.91", "250.93",
)
T2DM_DX = (
    "250.3", "250.32", "250.2", "250.22", "250.9", "250.92", "250.8", "250.82", "250.7", "250.72", "250.6",
    "250.62", "250.5", "250.52", "250.4", "250.42", "250.00", "250.02",
)
T1DM_MED = (
    "lantus", "insulin glargine", "insulin aspart", "insulin detemir", "insulin lente", "insulin nph",
    "insulin reg", "insulin,ultralente",
)
T2DM_MED = (
    "chlorpropamide", "diabinese", "diabanase", "diabinase", "glipizide", "glucotrol", "glucotrol xl",
    "glucatrol ", "glyburide", "micronase", "glynase", "diabetamide", "diabeta", "glimepiride", "amaryl",
    "repaglinide", "prandin", "nateglinide", "metformin", "rosiglitazone", "pioglitazone", "acarbose",
    "miglitol", "sitagliptin", "exenatide", "tolazamide", "acetohexamide", "troglitazone", "tolbutamide",
    "avandia", "actos", "actos", "glipizide",
)
DM_RELATED_DX = (
    "790.21", "790.22", "790.2", "790.29", "648.81", "648.82", "648.83", "648.84", "648",
    "648.01", "648.02", "648.03", "648.04", "791.5", "277.7", "V77.1", "256.4",
)
# Lab test name -> lower limit of an abnormal result (inclusive).
ABNORMAL_LAB_LIMITS = {
    "hba1c": 6.0,
    "hemoglobin a1c": 6.0,
    "fasting glucose": 110.0,
    "fasting blood glucose": 110.0,
    "fasting plasma glucose": 110.0,
    "glucose": 110.0,
    "glucose, serum": 110.0,
}


def _codes(values) -> list[str]:
    return sorted({v.strip().upper() for v in values})


def _names(values) -> list[str]:
    return sorted({v.strip().lower() for v in values})


@dataclass(frozen=True)
class Criteria:
    """Code sets and lab limits; codes compare trimmed and case-insensitively."""

    t1_dx: tuple = T1DM_DX
    t2_dx: tuple = T2DM_DX
    t1_med: tuple = T1DM_MED
    t2_med: tuple = T2DM_MED
    related_dx: tuple = DM_RELATED_DX
    related_prefix: str = "250."
    lab_limits: dict = field(default_factory=lambda: dict(ABNORMAL_LAB_LIMITS))
    inclusive: bool = True
    control_lab_substring: str = "glucose"


def abnormal_flag(labs: DataFrame, criteria: Criteria = Criteria()) -> "F.Column":
    """True for a lab row whose whole name has a limit and whose value reaches it."""
    name = F.col("result_name")
    limit = None
    for test, bound in sorted(criteria.lab_limits.items()):
        cond = name == test.strip().lower()
        limit = F.when(cond, F.lit(bound)) if limit is None else limit.when(cond, F.lit(bound))
    value = F.col("value")
    reach = value >= limit if criteria.inclusive else value > limit
    return F.coalesce(reach & ~F.isnan(value), F.lit(False))


def abnormal_labs(labs: DataFrame, criteria: Criteria = Criteria()) -> DataFrame:
    """Patients with any abnormal result and how many they have."""
    return (
        labs.where(abnormal_flag(labs, criteria))
        .groupBy("Member_ID")
        .agg(F.count(F.lit(1)).alias("n_abnormal"))
    )


def first_drug_precedes(meds: DataFrame, drugs_a, drugs_b) -> DataFrame:
    """Patients whose earliest A order is strictly before their earliest B order."""
    a, b = _names(drugs_a), _names(drugs_b)
    timed = meds.where(F.col("order_time").isNotNull())
    return (
        timed.groupBy("Member_ID")
        .agg(
            F.min(F.when(F.col("drug_name").isin(a), F.col("order_time"))).alias("first_a"),
            F.min(F.when(F.col("drug_name").isin(b), F.col("order_time"))).alias("first_b"),
        )
        .where(F.col("first_a") < F.col("first_b"))
    )


def patient_flags(dx: DataFrame, meds: DataFrame, labs: DataFrame, criteria: Criteria = Criteria()) -> DataFrame:
    """One row per patient of any feed with every rule input as a flag or minimum."""
    code = F.upper(F.trim("code"))
    drug = F.col("drug_name")
    facts = (
        dx.select(
            "Member_ID",
            code.isin(_codes(criteria.t1_dx)).alias("t1_dx"),
            code.isin(_codes(criteria.t2_dx)).alias("t2_dx"),
            (code.isin(_codes(criteria.related_dx)) | code.startswith(criteria.related_prefix.upper())).alias("related_dx"),
            F.lit(False).alias("t1_med"), F.lit(False).alias("t2_med"),
            F.lit(None).cast("timestamp").alias("t1_time"), F.lit(None).cast("timestamp").alias("t2_time"),
            F.lit(False).alias("glucose_lab"), F.lit(False).alias("abnormal"),
        )
        .unionByName(
            meds.select(
                "Member_ID",
                F.lit(False).alias("t1_dx"), F.lit(False).alias("t2_dx"), F.lit(False).alias("related_dx"),
                drug.isin(_names(criteria.t1_med)).alias("t1_med"),
                drug.isin(_names(criteria.t2_med)).alias("t2_med"),
                F.when(drug.isin(_names(criteria.t1_med)), F.col("order_time")).alias("t1_time"),
                F.when(drug.isin(_names(criteria.t2_med)), F.col("order_time")).alias("t2_time"),
                F.lit(False).alias("glucose_lab"), F.lit(False).alias("abnormal"),
            )
        )
        .unionByName(
            labs.select(
                "Member_ID",
                F.lit(False).alias("t1_dx"), F.lit(False).alias("t2_dx"), F.lit(False).alias("related_dx"),
                F.lit(False).alias("t1_med"), F.lit(False).alias("t2_med"),
                F.lit(None).cast("timestamp").alias("t1_time"), F.lit(None).cast("timestamp").alias("t2_time"),
                F.col("result_name").contains(criteria.control_lab_substring).alias("glucose_lab"),
                abnormal_flag(labs, criteria).alias("abnormal"),
            )
        )
    )
    return facts.groupBy("Member_ID").agg(
        F.bool_or("t1_dx").alias("t1_dx"), F.bool_or("t2_dx").alias("t2_dx"),
        F.bool_or("related_dx").alias("related_dx"),
        F.bool_or("t1_med").alias("t1_med"), F.bool_or("t2_med").alias("t2_med"),
        F.min("t1_time").alias("t1_time"), F.min("t2_time").alias("t2_time"),
        F.bool_or("glucose_lab").alias("glucose_lab"), F.bool_or("abnormal").alias("abnormal"),
    )


def phenotype_labels(flags: DataFrame) -> DataFrame:
    """1 case (with its path a, b or c), 2 control, 3 other, per patient."""
    t2_first = F.coalesce(F.col("t2_time") < F.col("t1_time"), F.lit(False))
    dx_ok = F.col("t2_dx") & ~F.col("t1_dx")
    path = (
        F.when(dx_ok & ~F.col("t1_med"), "a")
        .when(dx_ok & F.col("t1_med") & ~F.col("t2_med"), "b")
        .when(dx_ok & F.col("t1_med") & F.col("t2_med") & t2_first, "c")
    )
    control = F.col("glucose_lab") & ~F.col("abnormal") & ~F.col("related_dx")
    return flags.select(
        "Member_ID",
        F.when(path.isNotNull(), 1).when(control, 2).otherwise(3).cast("int").alias("label"),
        path.alias("case_path"),
    )


def phenotype_controls(dx: DataFrame, labs: DataFrame, criteria: Criteria = Criteria()) -> DataFrame:
    """Patients with a glucose lab, no abnormal lab and no diabetes-related diagnosis."""
    empty = labs.sparkSession.createDataFrame([], "Member_ID string, order_time timestamp, drug_name string")
    flags = patient_flags(dx, empty, labs, criteria)
    return flags.where(F.col("glucose_lab") & ~F.col("abnormal") & ~F.col("related_dx")).select("Member_ID")


def phenotype_population(dx: DataFrame, meds: DataFrame, labs: DataFrame) -> DataFrame:
    """Distinct patients of the three feeds."""
    return (
        dx.select("Member_ID").unionByName(meds.select("Member_ID")).unionByName(labs.select("Member_ID")).distinct()
    )


def domain_features(dx: DataFrame, meds: DataFrame, labs: DataFrame) -> DataFrame:
    """Long features: 'dx:' code counts, 'med:' drug counts and 'lab:' mean values."""
    counted = dx.select("Member_ID", F.concat(F.lit("dx:"), "code").alias("feature"), F.lit(None).cast("double").alias("value")).unionByName(
        meds.select("Member_ID", F.concat(F.lit("med:"), "drug_name").alias("feature"), F.lit(None).cast("double").alias("value"))
    ).unionByName(
        labs.select("Member_ID", F.concat(F.lit("lab:"), "result_name").alias("feature"), F.col("value"))
    )
    is_lab = F.col("feature").startswith("lab:")
    return counted.groupBy("Member_ID", "feature").agg(
        F.when(F.first(is_lab), F.avg("value")).otherwise(F.count(F.lit(1)).cast("double")).alias("value")
    )


def filter_features(features: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Features whose name is on the allow-list of its kind (trimmed, case-insensitive)."""
    kind = F.when(F.col("feature").startswith("dx:"), "diagnostic").when(
        F.col("feature").startswith("med:"), "medication"
    ).otherwise("lab")
    name = F.lower(F.trim(F.regexp_replace("feature", r"^(dx|med|lab):", "")))
    keyed = features.withColumn("_kind", kind).withColumn("_name", name)
    allowed = allowlist.select(F.col("kind").alias("_kind"), F.col("code").alias("_name"))
    return keyed.join(allowed, ["_kind", "_name"], "left_semi").drop("_kind", "_name")


def latest_records(dx: DataFrame, meds: DataFrame, labs: DataFrame) -> DataFrame:
    """Latest record time per patient, kind and concept; rows without a time are ignored."""
    records = (
        dx.select("Member_ID", F.lit("diagnostic").alias("kind"), F.col("code").alias("concept"), F.col("dx_time").alias("t"))
        .unionByName(meds.select("Member_ID", F.lit("medication").alias("kind"), F.col("drug_name").alias("concept"), F.col("order_time").alias("t")))
        .unionByName(labs.select("Member_ID", F.lit("lab").alias("kind"), F.col("result_name").alias("concept"), F.col("result_time").alias("t")))
    )
    return (
        records.where(F.col("t").isNotNull())
        .groupBy("Member_ID", "kind", "concept")
        .agg(F.max("t").alias("record_time"))
    )


def filter_codes(records: DataFrame, column: str, codes: DataFrame | None = None, prefixes=()) -> DataFrame:
    """Rows whose ``column`` is in the ``codes`` table (column ``code``) or starts with a prefix.

    Codes compare trimmed and without regard to case; repeated rows are kept.
    """
    plain = F.lower(F.trim(column))
    under_prefix = F.lit(False)
    for p in prefixes:
        under_prefix = under_prefix | F.coalesce(plain.startswith(p.strip().lower()), F.lit(False))
    if codes is None:
        return records.where(under_prefix)
    listed = codes.select(F.lower(F.trim("code")).alias("_code")).distinct().withColumn("_listed", F.lit(True))
    joined = records.join(listed, plain == F.col("_code"), "left")
    return joined.where(F.coalesce(F.col("_listed"), F.lit(False)) | under_prefix).drop("_code", "_listed")


def cohort_select(include: list[DataFrame], exclude: list[DataFrame] = (), key: str = "Member_ID") -> DataFrame:
    """Patients in every inclusion cohort and in no exclusion cohort."""
    chosen = include[0].select(key).where(F.col(key).isNotNull()).distinct()
    for c in include[1:]:
        chosen = chosen.join(c.select(key), key, "left_semi")
    for c in exclude:
        chosen = chosen.join(c.select(key), key, "left_anti")
    return chosen

