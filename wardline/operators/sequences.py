"""Visit sequences: admissions ordered in time, each a sorted list of code ids.

Both nesting levels are aggregates keyed by admission and then by patient,
so a group never holds more than one patient's admissions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.columns import icd9_category
from wardline.functions.ranking import dense_ids


def category_vocabulary(diagnoses: DataFrame) -> DataFrame:
    """(category, idx): rolled-up ICD-9 categories numbered from 0 in string order."""
    cats = diagnoses.where(F.col("ICD9_CODE").isNotNull()).select(icd9_category(F.col("ICD9_CODE")).alias("category"))
    return dense_ids(cats, "category", "idx")


def visit_sequences(admissions: DataFrame, diagnoses: DataFrame, deaths: DataFrame, vocabulary: DataFrame,
                    code_map=icd9_category) -> DataFrame:
    """(patient_id, label, visits): admissions by time then id, codes ascending with repeats.

    ``code_map`` turns a raw code column into its vocabulary key.
    """
    coded = (
        diagnoses.where(F.col("ICD9_CODE").isNotNull())
        .select("HADM_ID", code_map(F.col("ICD9_CODE")).alias("category"))
        .join(vocabulary, "category", "inner")
        .groupBy("HADM_ID")
        .agg(F.sort_array(F.collect_list(F.col("idx").cast("int"))).alias("codes"))
    )
    visits = admissions.select("SUBJECT_ID", "HADM_ID", "ADMITTIME").join(coded, "HADM_ID", "left").select(
        "SUBJECT_ID", "HADM_ID", "ADMITTIME", F.coalesce("codes", F.array().cast("array<int>")).alias("codes")
    )
    per_patient = visits.groupBy(F.col("SUBJECT_ID").alias("patient_id")).agg(
        F.sort_array(F.collect_list(F.struct("ADMITTIME", "HADM_ID", "codes"))).alias("v")
    )
    dead = deaths.select("patient_id", F.lit(1).alias("_dead"))
    return per_patient.join(dead, "patient_id", "left").select(
        "patient_id",
        F.coalesce("_dead", F.lit(0)).cast("int").alias("label"),
        F.transform("v", lambda x: x["codes"]).alias("visits"),
    )


def feature_count(sequences: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Distinct code ids used over all visits, and the vocabulary size."""
    used = sequences.select(F.explode(F.flatten("visits")).alias("idx")).agg(F.count_distinct("idx").alias("n_features"))
    return used.select(
        F.col("n_features").cast("long"), F.lit(vocabulary.count()).cast("long").alias("vocabulary_size")
    )


def visit_matrix(sequences: DataFrame) -> DataFrame:
    """(patient_id, visit_no, idx, n): occurrences of each code id per visit."""
    return (
        sequences.select("patient_id", F.posexplode("visits").alias("visit_no", "codes"))
        .select("patient_id", "visit_no", F.explode("codes").alias("idx"))
        .groupBy("patient_id", "visit_no", "idx")
        .agg(F.count(F.lit(1)).cast("int").alias("n"))
        .select("patient_id", F.col("visit_no").cast("int"), F.col("idx").cast("int"), "n")
    )


def pad_sequences(sequences: DataFrame, batch_col: str, pad_visit=None) -> DataFrame:
    """Within each batch: order by length descending, pad visits to the longest, keep lengths."""
    from pyspark.sql import Window

    w = Window.partitionBy(batch_col)
    longest = F.max(F.size("visits")).over(w)
    order = Window.partitionBy(batch_col).orderBy(F.desc(F.size("visits")), F.asc("patient_id"))
    filler = F.array().cast("array<int>") if pad_visit is None else pad_visit
    return sequences.select(
        "*",
        F.size("visits").alias("length"),
        (F.row_number().over(order) - 1).alias("position"),
        F.concat("visits", F.array_repeat(filler, longest - F.size("visits"))).alias("padded"),
    )
