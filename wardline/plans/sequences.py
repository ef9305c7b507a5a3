"""Visit-sequence jobs over admissions and their diagnoses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.ranking import with_row_number
from wardline.operators import cohorts as co
from wardline.operators import sequences as sq
from wardline.sources import readers as rd
from wardline.sources.tables import load
from wardline.workspace import run_dir, save


def _sequences(spark: SparkSession, data_dir: str, out: str | None = None):
    admissions = load(spark, data_dir, "admissions")
    diagnoses = load(spark, data_dir, "diagnoses_icd")
    deaths = co.read_outcomes(load(spark, data_dir, "mortality_events"))
    vocab = sq.category_vocabulary(diagnoses)
    if out is not None:
        vocab = save(vocab, f"{out}/vocabulary")
    return sq.visit_sequences(admissions, diagnoses, deaths, vocab), vocab


def roll_up_icd9(spark: SparkSession, data_dir: str) -> DataFrame:
    diagnoses = load(spark, data_dir, "diagnoses_icd")
    return rd.roll_up_icd9(diagnoses, sq.category_vocabulary(diagnoses).withColumnRenamed("idx", "idx"))


def visit_sequence_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-patient visit sequences; writes the code vocabulary and the sequences."""
    out = run_dir(spark, "visit_sequence_etl")
    seqs, _ = _sequences(spark, data_dir, out)
    return save(seqs, f"{out}/sequences")


def feature_count(spark: SparkSession, data_dir: str) -> DataFrame:
    seqs, vocab = _sequences(spark, data_dir)
    return sq.feature_count(seqs, vocab)


def visit_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    seqs, _ = _sequences(spark, data_dir)
    return sq.visit_matrix(seqs)


def padded_batches(spark: SparkSession, data_dir: str, batch_size: int = 32) -> DataFrame:
    """Visit sequences in batches of consecutive patients, padded to each batch's longest."""
    seqs, _ = _sequences(spark, data_dir)
    numbered = with_row_number(seqs.select("patient_id", "label", "visits"), ["patient_id"], "rank")
    rows = numbered.withColumn("batch", F.floor(F.col("rank") / batch_size))
    return sq.pad_sequences(rows, "batch").select(
        "patient_id", "batch", F.col("position").cast("int"), "length", F.col("label").cast("int").alias("label"), "padded")
