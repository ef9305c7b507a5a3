"""Sparse per-patient features: counts, vocabulary, encoding, scaling, vectors.

The central intermediate is the long form (patient_id, idx, value): one row per
non-zero cell.  Per-feature statistics (maxima) are aggregates keyed by idx
whose result has one row per feature, so joining them back is a small-side
join that adaptive execution broadcasts once it has measured the side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.ranking import dense_ids


def aggregate_events(windowed: DataFrame, mode: str = "count") -> DataFrame:
    """Per patient and code: n = rows (repeats count).

    ``mode='by_kind'`` sums values of DIAG and DRUG codes and counts LAB codes.
    """
    keys = [c for c in ("patient_id", "label", "event_id") if c in windowed.columns]
    if mode == "count":
        agg = F.count(F.lit(1)).cast("long")
    elif mode == "by_kind":
        agg = F.when(F.first("event_id").startswith("LAB"), F.count(F.lit(1)).cast("double")).otherwise(F.sum("value"))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return windowed.groupBy(*keys).agg(agg.alias("n"))


def build_vocabulary(tuples: DataFrame, column: str = "event_id") -> DataFrame:
    """Dense ids from 0 over distinct codes in binary string order."""
    return dense_ids(tuples, column, "idx")


def encode_features(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace codes by their vocabulary index; unknown codes are dropped."""
    keep = [c for c in ("patient_id", "label") if c in counts.columns]
    return counts.join(vocabulary.select("event_id", "idx"), "event_id", "inner").select(
        *keep, "idx", F.col("n").cast("double").alias("value")
    )


def feature_maxima(encoded: DataFrame) -> DataFrame:
    """Maximum value of each idx over all patients (one row per feature)."""
    return encoded.groupBy("idx").agg(F.max("value").alias("max_value"))


def max_scale(encoded: DataFrame, maxima: DataFrame | None = None) -> DataFrame:
    """value / maximum of its idx (0 when the maximum is 0).

    With supplied ``maxima`` (idx, max_value), rows of an idx without a maximum
    are dropped and values may exceed 1.
    """
    maxima = feature_maxima(encoded) if maxima is None else maxima
    scaled = F.when(F.col("max_value") == 0, F.lit(0.0)).otherwise(F.col("value") / F.col("max_value"))
    return encoded.join(maxima.select("idx", "max_value"), "idx", "inner").withColumn("value", scaled).drop("max_value")


def label_samples(scaled: DataFrame, deaths: DataFrame) -> DataFrame:
    """One row per patient with features: label (1 deceased, else 0) and feature count."""
    per_patient = scaled.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n_features"))
    dead = deaths.select("patient_id", F.lit(1).alias("_dead"))
    return per_patient.join(dead, "patient_id", "left").select(
        "patient_id", F.coalesce("_dead", F.lit(0)).cast("int").alias("label"), "n_features"
    )


def assemble_vectors(samples: DataFrame, size) -> DataFrame:
    """One index-sorted (idx, value) array per patient with the vocabulary width.

    A patient's array holds at most one entry per feature, so the group is
    bounded by the vocabulary, not by the event count.
    """
    size_col = size if not isinstance(size, int) else F.lit(size)
    return samples.groupBy("patient_id", "label").agg(
        F.array_sort(F.collect_list(F.struct(F.col("idx").cast("int").alias("idx"), F.col("value").cast("double").alias("value")))).alias("features")
    ).select("patient_id", F.col("label").cast("int"), size_col.cast("int").alias("size"), "features")


def vocabulary_width(vocabulary: DataFrame) -> int:
    """Number of entries, or maximum idx + 1 if larger (one small aggregate)."""
    row = vocabulary.agg(F.count(F.lit(1)).alias("n"), F.max("idx").alias("m")).first()
    return int(max(row["n"] or 0, (row["m"] if row["m"] is not None else -1) + 1))
