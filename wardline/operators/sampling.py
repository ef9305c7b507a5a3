"""Reproducible splits, bags and folds keyed by patient, not by row order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.columns import keyed_uniform
from wardline.functions.ranking import with_row_number


def train_test_split(patients: DataFrame, fraction: float = 0.2, seed: int = 6505, key: str = "patient_id") -> DataFrame:
    """'test' when the patient's keyed draw is at or under ``fraction``, else 'train'."""
    draw = keyed_uniform(seed, F.col(key))
    return patients.select(key, F.when(draw <= fraction, "test").otherwise("train").alias("split"))


def bag_samples(patients: DataFrame, n_models: int = 5, ratio: float = 0.4, seed: int = 6505) -> DataFrame:
    """(model_id, patient_id) memberships: the share ``ratio`` of the patients joins each model.

    Draws are independent; each model takes those under its own ``ratio`` quantile,
    so the share holds for small populations too.
    """
    draws = patients.select("patient_id", F.explode(F.sequence(F.lit(1), F.lit(n_models))).alias("model_id")).withColumn(
        "draw", keyed_uniform(seed, F.col("patient_id"), F.col("model_id")))
    limits = draws.groupBy("model_id").agg(F.percentile_approx("draw", ratio, 10_000).alias("limit"))
    return (
        draws.join(F.broadcast(limits), "model_id").where(F.col("draw") <= F.col("limit"))
        .select(F.col("model_id").cast("int"), "patient_id")
    )


def kfold_folds(patients: DataFrame, k: int = 5, key: str = "patient_id") -> DataFrame:
    """Contiguous, unshuffled folds over ascending ``key``; the first n mod k are one larger."""
    ranked = with_row_number(patients.select(key).distinct(), [F.col(key).asc()], "r")
    n = ranked.count()
    q, rem = divmod(n, k)
    big = rem * (q + 1)
    r = F.col("r")
    fold = F.when(r < big, F.floor(r / (q + 1))).otherwise(F.lit(rem) + F.floor((r - big) / max(q, 1)))
    return ranked.select(key, fold.cast("int").alias("fold"))


def stratified_folds(samples: DataFrame, k: int = 10, seed: int = 6505) -> DataFrame:
    """``samples`` with a ``fold`` from 0 to k - 1; the numbers of either label per fold differ by at most one.

    Patients of a label are put in a random order that depends on their ids alone, and dealt in turn.
    """
    order = ["label", keyed_uniform(seed, F.col("patient_id")), "patient_id"]
    return with_row_number(samples, order, "fold").withColumn("fold", (F.col("fold") % k).cast("int"))
