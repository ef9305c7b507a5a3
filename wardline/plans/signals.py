"""Signal-segment jobs: packing, stand-in scoring and its evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import metrics as me
from wardline.operators import signals as sg
from wardline.sources import readers as rd


def read_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments as vectors, as wide as the file has sample columns."""
    return rd.read_signals(spark.read.parquet(f"{data_dir.rstrip('/')}/seizure_signals.parquet"))


def multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.multiclass_metrics(sg.standin_scores(read_signals(spark, data_dir)))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.confusion_matrix(sg.standin_scores(read_signals(spark, data_dir)))
