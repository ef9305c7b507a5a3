"""Online mortality model: streaming logistic regression over replayed samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.plans import mortality as mo
from wardline.streaming import logistic as sl
from wardline.streaming.state import stage_as_files
from wardline.workspace import run_dir, save


def streaming_logistic(spark: SparkSession, data_dir: str, files: int = 4, eta: float = 0.01,
                       mu: float = 0.0) -> DataFrame:
    """Scaled mortality samples replayed in patient order as a file stream, scored then learned."""
    out = run_dir(spark, "streaming_logistic")
    samples = save(mo._scaled(spark, data_dir).select("patient_id", "label", "idx", "value"), f"{out}/samples")
    source = f"{out}/stream_source"
    stage_as_files(samples, source, "patient_id", files)
    return sl.streaming_logistic(spark, source, f"{out}/stream", eta, mu)
