"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str | Column, folds: int) -> Column:
    """Reproducible fold of a row: CRC-32 of its key as text, modulo ``folds``; null keys fall in fold 0."""
    column = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(column.cast("string").cast("binary")), F.lit(0)) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, key: str, text: str, limit: int) -> DataFrame:
    """``(key, y, text)`` of at most ``limit`` labelled documents.

    Only the labels are sampled, by the smallest hashes of their keys, so the
    sample is the same on every run.  It is broadcast: ``limit`` bounds its size
    and the documents are not shuffled.  Rows without a key or with a label
    other than 0 and 1 are left out.
    """
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1))
        .groupBy(key).agg(F.max(label).cast("int").alias("y"))
        .orderBy(F.xxhash64(key), key).limit(limit)
    )
    return documents.select(key, text).join(F.broadcast(chosen), key).select(key, "y", text)
