"""Stand-in scores for five-class signal segments, as array expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.metrics import argmax


def bound(value, use):
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def softmax(logits):
    """Softmax of an array column, shifted by its maximum for stability."""
    def shares(exps):
        total = F.aggregate(exps, F.lit(0.0), lambda acc, v: acc + v)
        return bound(total, lambda t: F.transform(exps, lambda v: v / t))

    def shifted(values):
        return bound(F.array_max(values), lambda top: F.transform(values, lambda v: F.exp(v - top)))

    return bound(logits, lambda values: bound(shifted(values), shares))


def fill_missing_samples(signals: DataFrame, known: DataFrame) -> DataFrame:
    """``signals`` with NULL samples replaced by the mean of ``known`` segments at that position, else 0.

    The means are as many numbers as a segment has samples.
    """
    means = dict(known.select(F.posexplode("signal").alias("at", "x")).groupBy("at").agg(F.avg("x")).collect())
    width = max(means, default=-1) + 1
    filler = F.array(*[F.lit(float(means.get(i) or 0.0)) for i in range(width)]).cast("array<double>")
    return signals.withColumn("signal", F.transform(
        "signal", lambda x, i: F.coalesce(x.cast("double"), F.get(filler, i), F.lit(0.0))))


def standin_scores(signals: DataFrame, classes: int = 5, scale: float = 50.0) -> DataFrame:
    """a = mean |sample| / scale; logit_c = -|a - c|; probabilities = softmax.

    Segments with a NULL sample are skipped.
    """
    complete = signals.where(~F.exists("signal", lambda x: x.isNull()))
    mean_abs = F.aggregate("signal", F.lit(0.0), lambda acc, x: acc + F.abs(x)) / F.size("signal")
    numbers = F.sequence(F.lit(0), F.lit(classes - 1))
    logits = bound(mean_abs / scale, lambda a: F.transform(numbers, lambda c: -F.abs(a - c)))
    scored = complete.select("segment", "label", softmax(logits).alias("probabilities"))
    return scored.withColumn("prediction", argmax("probabilities"))
