"""Evaluation of scored patients: confusion counts, ROC and multi-class scores.

Everything is one aggregate, except the ROC curve, whose running sums run over
range partitions of the distinct scores (see ``functions.ranking``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.ranking import with_running_sums


def _safe(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def classification_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy, hard-label AUC ((TPR+TNR)/2), precision, recall and F1 for class 1."""
    y, p = F.col(label), F.col(prediction)
    counts = scored.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    precision = _safe(tp, tp + fp)
    recall = _safe(tp, tp + fn)
    f1 = _safe(2 * precision * recall, precision + recall)
    auc = F.when((tp + fn == 0) | (tn + fp == 0), F.lit(None).cast("double")).otherwise(
        (tp / (tp + fn) + tn / (tn + fp)) / 2
    )
    return counts.select(
        _safe(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        auc.alias("auc"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1"),
    )


def _roc_points(scored: DataFrame, label: str, score: str) -> DataFrame:
    per_score = scored.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )
    return with_running_sums(per_score, [F.col("threshold").desc()], ["pos", "neg"])


def _totals(scored: DataFrame, label: str):
    row = scored.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) != 1).alias("n")).first()
    return int(row["p"]), int(row["n"])


def roc_curve(scored: DataFrame, label: str = "label", score: str = "probability") -> DataFrame:
    """One operating point per distinct score t: share of each class scoring >= t."""
    n_pos, n_neg = _totals(scored, label)
    pts = _roc_points(scored, label, score)
    fpr = F.lit(None).cast("double") if n_neg == 0 else F.col("neg_cum") / F.lit(float(n_neg))
    tpr = F.lit(None).cast("double") if n_pos == 0 else F.col("pos_cum") / F.lit(float(n_pos))
    return pts.select(F.col("threshold").cast("double"), fpr.alias("fpr"), tpr.alias("tpr"))


def roc_auc(scored: DataFrame, label: str = "label", score: str = "probability") -> DataFrame:
    """Trapezoid area under the ROC curve (ties count one half); NULL for one class."""
    n_pos, n_neg = _totals(scored, label)
    spark = scored.sparkSession
    if n_pos == 0 or n_neg == 0:
        return spark.createDataFrame([(None, n_pos, n_neg)], "auc double, n_pos long, n_neg long")
    pts = _roc_points(scored, label, score)
    # Each point's trapezoid: width neg/N, mean height of the previous and this tpr.
    area = (F.col("neg") / float(n_neg)) * ((2 * F.col("pos_cum") - F.col("pos")) / (2.0 * n_pos))
    return pts.agg(F.sum(area).alias("auc")).select(
        F.col("auc").cast("double"), F.lit(n_pos).cast("long").alias("n_pos"), F.lit(n_neg).cast("long").alias("n_neg")
    )


def argmax(probabilities: str):
    """0-based index of the largest entry; ties go to the lowest index."""
    return (F.array_position(F.col(probabilities), F.array_max(F.col(probabilities))) - 1).cast("int")


def multiclass_metrics(scored: DataFrame, label: str = "label", probabilities: str = "probabilities") -> DataFrame:
    """Mean cross-entropy (natural log), argmax accuracy in percent and row count."""
    p_true = F.element_at(F.col(probabilities), F.col(label) + 1)
    return scored.agg(
        F.avg(-F.log(p_true)).alias("loss"),
        (F.avg((argmax(probabilities) == F.col(label)).cast("double")) * 100.0).alias("accuracy"),
        F.count(F.lit(1)).alias("n"),
    )


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(label, prediction, n, rate) with rate normalised within each true label."""
    counts = scored.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_label = Window.partitionBy("label")
    return counts.select(
        F.col("label").cast("int"), F.col("prediction").cast("int"), "n",
        (F.col("n") / F.sum("n").over(per_label)).cast("double").alias("rate"),
    )


def cluster_purity(assignments: DataFrame, labels: DataFrame, key: str = "Member_ID") -> DataFrame:
    """Sum over clusters of the largest label count, over patients in both inputs."""
    joined = assignments.select(key, "cluster").join(labels.select(key, "label"), key, "inner")
    counts = joined.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("cluster").agg(F.max("n").alias("m"), F.sum("n").alias("t"))
    return best.agg(
        (F.sum("m") / F.sum("t")).cast("double").alias("purity"), F.sum("t").cast("long").alias("n_patients")
    )


def cluster_composition(assignments: DataFrame, labels: DataFrame, key: str = "Member_ID") -> DataFrame:
    """(cluster, label, n, pct): percent of each label's patients in each cluster."""
    joined = assignments.select(key, "cluster").join(labels.select(key, "label"), key, "inner")
    counts = joined.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        F.col("cluster").cast("int"), F.col("label").cast("int"), "n",
        (100.0 * F.col("n") / F.sum("n").over(Window.partitionBy("label"))).cast("double").alias("pct"),
    )
