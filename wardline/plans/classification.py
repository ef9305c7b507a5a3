"""Supervised mortality and signal classifiers with their evaluation reports."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import keyed_uniform
from wardline.operators import classifiers as cl
from wardline.operators import cohorts as co
from wardline.operators import features as fe
from wardline.operators import metrics as me
from wardline.operators import model_store as ms
from wardline.operators import sampling as sa
from wardline.operators import signals as sg
from wardline.operators import tuning as tu
from wardline.plans import mortality as mo
from wardline.sources import readers as rd
from wardline.sources.tables import load
from wardline.workspace import run_dir, save


def _vectors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(train, test) sparse vectors: supplied vocabulary, split by patient."""
    out = run_dir(spark, "classifier_inputs")
    scaled = mo._scaled(spark, data_dir)
    width = fe.vocabulary_width(load(spark, data_dir, "event_feature_map"))
    vectors = cl.to_ml_vectors(scaled, width)
    split = sa.train_test_split(vectors.select("patient_id"))
    both = save(vectors.join(split, "patient_id"), f"{out}/vectors")
    return both.where(F.col("split") == "train").drop("split"), both.where(F.col("split") == "test").drop("split")


def logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _vectors(spark, data_dir)
    return cl.logistic_classifier(train, test)


def svm_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _vectors(spark, data_dir)
    return cl.svm_classifier(train, test)


def tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _vectors(spark, data_dir)
    return cl.tree_classifier(train, test)


def forest_classifier(spark: SparkSession, data_dir: str, trees: int = 500) -> DataFrame:
    train, test = _vectors(spark, data_dir)
    return cl.forest_classifier(train, test, trees)


def classifier_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard-label metrics of logistic, SVM and depth-5 tree on train and test patients."""
    train, test = _vectors(spark, data_dir)
    fits = {"logistic": cl.fit_logistic, "svm": cl.fit_svm, "tree": cl.fit_tree}
    rows = []
    for name, fit in fits.items():
        model = fit(train)
        for split, frame in (("train", train), ("test", test)):
            m = me.classification_metrics(cl.score(model, frame)).first()
            rows.append((name, split, m.accuracy, m.auc if m.auc is not None else 0.0, m.precision, m.recall, m.f1))
    return spark.createDataFrame(rows, "model string, split string, accuracy double, auc double, "
                                       "precision double, recall double, f1 double")


def cross_validation_report(spark: SparkSession, data_dir: str, k: int = 5, rounds: int = 5,
                            fraction: float = 0.2, seed: int = 6505) -> DataFrame:
    """Logistic regression quality by k contiguous folds and by repeated random hold-outs."""
    out = run_dir(spark, "cross_validation_report")
    scaled = mo._scaled(spark, data_dir)
    width = fe.vocabulary_width(load(spark, data_dir, "event_feature_map"))
    vectors = cl.to_ml_vectors(scaled, width)
    folds = sa.kfold_folds(vectors.select("patient_id"), k)
    data = save(vectors.join(folds, "patient_id"), f"{out}/vectors")

    def evaluate(train, test):
        m = me.classification_metrics(cl.logistic_classifier(train, test)).first()
        return m.accuracy, (m.auc if m.auc is not None else 0.0)

    kfold = [evaluate(data.where(F.col("fold") != f), data.where(F.col("fold") == f)) for f in range(k)]
    shuffle = []
    for r in range(rounds):
        held = keyed_uniform(seed, F.col("patient_id"), r + 1) <= fraction
        shuffle.append(evaluate(data.where(~held), data.where(held)))

    def mean(vals):
        return sum(vals) / len(vals)

    rows = [(name, mean([a for a, _ in res]), mean([u for _, u in res])) for name, res in (("kfold", kfold), ("shuffle", shuffle))]
    return spark.createDataFrame(rows, "method string, accuracy double, auc double")


def forest_test_predictions(spark: SparkSession, data_dir: str, trees: int = 500) -> DataFrame:
    """Forest trained on training patients; test patients scaled by the training maxima.

    Writes the training vocabulary and maxima and a CSV of (patient_id, probability).
    """
    out = run_dir(spark, "forest_test_predictions")
    events, deaths = mo._inputs(spark, data_dir)
    counts = fe.aggregate_events(mo._windowed(events, deaths))
    vocab = load(spark, data_dir, "event_feature_map")
    encoded = save(fe.encode_features(counts, vocab), f"{out}/encoded")
    split = sa.train_test_split(encoded.select("patient_id").distinct())
    train_rows = encoded.join(split.where(F.col("split") == "train"), "patient_id", "left_semi")
    test_rows = encoded.join(split.where(F.col("split") == "test"), "patient_id", "left_semi")
    maxima = save(fe.feature_maxima(train_rows), f"{out}/training_maxima")
    save(vocab.join(maxima.select("idx"), "idx", "left_semi"), f"{out}/training_vocabulary")
    width = fe.vocabulary_width(vocab)
    train = cl.to_ml_vectors(fe.max_scale(train_rows, maxima), width)
    test = cl.to_ml_vectors(fe.max_scale(test_rows, maxima), width)
    scored = save(cl.forest_classifier(train, test, trees).select("patient_id", "probability"), f"{out}/predictions")
    scored.orderBy("patient_id").write.mode("overwrite").option("header", True).csv(f"{out}/predictions_csv")
    return scored


def forest_tuning(spark: SparkSession, data_dir: str, tree_counts=(300, 400), depths=(10, 30), folds: int = 10) -> DataFrame:
    """Cross-validated ROC AUC of the mortality forest per number of trees and depth, with the best setting marked.

    Writes the out-of-fold probabilities and a forest refitted on all patients with the best setting.
    """
    out = run_dir(spark, "forest_tuning")
    width = fe.vocabulary_width(load(spark, data_dir, "event_feature_map"))
    samples = save(sa.stratified_folds(cl.to_ml_vectors(mo._scaled(spark, data_dir), width), folds), f"{out}/samples")
    report = tu.tune_forest(samples, tree_counts, depths, f"{out}/predictions")
    best = report.where("is_best").first()
    if not samples.isEmpty():
        ms.save_ml(cl.fit_forest(tu.two_classes(samples), best.n_trees, best.max_depth), f"{out}/forest")
    return report


# -- signals ---------------------------------------------------------------------

def _signal_split(spark: SparkSession, data_dir: str, seed: int = 6505, fraction: float = 0.2):
    """(train, test) segments; missing samples take the training segments' mean at their position."""
    signals = rd.read_signals(load(spark, data_dir, "seizure_signals"))
    test = keyed_uniform(seed, F.col("segment")) <= fraction
    filled = sg.fill_missing_samples(signals, signals.where(~test))
    data = cl.dense_vectors(filled, "signal").withColumn("label", F.col("label").cast("double"))
    return data.where(~test), data.where(test)


def _signal_predictions(model, frame: DataFrame) -> DataFrame:
    scored = model.transform(frame)
    return scored.select(
        "segment", F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"),
        vector_to_array(F.col("probability")).alias("probabilities"),
    )


PREDICTION_SCHEMA = "segment string, label int, prediction int, probabilities array<double>"


def mlp_classifier(spark: SparkSession, data_dir: str, layers=(178, 16, 5)) -> DataFrame:
    """Test segments classified by the perceptron; empty when there is no training segment."""
    train, test = _signal_split(spark, data_dir)
    if train.isEmpty():
        return spark.createDataFrame([], PREDICTION_SCHEMA)
    model, _ = cl.mlp_classifier(train, test, layers)
    return _signal_predictions(model, test)


def seizure_classifier_job(spark: SparkSession, data_dir: str, layers=(178, 16, 5)) -> DataFrame:
    """Loss and accuracy per split; writes per-segment predictions and the confusion matrix."""
    out = run_dir(spark, "seizure_classifier_job")
    train, test = _signal_split(spark, data_dir)
    if train.isEmpty():
        return spark.createDataFrame([], "split string, loss double, accuracy double")
    model, _ = cl.mlp_classifier(train, test, layers)
    preds = [_signal_predictions(model, f).withColumn("split", F.lit(s)) for s, f in (("train", train), ("test", test))]
    predictions = save(reduce(DataFrame.unionByName, preds), f"{out}/predictions")
    save(me.confusion_matrix(predictions.where(F.col("split") == "test")), f"{out}/confusion_matrix")
    parts = []
    for s in ("train", "test"):
        m = me.multiclass_metrics(predictions.where(F.col("split") == s)).first()
        parts.append((s, m.loss, m.accuracy))
    return spark.createDataFrame(parts, "split string, loss double, accuracy double")
