"""Linear mortality models: scoring, SGD training, bagged ensembles and tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import features as fe
from wardline.operators import linear as li
from wardline.operators import metrics as me
from wardline.operators import sampling as sa
from wardline.operators.model_store import load_table, save_table
from wardline.plans import mortality as mo
from wardline.sources.files import write_predictions
from wardline.workspace import cut, run_dir, save


def standin_weights(samples: DataFrame) -> DataFrame:
    """Fixed weights ((idx mod 7) - 3) / 10 for every idx of the samples."""
    return samples.select("idx").distinct().select("idx", ((F.pmod("idx", F.lit(7)) - 3) / 10.0).alias("weight"))


def standin_members(samples: DataFrame, n_models: int = 5) -> DataFrame:
    """Members m = 1..n with weights (((idx + m) mod 7) - 3) / 10."""
    ids = samples.select("idx").distinct()
    return ids.select("idx", F.explode(F.sequence(F.lit(1), F.lit(n_models))).alias("model_id")).select(
        F.col("model_id").cast("int"), "idx", ((F.pmod(F.col("idx") + F.col("model_id"), F.lit(7)) - 3) / 10.0).alias("weight")
    )


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo._scaled(spark, data_dir)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = _samples(spark, data_dir)
    return li.linear_score(samples, standin_weights(samples))


def linear_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir)


def ensemble_score(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = _samples(spark, data_dir)
    return li.ensemble_score(samples, standin_members(samples))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.classification_metrics(_scored(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.roc_curve(_scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.roc_auc(_scored(spark, data_dir))


def sgd_train(spark: SparkSession, data_dir: str, eta: float = 0.01, mu: float = 0.0, shards: int = 1) -> DataFrame:
    return li.sgd_train(_samples(spark, data_dir), eta, mu, shards)


def ensemble_train(spark: SparkSession, data_dir: str, n_models: int = 5, ratio: float = 0.4,
                   eta: float = 0.01, mu: float = 0.0) -> DataFrame:
    """Bag memberships are written first; one SGD model is trained per bag."""
    out = run_dir(spark, "ensemble_train")
    samples = save(_samples(spark, data_dir), f"{out}/samples")
    bags = save(sa.bag_samples(samples.select("patient_id").distinct(), n_models, ratio), f"{out}/bags")
    return save(li.ensemble_train(samples, bags, eta, mu), f"{out}/weights")


ETAS = (0.01, 0.1, 0.2)
MUS = (0.0, 0.001, 0.01)


def grid_search(spark: SparkSession, data_dir: str, etas=ETAS, mus=MUS) -> DataFrame:
    """Test ROC AUC of one SGD pass for every (eta, mu); the best row is marked."""
    out = run_dir(spark, "grid_search")
    samples = mo.derived_samples(spark, data_dir, out)
    train = save(samples.where(F.col("split") == "train").drop("split"), f"{out}/train")
    test = save(samples.where(F.col("split") == "test").drop("split"), f"{out}/test")
    rows = []
    for eta in etas:
        for mu in mus:
            weights = li.sgd_train(train, eta, mu)
            auc = me.roc_auc(li.linear_score(test, weights)).first()["auc"]
            rows.append((float(eta), float(mu), None if auc is None else float(auc)))
    best = max(rows, key=lambda r: (-1.0 if r[2] is None else r[2], -r[0], -r[1]))
    return spark.createDataFrame(
        [(e, m, a, (e, m) == (best[0], best[1])) for e, m, a in rows], "eta double, mu double, auc double, is_best boolean"
    )


def sgd_ensemble_job(spark: SparkSession, data_dir: str, n_models: int = 5, ratio: float = 0.4,
                     eta: float = 0.1, mu: float = 0.001) -> DataFrame:
    """Bagged SGD models on training patients, mean member probability on test patients.

    Writes the weights (model_id, idx, weight), the scores and the test ROC AUC.
    """
    out = run_dir(spark, "sgd_ensemble_job")
    samples = mo.derived_samples(spark, data_dir, out)
    train = samples.where(F.col("split") == "train").drop("split")
    test = samples.where(F.col("split") == "test").drop("split")
    bags = save(sa.bag_samples(train.select("patient_id").distinct(), n_models, ratio), f"{out}/bags")
    weights = save(li.ensemble_train(train, bags, eta, mu), f"{out}/weights")
    scores = save(li.ensemble_score(test, weights), f"{out}/scores")
    save(me.roc_auc(scores), f"{out}/auc")
    return scores


def save_models(folder: str, vocabulary: DataFrame, maxima: DataFrame, sgd: DataFrame, ensemble: DataFrame) -> None:
    """Replace the models stored in ``folder``, with all that scoring needs."""
    for name, table in (("vocabulary", vocabulary), ("maxima", maxima), ("sgd", sgd), ("ensemble", ensemble)):
        save_table(table, f"{folder}/{name}")


def score_counts(counts: DataFrame, vocabulary: DataFrame, maxima: DataFrame, sgd: DataFrame, ensemble: DataFrame) -> DataFrame:
    """(model, patient_id, label, probability) from counts per code, for both models.

    Codes outside the vocabulary add nothing; a patient with no other codes scores one half.
    """
    known = fe.max_scale(fe.encode_features(counts, vocabulary), maxima)
    bare = counts.select("patient_id", "label").distinct().select("patient_id", "label", F.lit(-1).alias("idx"), F.lit(0.0).alias("value"))
    samples = known.select("patient_id", "label", "idx", "value").unionByName(bare)
    scored = {"sgd": li.linear_score(samples, sgd), "ensemble": li.ensemble_score(samples, ensemble)}
    each = [s.select(F.lit(n).alias("model"), "patient_id", F.col("label").cast("int").alias("label"), "probability") for n, s in scored.items()]
    return each[0].unionByName(each[1])


def model_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every patient's score before models are saved, and by the saved models alone."""
    out = run_dir(spark, "model_store")
    events, deaths = mo._inputs(spark, data_dir)
    counts = save(fe.aggregate_events(mo._windowed(events, deaths)), f"{out}/counts")
    vocabulary = cut(fe.build_vocabulary(counts))
    encoded = fe.encode_features(counts, vocabulary)
    maxima = cut(fe.feature_maxima(encoded))
    samples = save(fe.max_scale(encoded, maxima), f"{out}/samples")
    bags = save(sa.bag_samples(samples.select("patient_id").distinct()), f"{out}/bags")
    models = vocabulary, maxima, li.sgd_train(samples, 0.01, 0.0), li.ensemble_train(samples, bags)
    before = save(score_counts(counts, *models), f"{out}/before")
    save_models(f"{out}/store", *models)
    stored = [load_table(spark, f"{out}/store/{name}") for name in ("vocabulary", "maxima", "sgd", "ensemble")]
    after = score_counts(counts, *stored).select("model", "patient_id", F.col("probability").alias("reloaded_probability"))
    return before.join(after, ["model", "patient_id"]).select("model", "patient_id", "label", "probability", "reloaded_probability")


def export_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hard and soft prediction files of the scored patients and read both back."""
    out = run_dir(spark, "predictions")
    scored = save(_scored(spark, data_dir), f"{out}/scored")
    write_predictions(scored, f"{out}/hard", soft=False)
    write_predictions(scored, f"{out}/soft")
    hard = spark.read.csv(f"{out}/hard", "patient_id long, hard_label int", header=True, enforceSchema=True)
    soft = spark.read.csv(f"{out}/soft", "patient_id long, soft_label double", header=True, enforceSchema=True)
    return hard.join(soft, "patient_id")
