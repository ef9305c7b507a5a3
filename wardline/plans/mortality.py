"""Mortality prediction jobs over the event log and outcome reports.

Each public function takes ``(spark, data_dir)``, reads the raw tables from
``data_dir`` and returns a DataFrame.  Multi-step jobs also write their
intermediate tables to a fresh run folder under the shared checkpoint folder
and return the final table read back from storage, which cuts lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import cohorts as co
from wardline.operators import features as fe
from wardline.operators import population as po
from wardline.operators import sampling as sa
from wardline.sources import files
from wardline.sources import readers as rd
from wardline.sources import svmlight as sv
from wardline.sources.tables import load
from wardline.workspace import run_dir, save


def _inputs(spark: SparkSession, data_dir: str):
    events = load(spark, data_dir, "patient_events")
    deaths = co.read_outcomes(load(spark, data_dir, "mortality_events"))
    return events, deaths


def _windowed(events: DataFrame, deaths: DataFrame, days: int = 2000) -> DataFrame:
    index = co.index_dates(events, deaths)
    return co.drop_missing_values(co.observation_window(events, index, days))


def _scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled tuples (patient_id, label, idx, value) with the supplied vocabulary."""
    events, deaths = _inputs(spark, data_dir)
    counts = fe.aggregate_events(_windowed(events, deaths))
    vocab = load(spark, data_dir, "event_feature_map")
    # Scaling reads the encoded counts twice (maxima, then values): write them once
    # so the event log is not scanned and windowed again.
    encoded = save(fe.encode_features(counts, vocab), f"{run_dir(spark, 'scaled_features')}/encoded")
    return fe.max_scale(encoded).select("patient_id", "label", "idx", "value")


# -- readers -----------------------------------------------------------------

def read_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated events; invalid rows go to a quarantine table with a reason."""
    out = run_dir(spark, "read_event_log")
    valid, _ = rd.split_event_log(load(spark, data_dir, "patient_events"), f"{out}/events")
    return valid.select("patient_id", "event_id", "kind", "event_description", "event_date", "value")


def read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One death record per deceased patient."""
    return co.read_outcomes(load(spark, data_dir, "mortality_events"))


# -- cohorts and index dates ---------------------------------------------------

def alive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events, deaths = _inputs(spark, data_dir)
    return co.alive_events(events, deaths)


def deceased_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events, deaths = _inputs(spark, data_dir)
    return co.deceased_events(events, deaths)


def index_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    events, deaths = _inputs(spark, data_dir)
    return co.index_dates(events, deaths)


def align_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events, deaths = _inputs(spark, data_dir)
    return co.align_events(events, co.index_dates(events, deaths))


def export_aligned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its outcome label as comma-separated text, ordered by patient and code, read back with line numbers."""
    path = f"{run_dir(spark, 'aligned_events')}/events.csv"
    aligned = align_events(spark, data_dir)
    files.write_table(aligned, path, header=False, order_by=["patient_id", "event_id", "time_difference", "value"])
    return files.read_table(spark, path, aligned.schema, header=False)


def code_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more often patients with a code died than patients without it, as known on their prediction dates.

    Writes which patient had which code.
    """
    events, deaths = _inputs(spark, data_dir)
    had = _windowed(events, deaths).select("patient_id", "label", "event_id").distinct()
    had = save(had, f"{run_dir(spark, 'code_risk')}/patient_codes")
    return po.code_risk(had).join(po.usual_descriptions(events), "event_id", "left").select(
        "event_id", "description", "n_patients", "n_deceased", "risk_ratio", "chi_square")


def observation_window(spark: SparkSession, data_dir: str) -> DataFrame:
    events, deaths = _inputs(spark, data_dir)
    return co.observation_window(events, co.index_dates(events, deaths)).select(
        "patient_id", "event_id", "event_date", "value"
    )


def drop_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.drop_missing_values(load(spark, data_dir, "patient_events"))


# -- features --------------------------------------------------------------------

def aggregate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events, deaths = _inputs(spark, data_dir)
    return fe.aggregate_events(_windowed(events, deaths).drop("label"))


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    events, deaths = _inputs(spark, data_dir)
    return fe.build_vocabulary(_windowed(events, deaths))


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    events, deaths = _inputs(spark, data_dir)
    counts = fe.aggregate_events(_windowed(events, deaths).drop("label"))
    return fe.encode_features(counts, load(spark, data_dir, "event_feature_map"))


def max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scaled(spark, data_dir).select(
        "patient_id", F.col("idx").alias("feature_id"), F.col("value").alias("feature_value")
    )


def label_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    events, deaths = _inputs(spark, data_dir)
    return fe.label_samples(_scaled(spark, data_dir), deaths)


def assemble_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab = load(spark, data_dir, "event_feature_map")
    return fe.assemble_vectors(_scaled(spark, data_dir), fe.vocabulary_width(vocab))


def mortality_feature_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled sparse features per patient as known on each prediction date.

    Writes index dates, windowed events, scaled tuples and an SVMLight file
    (one line per patient, ordered by patient) and returns the tuples.
    """
    out = run_dir(spark, "mortality_feature_etl")
    events, deaths = _inputs(spark, data_dir)
    index = save(co.index_dates(events, deaths), f"{out}/index_dates")
    windowed = save(co.observation_window(events, index), f"{out}/windowed_events")
    counts = fe.aggregate_events(co.drop_missing_values(windowed))
    vocab = load(spark, data_dir, "event_feature_map")
    encoded = save(fe.encode_features(counts, vocab), f"{out}/encoded")
    scaled = save(fe.max_scale(encoded).select("patient_id", "label", "idx", "value"), f"{out}/features")
    vectors = fe.assemble_vectors(scaled, fe.vocabulary_width(vocab))
    sv.write_svmlight(sv.svmlight_lines(vectors), f"{out}/features.svmlight")
    return scaled


def write_svmlight(spark: SparkSession, data_dir: str) -> DataFrame:
    """SVMLight lines per patient, also written as text ordered by patient."""
    out = run_dir(spark, "write_svmlight")
    scaled = save(_scaled(spark, data_dir), f"{out}/features")
    lines = save(sv.svmlight_lines(fe.assemble_vectors(scaled, 0)), f"{out}/lines")
    sv.write_svmlight(lines, f"{out}/samples.svmlight")
    return lines


def read_svmlight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip: write samples with a leading patient id, parse them back."""
    out = run_dir(spark, "read_svmlight")
    scaled = save(_scaled(spark, data_dir), f"{out}/features")
    sv.write_svmlight(sv.svmlight_lines(fe.assemble_vectors(scaled, 0), prefix="id label"), f"{out}/samples.svmlight")
    return sv.read_svmlight(spark, f"{out}/samples.svmlight")


# -- cohort profile ------------------------------------------------------------------

def _profile(spark: SparkSession, data_dir: str) -> DataFrame:
    events, deaths = _inputs(spark, data_dir)
    return co.patient_profile(events, deaths)


def event_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.event_count_stats(_profile(spark, data_dir))


def encounter_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.encounter_count_stats(_profile(spark, data_dir))


def record_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.record_length_stats(_profile(spark, data_dir))


def top_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    events, deaths = _inputs(spark, data_dir)
    return co.top_codes(events, deaths)


def event_statistics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort profile by metric; writes it and the top-5 codes per cohort and kind."""
    out = run_dir(spark, "event_statistics_report")
    events, deaths = _inputs(spark, data_dir)
    report = save(co.statistics_report(co.patient_profile(events, deaths)), f"{out}/statistics")
    save(co.top_codes(events, deaths), f"{out}/top_codes")
    return report


# -- samples and splits -----------------------------------------------------------------

def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.train_test_split(label_samples(spark, data_dir))


def bag_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.bag_samples(label_samples(spark, data_dir))


def kfold_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.kfold_folds(label_samples(spark, data_dir))


def derived_samples(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Scaled samples with a vocabulary derived from the data, plus a split column.

    Writes aligned events, the vocabulary and the scaled features under ``out``.
    """
    events, deaths = _inputs(spark, data_dir)
    index = save(co.index_dates(events, deaths), f"{out}/index_dates")
    save(co.align_events(events, index), f"{out}/aligned_events")
    windowed = co.drop_missing_values(co.observation_window(events, index))
    counts = save(fe.aggregate_events(windowed), f"{out}/counts")
    vocab = save(fe.build_vocabulary(counts), f"{out}/vocabulary")
    scaled = fe.max_scale(fe.encode_features(counts, vocab))
    split = sa.train_test_split(scaled.select("patient_id").distinct())
    return save(scaled.join(split, "patient_id").select("patient_id", "label", "idx", "value", "split"), f"{out}/samples")


def mortality_samples_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived-vocabulary samples split into train and test, with SVMLight files per split."""
    out = run_dir(spark, "mortality_samples_split")
    samples = derived_samples(spark, data_dir, out)
    for part in ("train", "test"):
        rows = samples.where(F.col("split") == part)
        sv.write_svmlight(sv.svmlight_lines(fe.assemble_vectors(rows, 0)), f"{out}/{part}.svmlight")
    return samples
