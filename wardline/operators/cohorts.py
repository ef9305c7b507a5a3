"""Outcomes, cohorts, index dates and the cohort profile of an event log.

A patient is deceased when the outcome table holds a label-1 row for them; the
death day is the earliest such report.  Everyone else in the event log is
alive.  All per-patient work is an aggregate (partial on the map side, so a
patient holding a tenth of the rows does not make one hot task) followed by a
join on the patient key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.columns import is_missing

KINDS = ("DIAG", "LAB", "DRUG")


def read_outcomes(outcomes: DataFrame) -> DataFrame:
    """One death record per deceased patient: (patient_id, outcome_date, label=1).

    Only label-1 rows with a patient id count; repeats and later second reports
    collapse to the earliest date.
    """
    return (
        outcomes.where((F.col("label") == 1) & F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.min("timestamp").alias("outcome_date"))
        .select("patient_id", "outcome_date", F.lit(1).cast("int").alias("label"))
    )


def alive_events(events: DataFrame, deaths: DataFrame) -> DataFrame:
    """Events of patients without a death record (anti join)."""
    return events.join(deaths.select("patient_id"), "patient_id", "left_anti")


def deceased_events(events: DataFrame, deaths: DataFrame) -> DataFrame:
    """Events of patients with a death record, each once (semi join)."""
    return events.join(deaths.select("patient_id"), "patient_id", "left_semi")


def index_dates(events: DataFrame, deaths: DataFrame, prediction_days: int = 30) -> DataFrame:
    """Prediction day per patient: death minus ``prediction_days``, else last event day.

    The last event day uses every row, missing values included.  Deceased
    patients without events keep their row.
    """
    last = events.groupBy("patient_id").agg(F.max("timestamp").alias("last_day"))
    dead = deaths.select("patient_id", "outcome_date", F.lit(1).alias("_dead"))
    return (
        last.join(dead, "patient_id", "full")
        .select(
            "patient_id",
            F.when(F.col("_dead") == 1, F.date_sub("outcome_date", prediction_days))
            .otherwise(F.col("last_day"))
            .alias("index_date"),
            F.coalesce(F.col("_dead"), F.lit(0)).cast("int").alias("label"),
        )
    )


#: Parts that a patient's events are joined in.
EVENT_PARTS = 16


def with_index(events: DataFrame, index: DataFrame) -> DataFrame:
    """Events with their patient's index row.

    One patient may hold a large share of all events, so each patient's events are
    dealt to ``EVENT_PARTS`` parts by code, and the index row goes to every part.
    Spark knows the size of the index only before it is copied to the parts, and would
    broadcast all copies through the driver, so a merge join is asked for.
    """
    part = F.pmod(F.hash("event_id"), F.lit(EVENT_PARTS))
    everywhere = index.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(EVENT_PARTS - 1)))).hint("merge")
    return events.withColumn("_part", part).join(everywhere, ["patient_id", "_part"]).drop("_part")


def align_events(events: DataFrame, index: DataFrame) -> DataFrame:
    """Every event with its patient's label and index date minus event day."""
    return with_index(events, index).select(
        "patient_id",
        "event_id",
        "value",
        "label",
        F.datediff("index_date", "timestamp").alias("time_difference"),
    )


def observation_window(events: DataFrame, index: DataFrame, days: int = 2000) -> DataFrame:
    """Events with index - days <= day <= index, both ends inclusive; keeps label."""
    return (
        with_index(events, index)
        .where(F.datediff("index_date", "timestamp").between(0, days))
        .select("patient_id", "label", "event_id", F.col("timestamp").alias("event_date"), "value")
    )


def drop_missing_values(events: DataFrame, column: str = "value") -> DataFrame:
    """Rows whose measurement is neither NULL nor NaN."""
    return events.where(~is_missing(F.col(column)))


def with_cohort(per_patient: DataFrame, deaths: DataFrame) -> DataFrame:
    """Tag per-patient rows 'deceased' or 'alive'."""
    flagged = deaths.select("patient_id", F.lit(True).alias("_dead"))
    return per_patient.join(flagged, "patient_id", "left").withColumn(
        "cohort", F.when(F.col("_dead"), "deceased").otherwise("alive")
    ).drop("_dead")


def patient_profile(events: DataFrame, deaths: DataFrame) -> DataFrame:
    """Per patient: cohort, events, distinct event days and record length in days."""
    per_patient = events.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("timestamp").alias("n_days"),
        F.datediff(F.max("timestamp"), F.min("timestamp")).cast("long").alias("length"),
    )
    return with_cohort(per_patient, deaths)


def _summary(profile: DataFrame, measure: str, prefix: str, median: bool = False) -> DataFrame:
    aggs = [F.avg(measure).cast("double").alias(f"avg_{prefix}")]
    if median:
        aggs.append(F.percentile(measure, 0.5).cast("double").alias(f"median_{prefix}"))
    aggs += [F.min(measure).cast("long").alias(f"min_{prefix}"), F.max(measure).cast("long").alias(f"max_{prefix}")]
    return profile.groupBy("cohort").agg(*aggs)


def event_count_stats(profile: DataFrame) -> DataFrame:
    """Average, minimum and maximum events per patient by cohort."""
    return _summary(profile, "n_events", "events")


def encounter_count_stats(profile: DataFrame) -> DataFrame:
    """Average, minimum and maximum distinct event days per patient by cohort."""
    return _summary(profile, "n_days", "encounters")


def record_length_stats(profile: DataFrame) -> DataFrame:
    """Average, exact interpolated median, minimum and maximum record length by cohort."""
    return _summary(profile, "length", "length", median=True)


def statistics_report(profile: DataFrame) -> DataFrame:
    """All three per-patient measures by cohort and metric in one long table.

    One scan and one aggregate replace a query per metric: the profile is
    unpivoted to (cohort, metric, x) and summarised once.
    """
    long = profile.select(
        "cohort",
        F.explode(
            F.array(
                F.struct(F.lit("event_count").alias("metric"), F.col("n_events").cast("long").alias("x")),
                F.struct(F.lit("encounter_count").alias("metric"), F.col("n_days").cast("long").alias("x")),
                F.struct(F.lit("record_length").alias("metric"), F.col("length").cast("long").alias("x")),
            )
        ).alias("m"),
    ).select("cohort", "m.metric", "m.x")
    return long.groupBy("cohort", "metric").agg(
        F.avg("x").cast("double").alias("avg_value"),
        F.percentile("x", 0.5).cast("double").alias("median_value"),
        F.min("x").alias("min_value"),
        F.max("x").alias("max_value"),
    )


def top_codes(events: DataFrame, deaths: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent codes per cohort and kind; ties by code ascending.

    Occurrences are counted per patient and code first (map-side partial
    aggregate), so the cohort join sees one row per patient and code.
    """
    kind = (
        F.when(F.col("event_id").startswith("DIAG"), "DIAG")
        .when(F.col("event_id").startswith("LAB"), "LAB")
        .when(F.col("event_id").startswith("DRUG"), "DRUG")
    )
    per_patient = (
        events.select("patient_id", "event_id", kind.alias("kind"))
        .where(F.col("kind").isNotNull())
        .groupBy("patient_id", "kind", "event_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = (
        with_cohort(per_patient, deaths)
        .groupBy("cohort", "kind", "event_id")
        .agg(F.sum("n").cast("long").alias("n"))
    )
    w = Window.partitionBy("cohort", "kind").orderBy(F.desc("n"), F.asc("event_id"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("cohort", "kind", F.col("rank").cast("int"), "event_id", "n")
    )
