"""Validated readers for the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wardline.functions.columns import icd9_category, parse_instant, parse_number
from wardline.sources.tables import SIGNAL_WIDTH
from wardline.workspace import save


def validate_event_log(events: DataFrame) -> DataFrame:
    """Typed events plus a ``reason`` column, NULL for a valid row.

    Valid: patient, code and day present and the code starts with DIAG, DRUG or
    LAB (case-sensitive).  NaN values become NULL.
    """
    kind = (
        F.when(F.col("event_id").startswith("DIAG"), "DIAG")
        .when(F.col("event_id").startswith("DRUG"), "DRUG")
        .when(F.col("event_id").startswith("LAB"), "LAB")
    )
    reason = (
        F.when(F.col("patient_id").isNull(), "missing patient_id")
        .when(F.col("event_id").isNull(), "missing event_id")
        .when(F.col("timestamp").isNull(), "missing timestamp")
        .when(kind.isNull(), "unknown event kind")
    )
    return events.select(
        "patient_id",
        "event_id",
        kind.alias("kind"),
        "event_description",
        F.col("timestamp").alias("event_date"),
        F.when(~F.isnan("value"), F.col("value")).alias("value"),
        reason.alias("reason"),
    )


def split_event_log(events: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Valid rows, and the quarantined ones, which are written below ``path`` with their counts.

    The log is counted on the way to the quarantine, in the same pass, and its valid rows
    are read from where they lie instead of being written again.
    """
    checked, seen = validate_event_log(events), Observation()
    counted = checked.observe(seen, F.count(F.lit(1)).alias("rows"), F.count("reason").alias("quarantined"))
    quarantine = save(counted.where(F.col("reason").isNotNull()), f"{path}/quarantine")
    counts = seen.get
    rows = [(counts["rows"], counts["rows"] - counts["quarantined"], counts["quarantined"])]
    save(events.sparkSession.createDataFrame(rows, "rows long, valid long, quarantined long"), f"{path}/counts")
    return checked.where(F.col("reason").isNull()).drop("reason"), quarantine


def read_code_list(allowlist: DataFrame) -> DataFrame:
    """Allow-list entries trimmed, lower-cased and deduplicated per kind."""
    code = F.lower(F.trim("code"))
    return (
        allowlist.select("kind", code.alias("code"))
        .where(F.col("code").isNotNull() & (F.col("code") != ""))
        .distinct()
    )


def read_signals(signals: DataFrame) -> DataFrame:
    """Samples X1..Xn packed as array<float> in column order; label = y - 1."""
    xs = [c for c in signals.columns if c.startswith("X") and c[1:].isdigit()]
    xs.sort(key=lambda c: int(c[1:]))
    return signals.where(F.col("y").isNotNull()).select(
        "segment",
        F.array(*[F.col(c).cast("float") for c in xs]).alias("signal"),
        (F.col("y") - 1).cast("int").alias("label"),
    )


def clean_lab_feed(labs: DataFrame) -> DataFrame:
    """Typed lab rows: trimmed patient, instant, lower-case name, finite value."""
    return (
        labs.select(
            F.trim("Member_ID").alias("Member_ID"),
            parse_instant(F.col("Date_Resulted")).alias("result_time"),
            F.lower(F.trim("Result_Name")).alias("result_name"),
            parse_number(F.col("Numeric_Result")).alias("value"),
        ).where(F.col("value").isNotNull())
    )


def conform_medications(orders: DataFrame) -> DataFrame:
    """Typed medication rows: trimmed patient, order instant, normalised drug name."""
    return orders.select(
        F.trim("Member_ID").alias("Member_ID"),
        parse_instant(F.col("Order_Date")).alias("order_time"),
        F.lower(F.trim("Drug_Name")).alias("drug_name"),
    )


def encounter_diagnoses(encounters: DataFrame, dx: DataFrame) -> DataFrame:
    """Visit diagnoses with their patient and time (inner join on the visit)."""
    visits = encounters.select(
        "Encounter_ID",
        F.trim("Member_ID").alias("Member_ID"),
        parse_instant(F.col("Encounter_DateTime")).alias("dx_time"),
    )
    codes = dx.where(F.col("code").isNotNull()).select(
        "Encounter_ID", F.upper(F.trim("code")).alias("code"), "sequence"
    )
    return codes.join(visits, "Encounter_ID", "inner").select("Member_ID", "Encounter_ID", "dx_time", "code", "sequence")


def roll_up_icd9(diagnoses: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Each non-NULL code with its ICD-9 category and the category's id."""
    return (
        diagnoses.where(F.col("ICD9_CODE").isNotNull())
        .withColumn("category", icd9_category(F.col("ICD9_CODE")))
        .join(vocabulary.select("category", F.col("idx").alias("category_id")), "category", "inner")
        .select("HADM_ID", "ICD9_CODE", "category", F.col("category_id").cast("int"))
    )


__all__ = [
    "validate_event_log", "split_event_log", "read_code_list", "read_signals", "clean_lab_feed",
    "conform_medications", "encounter_diagnoses", "roll_up_icd9", "SIGNAL_WIDTH",
]
