"""SVMLight text: 'label idx:value idx:value ...' lines, indices from 0.

Formatting and parsing are column expressions, so lines are built and read
inside the JVM without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def svmlight_lines(vectors: DataFrame, prefix: str = "label", trailing_space: bool = True) -> DataFrame:
    """One line per patient from assembled ``features`` arrays.

    ``prefix`` is 'label', 'id label' or 'id'.  Values print with six decimals;
    each pair is followed by a space when ``trailing_space`` (the default).
    """
    sep = " " if trailing_space else ""
    pairs = F.transform("features", lambda p: F.format_string("%d:%.6f" + sep, p["idx"], p["value"]))
    body = F.array_join(pairs, "" if trailing_space else " ")
    heads = {
        "label": F.concat(F.col("label").cast("string"), F.lit(" ")),
        "id label": F.concat(F.col("patient_id").cast("string"), F.lit(" "), F.col("label").cast("string"), F.lit(" ")),
        "id": F.concat(F.col("patient_id").cast("string"), F.lit(" ")),
    }
    return vectors.select(
        "patient_id",
        F.col("label").cast("int").alias("label"),
        F.size("features").cast("int").alias("n_pairs"),
        F.concat(heads[prefix], body).alias("line"),
    )


def write_svmlight(lines: DataFrame, path: str) -> None:
    """Write lines as text ordered by patient (range-partitioned global sort)."""
    lines.orderBy("patient_id").select("line").write.mode("overwrite").text(path)


def read_svmlight(spark: SparkSession, path: str) -> DataFrame:
    """Parse SVMLight lines into one row per (idx, value) pair.

    A line may start with a patient id ('id label pairs'); that is recognised by
    its second token having no colon.  Label-only lines hold no pairs.
    """
    tokens = F.split(F.trim(F.col("value")), r"\s+")
    parsed = (
        spark.read.text(path)
        .where(F.trim("value") != "")
        .select(tokens.alias("t"))
        .withColumn("has_id", (F.size("t") >= 2) & ~F.col("t")[1].contains(":"))
        .select(
            F.when(F.col("has_id"), F.col("t")[0]).cast("long").alias("patient_id"),
            F.when(F.col("has_id"), F.col("t")[1]).otherwise(F.col("t")[0]).cast("double").cast("int").alias("label"),
            F.when(F.col("has_id"), F.slice("t", 3, 1 << 30)).otherwise(F.slice("t", 2, 1 << 30)).alias("pairs"),
        )
    )
    pair = F.split(F.col("pair"), ":")
    return parsed.select("patient_id", "label", F.explode("pairs").alias("pair")).select(
        "patient_id", "label", pair[0].cast("int").alias("idx"), pair[1].cast("double").alias("value")
    )
