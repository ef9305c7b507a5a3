"""Global order statistics without a single-partition window.

A window with no PARTITION BY moves every row to one task.  Here rows are range
partitioned on the ordering, numbered inside each partition, and shifted by the
sizes of the partitions before them, which form a table of only as many rows as
there are partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.workspace import cut

_PART = "__part"
_LOCAL = "__local"


def _ordered(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partitioned, sorted copy of ``df`` with partition and local position."""
    sorted_df = df.orderBy(*order)
    tagged = (
        sorted_df.withColumn("__mid", F.monotonically_increasing_id())
        .withColumn(_PART, F.shiftright("__mid", 33))
        .withColumn(_LOCAL, F.col("__mid").bitwiseAND((1 << 33) - 1))
        .drop("__mid")
    )
    # Materialised so that both passes below see one fixed numbering.
    return cut(tagged)


def _offsets(tagged: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Per-partition totals turned into exclusive prefix offsets (tiny table)."""
    totals = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"), *[s.alias(f"__t_{k}") for k, s in sums.items()])
    w = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__off_n")]
    cols += [F.coalesce(F.sum(f"__t_{k}").over(w), F.lit(0)).alias(f"__off_{k}") for k in sums]
    return totals.select(_PART, *cols)


def with_row_number(df: DataFrame, order: Sequence[Column | str], name: str = "row_number") -> DataFrame:
    """Add a 0-based position of each row in the total order ``order``."""
    tagged = _ordered(df, order)
    offsets = _offsets(tagged, {})
    return (
        tagged.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col("__off_n") + F.col(_LOCAL)).cast("long"))
        .drop(_PART, _LOCAL, "__off_n")
    )


def with_running_sums(
    df: DataFrame, order: Sequence[Column | str], columns: Sequence[str], suffix: str = "_cum"
) -> DataFrame:
    """Add inclusive running sums of ``columns`` along the total order ``order``."""
    tagged = _ordered(df, order)
    offsets = _offsets(tagged, {c: F.sum(c) for c in columns})
    local = Window.partitionBy(_PART).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, 0)
    out = tagged.join(F.broadcast(offsets), _PART)
    for c in columns:
        out = out.withColumn(f"{c}{suffix}", F.col(f"__off_{c}") + F.sum(c).over(local))
    return out.drop(_PART, _LOCAL, "__off_n", *[f"__off_{c}" for c in columns])


def dense_ids(values: DataFrame, column: str, name: str = "idx") -> DataFrame:
    """Number the distinct values of ``column`` from 0 in ascending order."""
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    return with_row_number(distinct, [F.col(column).asc()], name).select(
        column, F.col(name).cast("int").alias(name)
    )
