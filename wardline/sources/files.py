"""Delimited-file entry and exit points: CSV tables in, reports and predictions out."""

from __future__ import annotations

import os
import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wardline.workspace import cut


def register_csv(spark: SparkSession, path: str, name: str | None = None, schema: str | None = None) -> DataFrame:
    """Read a header CSV, dropping malformed rows, and register it as a SQL view.

    A row is malformed if its number of fields is not the header's, or if a value
    does not fit its column's type.  The same rows remain whichever columns are read.
    Fields may hold quoted commas, quotes and line breaks; empty ones are NULL.  The
    view name defaults to the file's stem.  Without a schema, column types are inferred.
    """
    reader = spark.read.options(
        header=True, mode="DROPMALFORMED", multiLine=True, lineSep="\n", escape='"', columnPruning=False,
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    types = StructType.fromDDL(schema) if schema else reader.option("inferSchema", True).csv(path).schema
    text = reader.option("inferSchema", False).schema(StructType([StructField(f.name, StringType()) for f in types])).csv(path)
    typed = {f.name: text[f"`{f.name}`"].try_cast(f.dataType) for f in types if f.dataType != StringType()}
    fits = reduce(and_, [text[f"`{n}`"].isNull() | c.isNotNull() for n, c in typed.items()], F.lit(True))
    table = text.where(fits).withColumns(typed) if typed else text
    view = name or os.path.splitext(os.path.basename(path.rstrip("/")))[0]
    table.createOrReplaceTempView(view)
    return table


#: How exported text is written and read.  Every quoted field is text and every empty unquoted one NULL.
_EXPORT = dict(escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, lineSep="\n")
#: Most records in one file of an export; a file is read back by one task.
FILE_RECORDS = 1_000_000


def write_table(df: DataFrame, path: str, sep: str = ",", header: bool = True, order_by=None) -> None:
    """Write ``df`` as delimited text that replaces the export in ``path``, ordered when ``order_by`` is given.

    The files continue each other in the order of their names.  NULL is an empty field
    and empty text a pair of quotes, so a table of a single column must not hold NULL.
    """
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("overwrite").options(**_EXPORT, sep=sep, header=header, maxRecordsPerFile=FILE_RECORDS).csv(path)


def read_table(spark: SparkSession, path: str, schema: StructType, sep: str = ",", header: bool = True) -> DataFrame:
    """The rows of an export by ``write_table``, with ``line_no``: their place in the whole export, from 1.

    Records may span lines, so a file is read by one task, which numbers its records as they come.
    """
    no_text = uuid.uuid4().hex  # stands for an empty field while the text is parsed, so that it equals no exported text
    rows = spark.read.options(**_EXPORT, sep=sep, header=header, multiLine=True, nullValue=no_text, mode="FAILFAST").schema(schema).csv(path)
    placed = cut(rows.select("*", F.col("_metadata.file_name").alias("__file"), F.monotonically_increasing_id().alias("__id")))
    files = placed.groupBy("__file").agg(F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__rows"))
    before = F.sum("__rows").over(Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1))
    begins = files.select("__file", (F.coalesce(before, F.lit(0)) - F.col("__first") + 1).alias("__shift"))
    return placed.join(F.broadcast(begins), "__file").select((F.col("__id") + F.col("__shift")).alias("line_no"), *rows.columns)


def write_predictions(scored: DataFrame, path: str, soft: bool = True, key: str = "patient_id") -> None:
    """Write (id, label) under a header, ordered by id; the label is the probability or the prediction."""
    value = "probability" if soft else "prediction"
    write_table(scored.select(key, F.col(value).alias("label")), path, order_by=[key])
